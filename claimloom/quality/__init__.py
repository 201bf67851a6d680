"""Data quality audits for feed and code list issues that distort study results."""
