"""Data extracts for consumers outside the warehouse."""
