"""Column expressions for codes, dates and identifiers."""
