"""Reading the claims feeds and saving derived tables."""
