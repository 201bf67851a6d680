"""Jobs that ingest delivered files and rows into validated, typed tables."""
