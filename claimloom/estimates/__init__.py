"""Fast estimates from sketches and small aggregates, for study sizing and feed monitoring."""
