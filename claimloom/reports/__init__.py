"""Incidence and prevalence reports for a study."""
