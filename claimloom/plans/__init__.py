"""Pipelines for the cohort study and the population table that all downstream jobs depend on."""
