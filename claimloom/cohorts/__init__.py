"""Cohort and control group definitions over the full patient population."""
