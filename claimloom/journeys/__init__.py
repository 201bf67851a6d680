"""Longitudinal patient analyses: observation periods, inpatient stays and treatment."""
