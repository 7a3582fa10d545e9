"""Forecasting, scoring and recommendation models trained on business records. Results are deterministic."""
