"""Forecasting and scoring models trained on the star schema. All results are deterministic."""
