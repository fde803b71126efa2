"""Fitted models: forecasts, weapon probability, expected counts and clusters."""
