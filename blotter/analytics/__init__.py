"""Incident analytics: volatility, seasonality, weapon risk, hotspots and standard reports."""
