"""Reusable DataFrame operators: ranking, pattern shares, series, forecasts, versions, loads."""
