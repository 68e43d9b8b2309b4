"""Descriptive statistics, correlations and significance tests."""
