"""Alternatives to the service's random forest, plus explainability, clustering and recommenders."""
