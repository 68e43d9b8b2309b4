"""Delay prediction service: file ingestion, model training and streaming inference."""
