"""Cluster execution utilities: shared storage, checkpointing, size estimation and concurrency."""
