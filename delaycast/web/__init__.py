"""Batch jobs for website data: access logs, page views and accounts."""
