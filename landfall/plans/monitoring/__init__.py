"""Metrics and logs for the data pipeline's services."""
