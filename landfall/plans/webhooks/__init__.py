"""Validation, filtering and alerting for raw webhook requests."""
