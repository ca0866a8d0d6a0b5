"""Ingest base64-encoded delivery stream records into lake tables."""
