"""Landfall: ingest, transform and validate webhook events and attendance records with Spark."""

from landfall.session import build_session
from landfall.settings import Settings

__all__ = ["Settings", "build_session"]
__version__ = "0.2.0"
