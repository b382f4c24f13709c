"""Tillhouse: a retail data warehouse on Apache Spark."""

from tillhouse.config import Settings
from tillhouse.sources.extract import Extract, read_extract

__all__ = ["Extract", "Settings", "read_extract"]
