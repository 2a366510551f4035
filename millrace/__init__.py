"""Millrace: clean, enrich, audit, upsert and analyse messy tables with PySpark."""

__version__ = "0.1.0"
