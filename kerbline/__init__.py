"""Kerbline: Spark ETL from raw service-request exports to clean relational tables and reports."""

__version__ = "0.1.0"
