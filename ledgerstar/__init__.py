"""Spark ETL that loads raw ERP exports into a sales and purchases warehouse."""

__version__ = "0.1.0"
