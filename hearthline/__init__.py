"""Residential market analytics on PySpark: from monthly listing extracts to market reports."""

__version__ = "0.1.0"
