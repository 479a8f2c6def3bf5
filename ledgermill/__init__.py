"""Spark pipeline that turns archives of XML annual accounts filings into one row per company and year."""

__version__ = "0.1.0"
