"""Structured Streaming jobs for ingestion, the company-year table and document checks."""
