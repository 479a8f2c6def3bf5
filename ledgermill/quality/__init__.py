"""Data quality reports for deliveries, filings and the two sources."""
