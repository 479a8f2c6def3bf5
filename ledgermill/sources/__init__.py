"""Readers for the landing zone, XML filings, the code mapping, staging and the CSV extract."""
