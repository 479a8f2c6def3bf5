"""Company and sector analysis on top of the company-year table."""
