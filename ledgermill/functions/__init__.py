"""Row-level expressions: keys, amounts and the financial metrics."""
