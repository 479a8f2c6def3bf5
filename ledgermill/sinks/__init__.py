"""Writers for staging, the published table, bulk-load CSV, SQL tables and batch-updated tables."""
