"""Pipeline jobs: ingest, consolidate, publish, refresh and upsert."""
