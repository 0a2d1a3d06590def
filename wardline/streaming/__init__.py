"""Incremental jobs: CSV ingest into append-only raw tables, dimension and fact
loaders with keyed upserts, streaming deduplication and admissions counts,
readmission alerts, and the refresh that runs them all in order."""
