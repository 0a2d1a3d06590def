"""Reusable DataFrame operators: key versions, upserts, enrichment, sequences, KPIs."""
