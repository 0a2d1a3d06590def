"""wardline: hospital visit analytics on Apache Spark.

Landed CSV feeds of visits, patients, hospitals and diagnoses are ingested
incrementally, kept as deduplicated dimensions and an enriched visit fact, and
turned into 30-day readmission and cost KPIs. Every operator is a
DataFrame-to-DataFrame transform, so the same logic serves batch rebuilds and
streaming micro-batches.
"""

__version__ = "0.1.0"
