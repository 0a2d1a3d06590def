"""SQL access to the stored tables of a warehouse folder.

Registers each table as a temporary view named ``<layer>_<table>`` (for
example ``gold_hospital_disease_kpi``), reading the newest complete version
of snapshot tables, so BI questions can be asked with ``spark.sql``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardline.streaming.loaders import read_dimension, read_fact
from wardline.streaming.refresh import Warehouse
from wardline.streaming.storage import AppendTable, SnapshotTable
from wardline.streaming.ingest import raw_schema
from wardline.sources.landing import FEED_COLUMNS


def register_views(spark: SparkSession, warehouse: str) -> list[str]:
    """Registers the warehouse's tables as temporary views; returns their names."""
    wh = Warehouse(warehouse.rstrip("/"))
    names = []
    for feed, cols in FEED_COLUMNS.items():
        AppendTable(spark, wh.raw(feed)).read(raw_schema(cols)).createOrReplaceTempView(f"bronze_{feed}_raw")
        names.append(f"bronze_{feed}_raw")
    for dim in ("patient", "hospital", "diagnosis"):
        read_dimension(spark, dim, wh.dim(dim)).createOrReplaceTempView(f"silver_dim_{dim}")
        names.append(f"silver_dim_{dim}")
    read_fact(spark, wh.fact).createOrReplaceTempView("silver_fact_visit")
    names.append("silver_fact_visit")
    kpi = SnapshotTable(spark, wh.kpi)
    if kpi.exists():
        kpi.read().createOrReplaceTempView("gold_hospital_disease_kpi")
        names.append("gold_hospital_disease_kpi")
    return names


# The BI questions over the KPI table, as SQL.
RATE_RANKING_SQL = "SELECT hospital_name, readmission_rate FROM gold_hospital_disease_kpi ORDER BY readmission_rate DESC"
READMISSIONS_BY_DIAGNOSIS_SQL = (
    "SELECT diagnosis_desc, SUM(total_readmissions) AS readm FROM gold_hospital_disease_kpi "
    "GROUP BY diagnosis_desc ORDER BY readm DESC"
)
COST_RANKING_SQL = (
    "SELECT hospital_name, diagnosis_desc, total_cost FROM gold_hospital_disease_kpi ORDER BY total_cost DESC NULLS LAST"
)
