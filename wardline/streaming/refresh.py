"""The refresh entry point: landed files of all four feeds through to the KPI table.

One call runs, in order and each to completion: the four ingests, the three
dimension loads, the fact load and the KPI build. Every stage resumes from its
own checkpoint, so a failed call is simply run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.landing import FEED_COLUMNS
from wardline.streaming.ingest import ingest_csv
from wardline.streaming.loaders import build_kpis, load_dimension, load_fact
from wardline.streaming.storage import make_dirs

LAYERS = ("bronze", "silver", "gold", "_checkpoints")


@dataclass(frozen=True)
class Warehouse:
    """Where each table of the refresh lives under one root folder."""

    root: str

    def raw(self, feed: str) -> str:
        return f"{self.root}/bronze/{feed}_raw"

    def dim(self, dim: str) -> str:
        return f"{self.root}/silver/dim_{dim}"

    @property
    def fact(self) -> str:
        return f"{self.root}/silver/fact_visit"

    @property
    def kpi(self) -> str:
        return f"{self.root}/gold/hospital_disease_kpi"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def ingest_feeds(spark: SparkSession, landing: str, wh: Warehouse, max_files: int | None = 1) -> None:
    for feed, cols in FEED_COLUMNS.items():
        ingest_csv(spark, f"{landing}/{feed}", wh.raw(feed), wh.checkpoint(f"ingest_{feed}"), cols, max_files=max_files)


def load_dimensions(spark: SparkSession, wh: Warehouse) -> None:
    for dim in ("patient", "hospital", "diagnosis"):
        load_dimension(spark, dim, wh.raw(dim), wh.dim(dim), wh.checkpoint(f"dim_{dim}"))


def load_visits(spark: SparkSession, wh: Warehouse) -> None:
    load_fact(
        spark,
        wh.raw("visit"),
        wh.dim("patient"),
        wh.dim("hospital"),
        wh.dim("diagnosis"),
        wh.fact,
        wh.checkpoint("fact_visit"),
    )


def refresh(spark: SparkSession, landing: str, warehouse: str, max_files: int | None = 1) -> DataFrame:
    """Runs every stage once and returns the refreshed KPI table."""
    wh = Warehouse(warehouse.rstrip("/"))
    for layer in LAYERS:
        make_dirs(spark, f"{wh.root}/{layer}")
    ingest_feeds(spark, landing, wh, max_files=max_files)
    load_dimensions(spark, wh)
    load_visits(spark, wh)
    return build_kpis(spark, wh.fact, wh.kpi)
