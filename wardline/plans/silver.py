"""Silver layer rebuilt in batch: dimensions and the enriched visit fact.

Dimensions keep the first-arriving version of each key; the fact keeps the
last-arriving line of each visit id plus every line without an id. The
streaming loaders in ``wardline.streaming`` maintain the same tables
incrementally; these batch forms rebuild them from every landed line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.enrich import enrich_visits
from wardline.operators.versions import first_per_key, latest_per_key
from wardline.schemas import (
    DIAGNOSIS_DIM_COLUMNS,
    FACT_COLUMNS,
    HOSPITAL_DIM_COLUMNS,
    PATIENT_DIM_COLUMNS,
    typed_hospitals,
    typed_patients,
    typed_visits,
)
from wardline.sources.landing import ARRIVAL_ORDER, FEED_COLUMNS
from wardline.sources.tables import Feeds


def patient_dimension(feeds: Feeds) -> DataFrame:
    """First version of each patient (NULL id a key of its own), typed, with digest."""
    raw = first_per_key(feeds.accepted("patient"), "patient_id", values=FEED_COLUMNS["patient"])
    return typed_patients(raw).select(*PATIENT_DIM_COLUMNS)


def hospital_dimension(feeds: Feeds) -> DataFrame:
    """First version of each hospital, with bed_count as an int."""
    raw = first_per_key(feeds.accepted("hospital"), "hospital_id", values=FEED_COLUMNS["hospital"])
    return typed_hospitals(raw).select(*HOSPITAL_DIM_COLUMNS)


def diagnosis_dimension(feeds: Feeds) -> DataFrame:
    """First description of each diagnosis code."""
    return first_per_key(feeds.accepted("diagnosis"), "diagnosis_code", values=FEED_COLUMNS["diagnosis"]).select(
        *DIAGNOSIS_DIM_COLUMNS
    )


def current_visit_lines(feeds: Feeds, with_lineage: bool = False) -> DataFrame:
    """Last-arriving accepted line of each visit id, plus every NULL-id line."""
    values = FEED_COLUMNS["visit"] + (ARRIVAL_ORDER if with_lineage else [])
    return latest_per_key(feeds.accepted("visit"), "visit_id", values=values)


def rebuild_fact(feeds: Feeds, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """The enriched visit fact from every accepted line and the dimensions that ``columns`` need."""
    visits = typed_visits(current_visit_lines(feeds))
    return enrich_visits(visits, patient_dimension(feeds), hospital_dimension(feeds), diagnosis_dimension(feeds), columns=columns)


def visit_enrichment_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the visit fact in one batch, refreshing attributes that landed late."""
    return rebuild_fact(Feeds.read(spark, folder))


def visit_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit id's last-arriving raw line, with its source and line count."""
    feeds = Feeds.read(spark, folder)
    values = [c for c in FEED_COLUMNS["visit"] if c != "visit_id"] + ["src_file", "src_line"]
    return latest_per_key(
        feeds.accepted("visit"), "visit_id", values=values, count_as="lines", keep_null_keys=False
    )


def visit_typed_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Current raw visits typed leniently, with the length of stay in days."""
    latest = visit_latest_version(spark, folder)
    typed = typed_visits(latest)
    return typed.select(
        "visit_id",
        "patient_id",
        "hospital_id",
        "diagnosis_code",
        "admission_date",
        "discharge_date",
        "cost",
        F.datediff("discharge_date", "admission_date").alias("length_of_stay"),
    )


def patient_name_digest(spark: SparkSession, folder: str) -> DataFrame:
    """The pipe-joined SHA-256 name digest of every patient line."""
    from wardline.functions.digest import name_digest

    lines = Feeds.read(spark, folder).patient
    return lines.select("src_file", "src_line", "patient_id", name_digest("first_name", "last_name").alias("name_digest"))
