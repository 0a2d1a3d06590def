"""Tables stored in the order in which they are read most."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.readmission import SEQUENCE_ORDER
from wardline.plans.silver import patient_dimension, rebuild_fact
from wardline.session import checkpoint_dir, materialize
from wardline.sources.tables import Feeds

# A bucket is sorted by one task, so the number of buckets follows the table's size.
ROWS_PER_BUCKET = 5_000_000
FEWEST_BUCKETS = 8


def store_by_key(tables: dict[str, DataFrame], key: str, order: dict[str, list[str]], location: str, buckets: int) -> None:
    """Saves each table, bucketed by ``key`` and sorted within buckets, as a catalog table of its name.

    Tables with the same number of buckets join on the key without moving rows.
    Rows without a key are left out: they join nothing and would fill one bucket.
    """
    for name, df in tables.items():
        dealt = df.where(F.col(key).isNotNull()).repartition(buckets, key)
        writer = dealt.write.bucketBy(buckets, key).sortBy(key, *order.get(name, []))
        writer.option("path", f"{location}/{name}").saveAsTable(name)


def visit_sequence(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Each visit with its place in the patient's visits, the days since the last one, and who the patient is."""
    mine = Window.partitionBy("patient_id").orderBy(*SEQUENCE_ORDER)
    # Sending the patients to every task would move them, so the join by buckets is asked for.
    joined = visits.join(patients.hint("merge"), "patient_id", "left")
    return joined.select(
        "patient_id",
        F.row_number().over(mine).alias("visit_no"),
        "visit_id",
        "hospital_id",
        "admission_date",
        "discharge_date",
        F.datediff("admission_date", F.lag("discharge_date").over(mine)).alias("days_since_last_visit"),
        "gender",
        "dob",
        "city",
    )


def visits_stored_by_patient(spark: SparkSession, folder: str, prefix: str | None = None, location: str | None = None) -> DataFrame:
    """Stores visits and patients grouped by patient and returns each patient's visits in order.

    The catalog tables are ``<prefix>_visits`` and ``<prefix>_patients``, by
    default with a new prefix; their files go to ``location`` (default: a new
    folder in the checkpoint folder). Reading the result moves no data.
    """
    feeds = Feeds.read(spark, folder)
    prefix = prefix or f"by_patient_{uuid.uuid4().hex}"
    visits = materialize(rebuild_fact(feeds, ["patient_id", "hospital_id", "diagnosis_desc", "cost", *SEQUENCE_ORDER]))
    buckets = max(FEWEST_BUCKETS, -(-visits.count() // ROWS_PER_BUCKET))
    tables = {f"{prefix}_visits": visits, f"{prefix}_patients": patient_dimension(feeds)}
    store_by_key(tables, "patient_id", {f"{prefix}_visits": SEQUENCE_ORDER}, location or f"{checkpoint_dir(spark)}/{prefix}", buckets)
    return visit_sequence(*[spark.table(name) for name in tables])
