"""Alerts for stays that are still open a number of days after admission.

A stay is open while the last landed line of its visit has an admission date
and no discharge date. Time is the landing day: a stay is alerted on the first
day on which it has been open for long enough, once. Only open stays without an
alert are kept between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.parsing import parse_date_strict
from wardline.operators.sequence import sequence_scan
from wardline.sources.landing import FEED_COLUMNS
from wardline.streaming.ingest import LINEAGE_ORDER, raw_schema
from wardline.streaming.loaders import _run
from wardline.streaming.storage import AppendTable, SnapshotTable

STAY_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("hospital_id", T.StringType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("is_open", T.BooleanType()),
        T.StructField("landing_day", T.DateType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("src_seq", T.LongType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.StringType()),
        T.StructField("alert_day", T.DateType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("hospital_id", T.StringType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("batch", T.IntegerType()),
    ]
)


def open_stay_alerts(spark: SparkSession, raw: str, stays: str, target: str, checkpoint: str, days: int = 30) -> int:
    """Appends an alert for each stay open for ``days`` days; returns the micro-batches run.

    ``raw`` is the raw visit table. Lines without a visit id are left out. Files
    are expected by landing day: a run has none that landed before those of the
    last one.
    """
    held, out = SnapshotTable(spark, stays), AppendTable(spark, target)
    out.ensure()
    columns, alert = STAY_SCHEMA.fieldNames(), ALERT_SCHEMA.fieldNames()[:-1]

    def apply(batch: DataFrame, batch_id: int) -> None:
        admitted = parse_date_strict("admission_date")
        fresh = batch.where(F.col("visit_id").isNotNull()).withColumns(
            {"is_open": admitted.isNotNull() & F.col("discharge_date").isNull(), "admission_date": admitted}
        )
        # A batch that is run again finds some of its lines among the stays kept already.
        lines = held.read(STAY_SCHEMA).unionByName(fresh.select(*columns)).dropDuplicates(["visit_id", *LINEAGE_ORDER])
        today = lines.agg(F.max("landing_day")).first()[0]
        # Each line describes its visit until the day before the next one lands.
        lines = sequence_scan(lines, "visit_id", LINEAGE_ORDER, lead=["landing_day"])
        last = F.least(F.date_sub("next_landing_day", 1), F.lit(today).cast("date"))
        due = F.greatest("landing_day", F.date_add("admission_date", days))
        open_long = lines.withColumn("alert_day", due).where(F.col("is_open") & (due <= last))
        first = open_long.groupBy("visit_id").agg(F.min_by(F.struct(*alert[1:]), F.struct(*LINEAGE_ORDER)).alias("_first"))
        alerted = out.read(ALERT_SCHEMA).select("visit_id")
        out.write_batch(first.select("visit_id", "_first.*").join(alerted, "visit_id", "left_anti"), batch_id)
        alerted = out.read(ALERT_SCHEMA).select("visit_id")
        waiting = lines.where(~F.col("has_next") & F.col("is_open")).join(alerted, "visit_id", "left_anti")
        held.write(waiting.select(*columns))

    return _run(AppendTable(spark, raw).stream(raw_schema(FEED_COLUMNS["visit"])), apply, checkpoint)


def read_open_stay_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts raised so far."""
    return AppendTable(spark, target).read(ALERT_SCHEMA).drop("batch")
