"""Incremental ingest of landed CSV files into append-only raw tables.

Spark's file stream source finds new files and records them in the query's
checkpoint, so each file is read once across runs and restarts. Files are
read as headerless CSV with an all-string schema: the header line arrives as
the first row of each file, is checked against the feed's columns, and only
data lines of accepted files are appended. A file whose header names other
columns, or the same ones in another order, is refused and reported instead of
being loaded with its values under the wrong names.

Each raw row keeps where it came from: the file, the start offset of the file
split it was read in and its position inside that split. Together with the
landing day in the file name these order the lines of a feed exactly as they
arrived, which the dimension and fact loaders rely on.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.inference import inferred_type, parse_as, type_counts
from wardline.functions.parsing import landing_day_of
from wardline.streaming.storage import AppendTable, CountedBatches, make_dirs, read_text, write_text

# Lineage columns of raw rows; the first four order lines by arrival.
LINEAGE_ORDER = ["landing_day", "src_file", "src_offset", "src_seq"]
LINEAGE_SCHEMA = [
    T.StructField("src_file", T.StringType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("src_seq", T.LongType()),
    T.StructField("landing_day", T.DateType()),
    T.StructField("file_modified_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
]
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
        T.StructField("rejected_at", T.TimestampType()),
    ]
)
_CORRUPT = "_surplus"


def raw_schema(columns: list[str]) -> T.StructType:
    """Schema of a raw table: the feed's columns as text plus lineage and batch."""
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in columns]
        + LINEAGE_SCHEMA
        + [T.StructField("batch", T.IntegerType())]
    )


def _stored_columns(spark: SparkSession, source: str, checkpoint: str, columns: list[str] | None) -> list[str]:
    """The feed's column list, taken once and kept in the checkpoint folder.

    Given columns win on the first run; without them the header of the first
    landed file names them. Later runs reuse the stored list, so a file landed
    with another header cannot change the table's schema.
    """
    stored = read_text(spark, f"{checkpoint}/columns.json")
    if stored:
        return json.loads(stored)
    if not columns:
        header = spark.read.option("header", True).csv(source).schema
        columns = [f.name.strip().lower() for f in header.fields]
    make_dirs(spark, checkpoint)
    write_text(spark, f"{checkpoint}/columns.json", json.dumps(columns))
    return list(columns)


@dataclass
class IngestResult:
    """What one run of an ingest did."""

    batches: int
    table: str
    rejects: str


def _accepted_appender(
    columns: list[str], table: AppendTable, rejects: AppendTable, max_files: int | None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that checks the headers of a micro-batch and appends the lines of accepted files.

    All expressions are built here, once: for a micro-batch with one small file,
    building them takes longer than its jobs.
    """
    line = F.struct(*[F.col(c) for c in columns], F.col(_CORRUPT))
    at_start = F.col("_offset") == 0
    seq = F.monotonically_increasing_id()
    line_one = [F.col("_path"), F.col("_seq").alias("_hseq"), line.alias("_h"), F.col("_mtime")]
    lines_one = [F.min("_seq").alias("_hseq"), F.min_by(line, "_seq").alias("_h"), F.first("_mtime").alias("_mtime")]
    names = F.array(*[F.lower(F.trim(F.col(f"_h.{c}"))) for c in columns])
    expected = F.array(*[F.lit(c) for c in columns])
    verdict_columns = [
        F.col("_path"),
        F.col("_hseq"),
        F.col("_mtime"),
        (F.col(f"_h.{_CORRUPT}").isNull() & (names == expected)).alias("_ok"),
        F.coalesce(F.col(f"_h.{_CORRUPT}"), F.concat_ws(",", *[F.col(f"_h.{c}") for c in columns])).alias("header"),
    ]
    is_data = F.col("_hseq").isNotNull() & ~(at_start & (F.col("_seq") == F.col("_hseq")))
    data_columns = [
        *[F.col(c) for c in columns],
        F.col("_path").alias("src_file"),
        F.col("_offset").alias("src_offset"),
        F.col("_seq").alias("src_seq"),
        landing_day_of(F.col("_path")).alias("landing_day"),
        F.col("_mtime").alias("file_modified_at"),
        F.current_timestamp().alias("ingested_at"),
    ]
    refused_columns = [
        F.col("_path").alias("src_file"),
        F.col("header"),
        F.col("_mtime").alias("file_modified_at"),
        F.current_timestamp().alias("rejected_at"),
    ]

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_seq", seq)
        if max_files != 1:
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Line 1 of a file is the first row of the split that starts at offset 0.
            starts = rows.where(at_start)
            if max_files == 1:  # reads no further than that line
                heads = starts.select(*line_one).limit(1)
            else:
                heads = starts.groupBy("_path").agg(*lines_one)
            verdict = heads.select(*verdict_columns)
            any_refused = True
            if max_files:
                # One verdict per file of the micro-batch: bounded by the files per trigger.
                # Most micro-batches are small, so each job that they don't need counts.
                found = (verdict if max_files == 1 else verdict.coalesce(1)).collect()
                any_refused = not all(v["_ok"] for v in found)
                heads_of = [F.lit(x) for v in found if v["_ok"] for x in (v["_path"], v["_hseq"])]
                header = F.element_at(F.create_map(*heads_of), F.col("_path")) if heads_of else F.lit(None).cast("long")
                accepted = rows.withColumn("_hseq", header)
            else:
                accepted = rows.join(verdict.where("_ok").select("_path", "_hseq"), "_path")
            table.write_batch(accepted.where(is_data).select(*data_columns), batch_id)
            if any_refused or batch_id == 0:  # the first one creates the table
                rejects.write_batch(verdict.where("not _ok").select(*refused_columns), batch_id)
        finally:
            if max_files != 1:
                rows.unpersist()

    return append


def ingest_csv(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    columns: list[str] | None = None,
    max_files: int | None = 1,
    rejects: str | None = None,
) -> IngestResult:
    """Loads files landed in ``source`` since the last run into the raw table ``target``.

    Runs the backlog to completion (``availableNow``) and returns. ``max_files``
    caps files per micro-batch (one by default; raise it for large backlogs).
    Files with an old modification time are still loaded: the file source's
    age limit is set far beyond any backlog. Refused files are appended to
    ``rejects`` (default: ``<target>_rejected``).
    """
    cols = _stored_columns(spark, source, checkpoint, columns)
    table = AppendTable(spark, target)
    refused = AppendTable(spark, rejects or f"{target.rstrip('/')}_rejected")
    table.ensure()
    refused.ensure()
    make_dirs(spark, source)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols] + [T.StructField(_CORRUPT, T.StringType())])
    reader = (
        spark.readStream.schema(schema)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        # A quote within a quoted value is doubled; a backslash is an ordinary character.
        .option("quote", '"')
        .option("escape", '"')
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("maxFileAge", "36500d")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.csv(source).select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_offset"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    load = CountedBatches(_accepted_appender(cols, table, refused, max_files))
    query = (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return IngestResult(load.count, table.path, refused.path)


def read_raw(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The raw table's feed columns (lineage dropped)."""
    return AppendTable(spark, target).read(raw_schema(columns)).select(*columns)


def read_typed(spark: SparkSession, target: str, checkpoint: str, columns: list[str]) -> DataFrame:
    """The raw table's feed columns with types inferred from the first file that it has.

    The types are kept in the checkpoint folder, so files loaded later can't
    change them. Values that don't fit are NULL; the raw table keeps their text.
    """
    rows = AppendTable(spark, target).read(raw_schema(columns))
    stored = read_text(spark, f"{checkpoint}/types.json")
    if stored:
        types = json.loads(stored)
    else:
        first = rows.agg(F.min(F.struct("landing_day", "src_file"))["src_file"]).first()[0]
        of_first = rows.where(F.col("src_file") == F.lit(first)).agg(*[type_counts(c).alias(c) for c in columns])
        types = of_first.select(*[inferred_type(F.col(c)).alias(c) for c in columns]).first().asDict()
        if first is not None:
            make_dirs(spark, checkpoint)
            write_text(spark, f"{checkpoint}/types.json", json.dumps(types))
    return rows.select(*[parse_as(c, types[c]).alias(c) for c in columns])
