"""Landed files: expected headers, header checks and arrival order.

Each feed lands as headed CSV files named ``<feed>_<yyyymmdd>_<suffix>.csv``.
A file is loadable only when its header names the feed's columns in the
expected order; lines arrive in order of landing day, then file name, then line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.parsing import landing_day_of

# The columns each feed's header must name, in order.
FEED_COLUMNS: dict[str, list[str]] = {
    "visit": [
        "visit_id",
        "patient_id",
        "hospital_id",
        "admission_date",
        "discharge_date",
        "diagnosis_code",
        "cost",
    ],
    "patient": ["patient_id", "first_name", "last_name", "gender", "dob", "city"],
    "hospital": ["hospital_id", "hospital_name", "city", "bed_count"],
    "diagnosis": ["diagnosis_code", "diagnosis_desc"],
}

# The natural key of each feed is its first column.
FEED_KEYS: dict[str, str] = {feed: cols[0] for feed, cols in FEED_COLUMNS.items()}

# Table of landed lines for each feed.
FEED_TABLES: dict[str, str] = {
    "visit": "visit_feed",
    "patient": "patient_feed",
    "hospital": "hospital_feed",
    "diagnosis": "diagnosis_feed",
}

# Arrival order of landed lines.
ARRIVAL_ORDER = ["landing_day", "src_file", "src_line"]
# The same order as one whole number: a file's rank within its feed (by landing
# day, then name) times 2^31, plus the line number. Unique per line.
ARRIVAL = "arrival"


def header_names(header_line: str | Column) -> Column:
    """The header's column names, split at commas, trimmed and lower-cased."""
    h = F.col(header_line) if isinstance(header_line, str) else header_line
    return F.transform(F.split(h, ","), lambda x: F.lower(F.trim(x)))


def expected_header(feed: str | Column) -> Column:
    """The expected column list of a feed, NULL for an unknown feed."""
    f = F.col(feed) if isinstance(feed, str) else feed
    expr = None
    for name, cols in FEED_COLUMNS.items():
        arr = F.array(*[F.lit(c) for c in cols])
        expr = F.when(f == name, arr) if expr is None else expr.when(f == name, arr)
    return expr


def header_accepted(feed: str | Column, header_line: str | Column) -> Column:
    """True when the header names the feed's columns in order, ignoring case and spaces."""
    return F.coalesce(header_names(header_line) == expected_header(feed), F.lit(False))


def landed_file_status(landed_files: DataFrame) -> DataFrame:
    """landed_files with its landing day and whether its header is accepted."""
    return landed_files.select(
        "file_name",
        "feed",
        "header_line",
        "modified_at",
        landing_day_of("file_name").alias("landing_day"),
        header_accepted("feed", "header_line").alias("accepted"),
    )


def ranked_files(files: DataFrame) -> DataFrame:
    """One feed's files with ``_rank``, their place by landing day and name.

    Files are ranked within their day and the counts of earlier days are added,
    so a task sorts the files of a few days, not the whole list. The counts come
    as one map with an entry for each day. A join would make the planner take
    the list for a large table and shuffle the feed's lines to meet it.
    """
    days = files.groupBy("landing_day").agg(F.count(F.lit(1)).alias("_files"))
    earlier = Window.orderBy(F.col("landing_day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("landing_day", F.sum("_files").over(earlier).alias("_before")).where("landing_day IS NOT NULL")
    counts = before.agg(F.map_from_entries(F.collect_list(F.struct("landing_day", F.coalesce("_before", F.lit(0)))))).scalar()
    place = F.row_number().over(Window.partitionBy("landing_day").orderBy("file_name"))
    # Files without a day come before all days.
    return files.withColumn("_rank", place + F.coalesce(F.element_at(counts, F.col("landing_day")), F.lit(0)))


def accepted_lines(feed_lines: DataFrame, landed_files: DataFrame, feed: str, loadable: Column | None = None) -> DataFrame:
    """Lines of accepted files of one feed (or of those meeting ``loadable``), with their landing day.

    The landed-file list is small next to the lines; the planner broadcasts it
    when its estimated size is under the broadcast threshold and sort-merges
    otherwise.
    """
    status = landed_file_status(landed_files).where(F.col("feed") == feed)
    files = ranked_files(status).where(F.col("accepted") if loadable is None else loadable).select(
        F.col("file_name").alias("src_file"), "landing_day", "_rank"
    )
    lines = feed_lines.join(files, "src_file", "inner")
    arrival = F.col("_rank") * F.lit(1 << 31) + F.col("src_line").cast("long")
    return lines.withColumn(ARRIVAL, arrival).drop("_rank")


def arrival_key(*cols: str) -> Column:
    """A sortable struct of the arrival-order columns."""
    return F.struct(*[F.col(c) for c in (cols or ARRIVAL_ORDER)])
