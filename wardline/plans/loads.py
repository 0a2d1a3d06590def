"""Ways to load landed feeds: yearly upserts, strictly typed files, files refused for their column order, and inferred types."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.inference import TYPES, inferred_type, type_counts
from wardline.functions.parsing import parse_date_strict, parse_money
from wardline.operators.versions import latest_per_key
from wardline.schemas import typed_visits
from wardline.session import checkpoint_dir, store
from wardline.sources.landing import ARRIVAL, FEED_COLUMNS, accepted_lines, expected_header, header_names, landed_file_status
from wardline.sources.tables import Feeds
from wardline.streaming.storage import child_names
from wardline.streaming.upsert import KeyedTable

VISIT_COLUMNS = FEED_COLUMNS["visit"]
VISIT_VALUES = [c for c in VISIT_COLUMNS if c != "visit_id"]
# Typed visit columns in the order in which bad values are named.
TYPED = {"admission_date": parse_date_strict, "discharge_date": parse_date_strict, "cost": parse_money}


def visit_upsert_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """What each landing year's visits insert, update and leave alone in a table keyed by visit id.

    The table is kept at ``target`` (default: a new folder in the checkpoint
    folder). There is one load, and one result row, for each landing year.
    """
    lines = Feeds.read(spark, folder).accepted("visit").withColumn("landing_year", F.year("landing_day"))
    lines = store(lines.select(*VISIT_COLUMNS, ARRIVAL, "landing_year"), "visit-lines")
    table = KeyedTable(
        spark, target or f"{checkpoint_dir(spark)}/visits-{uuid.uuid4().hex}", "visit_id", order=[ARRIVAL], identity=[ARRIVAL]
    )
    years = lines.groupBy("landing_year").agg(F.count(F.lit(1)).alias("lines")).orderBy("landing_year").collect()
    history, rows = [], table.read().count() if table.exists() else 0
    for year, count in years:
        load = table.upsert(lines.where(F.col("landing_year").eqNullSafe(F.lit(year))).drop("landing_year"))
        rows += load.inserted
        history.append((year, count, load.inserted, load.updated, load.unchanged, load.superseded, rows))
    schema = "landing_year int, lines long, inserted long, updated long, unchanged long, superseded long, table_rows long"
    return spark.createDataFrame(history, schema)


def _bad(column: str) -> Column:
    return F.col(column).isNotNull() & TYPED[column](column).isNull()


def typed_or_fail(lines: DataFrame) -> DataFrame:
    """Visit lines typed strictly: the job fails at a date or cost that doesn't parse, naming it."""
    return lines.withColumns(
        {
            c: F.when(_bad(c), F.raise_error(F.concat(F.lit(f"bad {c}: "), F.col(c)))).otherwise(parse(c))
            for c, parse in TYPED.items()
        }
    )


def strict_visit_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every accepted visit file, whether all its dates and costs parse, and its first value that doesn't.

    The typed lines of files without a bad value are written to ``target``
    (default: a new folder in the checkpoint folder).
    """
    feeds = Feeds.read(spark, folder)
    lines = feeds.accepted("visit")
    bad = None
    for place, column in enumerate(TYPED):
        named = F.struct(
            F.col("src_line").alias("bad_line"), F.lit(place).alias("place"), F.lit(column).alias("bad_column"), F.col(column).alias("bad_value")
        )
        bad = F.when(_bad(column), named) if bad is None else bad.when(_bad(column), named)
    per_file = lines.select("src_file", bad.alias("_bad")).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count("_bad").alias("bad_lines"), F.min("_bad").alias("_first")
    )
    status = landed_file_status(feeds.landed_files).where(F.col("accepted") & (F.col("feed") == "visit"))
    report = store(
        status.join(per_file, F.col("file_name") == F.col("src_file"), "left").select(
            "file_name",
            F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
            (F.coalesce("bad_lines", F.lit(0)) == 0).alias("loaded"),
            *[F.col(f"_first.{c}").alias(c) for c in ("bad_line", "bad_column", "bad_value")],
        ),
        "strict-load-report",
    )
    loaded = report.where("loaded").select(F.col("file_name").alias("src_file"))
    good = typed_visits(lines.join(loaded, "src_file", "left_semi"))
    store(good.select(*VISIT_COLUMNS, "src_file", "src_line"), "strict-visits", target)
    return report


def recoverable() -> Column:
    """Whether a refused file's header has all expected names, once each, in another order."""
    return ~F.col("accepted") & F.coalesce(
        F.array_sort(header_names("header_line")) == F.array_sort(expected_header("feed")), F.lit(False)
    )


def append_files(lines: DataFrame, target: str) -> None:
    """Adds the lines of files that ``target`` doesn't have yet, each file in a folder of its own."""
    spark = lines.sparkSession
    if child_names(spark, target):
        known = spark.read.schema("src_file string").parquet(target).select("src_file").distinct()
        lines = lines.join(known, "src_file", "left_anti")
    lines.write.mode("append").partitionBy("src_file").parquet(target)


def refused_visit_recovery(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Visits added or changed by files that were refused only for the order of their columns.

    Their values are matched by column name and written to ``target`` (default:
    a new folder in the checkpoint folder), each file once however often this
    runs. ``still_refused`` lists the files that no order of columns can mend.
    """
    feeds = Feeds.read(spark, folder)
    lines = accepted_lines(feeds.visit, feeds.landed_files, "visit", loadable=F.col("accepted") | recoverable())
    # Empty fields of a file are missing values.
    lines = lines.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in VISIT_COLUMNS})
    files = landed_file_status(feeds.landed_files).where((F.col("feed") == "visit") & recoverable())
    files = files.select(F.col("file_name").alias("src_file"))
    recovered = lines.join(files, "src_file", "left_semi").select("src_file", "src_line", ARRIVAL, *VISIT_COLUMNS)
    recovered = store(recovered, "recovered-visits")
    append_files(recovered.drop(ARRIVAL), target or f"{checkpoint_dir(spark)}/raw-visits-{uuid.uuid4().hex}")

    ids = recovered.where(F.col("visit_id").isNotNull()).select("visit_id").distinct()
    others = lines.join(files, "src_file", "left_anti").join(ids, "visit_id", "left_semi")
    before = latest_per_key(others, "visit_id", values=[*VISIT_VALUES, ARRIVAL], keep_null_keys=False)
    after = latest_per_key(recovered, "visit_id", values=[*VISIT_VALUES, ARRIVAL, "src_file"], keep_null_keys=False)
    old, new = (F.struct(*[F.col(f"{side}.{c}").alias(c) for c in VISIT_VALUES]) for side in ("b", "a"))
    both = after.alias("a").join(before.alias("b"), "visit_id", "left")
    added = F.col(f"b.{ARRIVAL}").isNull()
    changed = (F.col(f"a.{ARRIVAL}") > F.col(f"b.{ARRIVAL}")) & ~old.eqNullSafe(new)
    return both.where(added | changed).select(
        "visit_id", F.when(added, "added").otherwise("changed").alias("change"), *[F.col(f"a.{c}") for c in VISIT_VALUES], "src_file"
    )


def still_refused(landed_files: DataFrame) -> DataFrame:
    """Refused files whose header lacks a name or has an unknown or repeated one."""
    return landed_file_status(landed_files).where(~F.col("accepted") & ~recoverable()).select("file_name", "feed", "header_line")


def inferred_columns(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Each column's type in the first file of ``lines``, and how many values of later files don't fit it.

    Empty values are missing ones and fit every type.
    """
    lines = lines.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})
    found = [
        F.struct(F.lit(n).alias("position"), F.lit(c).alias("column_name"), type_counts(c).alias("counts")) for n, c in enumerate(columns, 1)
    ]
    per_file = lines.groupBy("src_file").agg(F.min(ARRIVAL).alias("place"), F.array(*found).alias("columns"))
    per_file = store(per_file.select("src_file", "place", F.inline("columns")), "column-types")
    first = per_file.groupBy("position").agg(F.min(F.struct("place", "counts")).alias("first"))
    first = first.select("position", F.col("first.place").alias("first_place"), inferred_type(F.col("first.counts")).alias("inferred_type"))
    fitting = F.coalesce(*[F.when(F.col("inferred_type") == kind, F.col(f"counts.{kind}")) for kind in TYPES])
    later = F.when(F.col("place") > F.col("first_place"), F.col("counts.string") - fitting).otherwise(0)
    # ``first`` has one row for each column of the feed.
    judged = per_file.join(F.broadcast(first), "position").withColumn("misfits", later)
    return judged.groupBy("position", "column_name", "inferred_type").agg(
        F.sum("misfits").alias("misfits"),
        F.min(F.when(F.col("misfits") > 0, F.struct("place", "src_file")))["src_file"].alias("first_misfit_file"),
    )


def feed_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Column types that each feed's first accepted file suggests, and later values that don't fit them."""
    feeds = Feeds.read(spark, folder)
    found = [
        inferred_columns(feeds.accepted(feed), columns).select(
            F.lit(feed).alias("feed"), "position", "column_name", "inferred_type", "misfits", "first_misfit_file"
        )
        for feed, columns in FEED_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, found)
