"""As-of joins: each row meets the version of its key that held at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.sequence import sequence_scan


def as_of_join(left: DataFrame, versions: DataFrame, key: str, at: str, since: str, number: str, values: Sequence[str]) -> DataFrame:
    """``left`` with ``number`` and ``values`` of the last version that held at the time ``at``.

    ``versions`` has each key's versions numbered from 1 in the order of
    ``since``, the time from which they hold. Both tables are put into one
    sequence per key, in which the versions passed so far are counted: the count
    is the number of the version that a row meets. So no row is compared with
    versions that it doesn't meet, and keys with very many rows are split.
    Rows that meet no version, or have no key or time, get NULLs.
    """
    versions = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    rows = left.select(F.col(key).alias("_key"), F.col(at).alias("_time"), F.lit(0).alias("_is_version"), F.struct(*left.columns).alias("_row"))
    marks = versions.select(F.col(key).alias("_key"), F.col(since).alias("_time"), F.lit(1).alias("_is_version"))
    both = rows.unionByName(marks, allowMissingColumns=True).withColumn("_rank", 1 - F.col("_is_version"))
    counted = sequence_scan(both, "_key", ["_time", "_rank"], running_sum=["_is_version"]).where("_is_version = 0")
    met = versions.select(F.col(key).alias("_key"), F.col(number).alias("_number"), F.struct(number, *values).alias("_version"))
    on = (F.col("_met._key") == F.col("_counted._key")) & (F.col("_met._number") == F.col("_counted.cum__is_version"))
    joined = counted.alias("_counted").join(met.alias("_met"), on, "left")
    return joined.select("_row.*", *[F.col(f"_version.{c}").alias(c) for c in (number, *values)])
