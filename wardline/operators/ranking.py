"""Row numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import materialize

# Spark puts the partition above this bit of a monotonically increasing id and
# the row's place within the partition below it.
_ROW_BITS = 33


def numbered(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``df`` with each row's place (from 0) in the given order over all rows.

    Rows are dealt out by ranges of the order and sorted within each range;
    the count of rows in earlier ranges, one number per partition, is added.
    Ties get different places. The numbered rows are written once.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    placed = materialize(placed)
    part = F.shiftrightunsigned("_id", _ROW_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + within)
        .drop("_part", "_start", "_id")
    )
