"""Picking one version of each key by arrival order.

Both pickers are aggregations (min_by / max_by over an arrival-order struct),
so Spark combines them map-side before the shuffle: a key that holds a third
of all lines costs one partial row per input partition, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.landing import ARRIVAL


def _order_key(order: Sequence[str]):
    return F.struct(*[F.col(c) for c in order])


def _pick_by_number(
    df: DataFrame,
    key: str,
    position: str,
    values: list[str],
    pick,
    count_as: str | None,
    null_key_each: bool,
    keep_null_keys: bool = True,
) -> DataFrame:
    """Picks lines by a unique whole-number position: a hash aggregate, then a semi join.

    The aggregation buffers are numbers, so Spark aggregates with hash tables
    and combines map-side; only positions are shuffled to pick the winners.
    """
    aggs = [pick(position).alias("_win")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    if not keep_null_keys:
        grouped = df.where(F.col(key).isNotNull()).groupBy(key)
    elif null_key_each:
        grouped = df.groupBy(F.col(key), F.when(F.col(key).isNull(), F.col(position)).alias("_line"))
    else:
        grouped = df.groupBy(key)
    winners = grouped.agg(*aggs).select(F.col("_win").alias(position), *([count_as] if count_as else []))
    joined = df.join(winners, position, "inner" if count_as else "left_semi")
    return joined.select(key, *values, *([count_as] if count_as else []))


def first_per_key(
    df: DataFrame, key: str, order: Sequence[str] = (ARRIVAL,), values: Sequence[str] | None = None
) -> DataFrame:
    """One row per key, NULL included as a key of its own: its first-arriving line.

    Output columns are ``key`` followed by ``values`` (default: every other
    column). With a single ordering column holding a unique number per line
    (such as ``arrival``), the pick is a hash aggregate plus a semi join;
    otherwise a min_by over the ordering struct.
    """
    values = [c for c in (values or df.columns) if c != key]
    if len(order) == 1 and order[0] in df.columns:
        return _pick_by_number(df, key, order[0], values, F.min, None, null_key_each=False)
    picked = F.min_by(F.struct(*[F.col(c) for c in values]), _order_key(order))
    return df.groupBy(key).agg(picked.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str] = (ARRIVAL,),
    values: Sequence[str] | None = None,
    count_as: str | None = None,
    keep_null_keys: bool = True,
) -> DataFrame:
    """One row per non-NULL key holding its last-arriving line.

    Lines with a NULL key never match one another; with ``keep_null_keys`` each
    is kept as its own row. ``count_as`` adds the number of lines of the key
    (1 for a NULL-key row).
    """
    values = [c for c in (values or df.columns) if c != key]
    if len(order) == 1 and order[0] in df.columns:
        return _pick_by_number(df, key, order[0], values, F.max, count_as, null_key_each=True, keep_null_keys=keep_null_keys)
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), _order_key(order))
    aggs = [picked.alias("_v")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    if keep_null_keys:
        # One scan and one aggregation: a NULL-key line is a group of its own,
        # told apart by its arrival position, which is unique per line.
        line = F.when(F.col(key).isNull(), _order_key(order)).alias("_line")
        grouped = df.groupBy(F.col(key), line)
    else:
        grouped = df.where(F.col(key).isNotNull()).groupBy(key)
    return grouped.agg(*aggs).select(
        key, *[F.col(f"_v.{c}").alias(c) for c in values], *([count_as] if count_as else [])
    )


def distinct_versions(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Per non-NULL key, the number of distinct value tuples (NULL equal to NULL) and lines."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_distinct(F.struct(*[F.col(c) for c in values])).alias("versions"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
