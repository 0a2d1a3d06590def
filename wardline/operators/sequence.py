"""Per-entity sequences that stay balanced when one entity is huge.

A plain ``Window.partitionBy(entity)`` sends every row of an entity to one
task. Readmissions are sequenced per patient, and all lines without a patient
form a single sequence, so one key can hold a large share of the fact. This
operator first counts rows per entity. Ordinary entities use the plain window.
Entities with more rows than an average partition and a fixed minimum (there are at most as many
of them as partitions, so their key list is small enough to broadcast) are
range-partitioned on (entity, order...) instead: Spark samples the sort keys
and cuts the global order into chunks of similar size, so a hot entity is
split across many chunks. Each chunk is windowed on its own, and the few rows
at chunk edges are completed from a small table with one row per chunk.

Rows that tie on every ordering column stay together (a range partitioner
sends equal keys to one chunk), so ties behave as in a plain window.

The windowed chunks are written once with a reliable ``checkpoint()`` (into
the session's checkpoint folder) because two branches read them: a second
range exchange would sample its own bounds and cut the order elsewhere. The
checkpoint also cuts the lineage, so a lost executor re-reads the chunks
instead of recomputing the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import checkpoint_dir, store

_CHUNK = "_seq_chunk"
# One task sorts this many rows of an entity in a few seconds, so fewer are not worth splitting.
HOT_ROWS = 1_000_000


def _sort_cols(entity: str, order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in [entity, *order]]


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def sequence_scan(
    df: DataFrame,
    entity: str,
    order: Sequence[str],
    lag: Sequence[str] = (),
    lead: Sequence[str] = (),
    running_sum: Sequence[str] = (),
    chunks: int | None = None,
    lag_prefix: str = "prev_",
    lead_prefix: str = "next_",
    sum_prefix: str = "cum_",
    hot_rows: int | None = None,
) -> DataFrame:
    """Adds, for each row of each entity's sequence (ascending, NULLs first):

    - ``prev_<c>`` for c in ``lag``: c of the row before (NULL for the first);
    - ``next_<c>`` for c in ``lead``: c of the row after (NULL for the last);
    - ``cum_<c>`` for c in ``running_sum``: sum of c over the rows so far, inclusive;
    - ``has_prev`` / ``has_next``: whether such a row exists.

    Input columns of these names are replaced, so a sequence can be taken over
    the result of another. NULL entities form one sequence of their own. The
    input is stored once as a Parquet table in the checkpoint folder, which costs less than computing it for the count and
    again for the sequence, and takes a fraction of the disk that checkpointed rows would. Entities with more than ``hot_rows`` rows (default: ``HOT_ROWS``, or the input's
    rows divided by the partition count if that is more) are sequenced by the range-chunked path, all others by a plain
    window partitioned by entity.
    """
    spark = df.sparkSession
    added = ["has_prev", "has_next", *[f"{lag_prefix}{c}" for c in lag], *[f"{lead_prefix}{c}" for c in lead]]
    df = df.drop(*added, *[f"{sum_prefix}{c}" for c in running_sum])
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = store(df, "sequence")
    names = dict(lag_prefix=lag_prefix, lead_prefix=lead_prefix, sum_prefix=sum_prefix)
    total = source.count()
    limit = hot_rows if hot_rows is not None else max(HOT_ROWS, -(-total // n))
    hot = source.groupBy(entity).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit).select(entity)
    hot_keys = hot.collect()  # at most total / limit rows, so at most n
    if not hot_keys:
        return _windowed(source, entity, order, lag, lead, running_sum, **names)
    keys = spark.createDataFrame(hot_keys, hot.schema)
    is_hot = source[entity].eqNullSafe(keys[entity])
    normal = source.join(F.broadcast(keys), is_hot, "left_anti")
    heavy = source.join(F.broadcast(keys), is_hot, "left_semi")
    plain = _windowed(normal, entity, order, lag, lead, running_sum, **names)
    split = _chunked(heavy, entity, order, lag, lead, running_sum, n, **names)
    return plain.unionByName(split)


def _windowed(
    df: DataFrame,
    entity: str,
    order: Sequence[str],
    lag: Sequence[str],
    lead: Sequence[str],
    running_sum: Sequence[str],
    lag_prefix: str,
    lead_prefix: str,
    sum_prefix: str,
) -> DataFrame:
    """The plain path: one window partition per entity."""
    w = Window.partitionBy(entity).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.col(c) for c in df.columns]
    cols += [F.lag(F.lit(1)).over(w).isNotNull().alias("has_prev"), F.lead(F.lit(1)).over(w).isNotNull().alias("has_next")]
    cols += [F.lag(c).over(w).alias(f"{lag_prefix}{c}") for c in lag]
    cols += [F.lead(c).over(w).alias(f"{lead_prefix}{c}") for c in lead]
    cols += [F.sum(c).over(run).alias(f"{sum_prefix}{c}") for c in running_sum]
    return df.select(*cols)


def _chunked(
    df: DataFrame,
    entity: str,
    order: Sequence[str],
    lag: Sequence[str],
    lead: Sequence[str],
    running_sum: Sequence[str],
    n: int,
    lag_prefix: str,
    lead_prefix: str,
    sum_prefix: str,
) -> DataFrame:
    """The split path for hot entities: range chunks completed at their edges.

    Adds, for each row of each entity's sequence (ascending, NULLs first):

    - ``prev_<c>`` for c in ``lag``: c of the row before (NULL for the first);
    - ``next_<c>`` for c in ``lead``: c of the row after (NULL for the last);
    - ``cum_<c>`` for c in ``running_sum``: sum of c over the rows so far, inclusive;
    - ``has_prev`` / ``has_next``: whether such a row exists.

    NULL entities form one sequence of their own.
    """
    spark = df.sparkSession
    sort_cols = _sort_cols(entity, order)
    ranged = df.repartitionByRange(n, *sort_cols).withColumn(_CHUNK, F.spark_partition_id())
    w = Window.partitionBy(_CHUNK).orderBy(*sort_cols)
    ent = F.col(entity)

    cols = [F.col(c) for c in ranged.columns]
    cols += [F.lag(entity).over(w).alias("_prev_ent"), F.lag(F.lit(1)).over(w).isNull().alias("_first")]
    cols += [F.lead(entity).over(w).alias("_next_ent"), F.lead(F.lit(1)).over(w).isNull().alias("_last")]
    cols += [F.lag(c).over(w).alias(f"_lag_{c}") for c in lag]
    cols += [F.lead(c).over(w).alias(f"_lead_{c}") for c in lead]
    # Running sums restart at each entity: sum within (chunk, entity) up to the row.
    w_ent = Window.partitionBy(_CHUNK, entity).orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cols += [F.sum(c).over(w_ent).alias(f"_run_{c}") for c in running_sum]
    # Both the chunk edges and the rows must read the same chunking. Persisting
    # before the checkpoint lets Spark write the files without recomputing.
    checkpoint_dir(spark)
    windowed = ranged.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inner = windowed.checkpoint(eager=True)
    finally:
        windowed.unpersist()

    # One row per non-empty chunk: its first and last entity, the values that a
    # neighbouring chunk needs, and the last entity's sums within the chunk.
    edge_aggs = [
        F.min_by(F.struct(ent.alias("e"), *[F.col(c) for c in lead]), F.struct(*sort_cols_plain(entity, order))).alias("head"),
        F.max_by(
            F.struct(ent.alias("e"), *[F.col(c) for c in lag], *[F.col(f"_run_{c}") for c in running_sum]),
            F.struct(*sort_cols_plain(entity, order)),
        ).alias("tail"),
    ]
    edges = inner.where(F.col("_first") | F.col("_last")).groupBy(_CHUNK).agg(*edge_aggs)
    wc = Window.orderBy(_CHUNK)
    edge_cols = [F.col(_CHUNK)]
    edge_cols.append(F.lag("tail").over(wc).alias("_before"))
    edge_cols.append(F.lead("head").over(wc).alias("_after"))
    boundary = edges.select(*edge_cols)
    if running_sum:
        # Carry-in for the chunk's first entity: sums of the same entity in the
        # chunks before it. Those chunks are contiguous, so a running sum of
        # tail sums per tail entity, read from the previous chunk, is enough.
        wt = Window.partitionBy(F.col("tail.e")).orderBy(_CHUNK).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carried = edges.select(
            _CHUNK,
            F.col("tail.e").alias("_tail_e"),
            *[F.sum(F.col(f"tail._run_{c}")).over(wt).alias(f"_carry_{c}") for c in running_sum],
        )
        carry_prev = carried.select(
            _CHUNK,
            F.lag("_tail_e").over(wc).alias("_carry_e"),
            *[F.lag(f"_carry_{c}").over(wc).alias(f"_carry_{c}") for c in running_sum],
        )
        boundary = boundary.join(carry_prev, _CHUNK)

    out = inner.join(F.broadcast(boundary), _CHUNK, "left")
    before_e = F.col("_before.e")
    after_e = F.col("_after.e")
    has_prev_inside = ~F.col("_first") & _same(F.col("_prev_ent"), ent)
    has_prev_edge = F.col("_first") & F.col("_before").isNotNull() & _same(before_e, ent)
    has_next_inside = ~F.col("_last") & _same(F.col("_next_ent"), ent)
    has_next_edge = F.col("_last") & F.col("_after").isNotNull() & _same(after_e, ent)

    result = [F.col(c) for c in df.columns]
    result += [(has_prev_inside | has_prev_edge).alias("has_prev"), (has_next_inside | has_next_edge).alias("has_next")]
    for c in lag:
        result.append(
            F.when(has_prev_inside, F.col(f"_lag_{c}"))
            .when(has_prev_edge, F.col(f"_before.{c}"))
            .alias(f"{lag_prefix}{c}")
        )
    for c in lead:
        result.append(
            F.when(has_next_inside, F.col(f"_lead_{c}"))
            .when(has_next_edge, F.col(f"_after.{c}"))
            .alias(f"{lead_prefix}{c}")
        )
    for c in running_sum:
        carry = F.when(_same(F.col("_carry_e"), ent), F.col(f"_carry_{c}"))
        result.append((F.col(f"_run_{c}") + F.coalesce(carry, F.lit(0))).alias(f"{sum_prefix}{c}"))
    return out.select(*result)


def sort_cols_plain(entity: str, order: Sequence[str]) -> list[Column]:
    """Ordering struct members for min_by / max_by: NULLs sort first in structs."""
    return [F.col(c) for c in [entity, *order]]
