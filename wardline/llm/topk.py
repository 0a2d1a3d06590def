"""Exact top-k search by inner product with pivot-table elimination.

Every vector's distances to some pivot vectors are computed once and stored
beside it. By the triangle inequality, the distance of a query and a vector is
at least the difference of their distances to any pivot; the largest such
difference over all pivots is the bound. As a squared distance is the two
squared lengths less twice the inner product, it bounds the score from above.
A query's candidates are scored in the order of their bounds until the next
bound falls below its k-th best score, so the result is exact.

Queries meet all rows block by block: a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import materialize

BLOCK = 4096
_EXACT = 2.0**53


def quantized(vector: str, scale: int) -> Column:
    """Components times ``scale``, rounded down to whole numbers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _usable(key: str, vector: str) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.col(key).isNotNull() & F.col(vector).isNotNull() & ~F.coalesce(odd, F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def pivot_table(vectors: DataFrame, pivots: int) -> DataFrame:
    """(id, vector, size, far) with ``far``, the distances to the pivots of the vector's size.

    Pivots are the ``pivots`` vectors whose ids have the smallest hashes.
    """
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()
    chosen = [np.array(r[0], float) for r in chosen]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = []
            for v in batch.column("vector"):
                v = np.array(v.as_py(), float)
                far.append([float(np.linalg.norm(v - p)) for p in chosen if len(p) == len(v)])
            yield batch.append_column("far", pa.array(far, pa.list_(pa.float64())))

    return materialize(vectors.mapInArrow(measure, "id long, vector array<long>, size int, far array<double>"))


def _best(query: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best rows of one block."""
    if not query.num_rows or not rows.num_rows:
        return pa.table([pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])
    q, x = _matrix(query.column("vector"), np.int64), _matrix(rows.column("vector"), np.int64)
    # Doubles hold these sums exactly (and are faster) unless components are huge.
    largest = max(np.abs(q).max(initial=0), np.abs(x).max(initial=0))
    if float(largest) ** 2 * max(q.shape[1], 1) < _EXACT:
        q, x = q.astype(float), x.astype(float)
    ids, asked = rows.column("id").to_numpy(), query.column("id").to_numpy()
    far_q, far_x = _matrix(query.column("far"), float), _matrix(rows.column("far"), float)
    square_q, square_x = (np.square(m.astype(float)).sum(axis=1) for m in (q, x))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i, own in enumerate(asked):
        apart = np.abs(far_x - far_q[i]).max(axis=1, initial=0.0)
        most = (square_q[i] + square_x - apart * apart) / 2
        # Room for rounding in the distances; a bound that is too high costs time only.
        most += 1e-9 * (square_q[i] + square_x) + 1e-3
        most[ids == own] = -np.inf
        order = np.argsort(-most)[: len(ids) - int((ids == own).sum())]
        best_ids, best, at, step = ids[:0], x[:0, :0].sum(axis=1), 0, 8 * k
        while at < len(order) and (len(best) < k or most[order[at]] >= best[-1]):
            tried = order[at : at + step]
            best_ids, best = np.r_[best_ids, ids[tried]], np.r_[best, x[tried] @ q[i]]
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best, at, step = best_ids[top], best[top], at + step, step * 2
        found.append((np.full(len(best), own), best_ids, best.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def top_k(
    vectors: DataFrame,
    queries: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    scale: int = 1024,
    pivots: int = 16,
    block: int = BLOCK,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows for each row that meets ``queries``.

    Scores are inner products of the quantized vectors; ties go to the smaller
    key. Rows with a null key or vector, or with null or non-finite components,
    take no part. A query is compared with all rows of its vector's size except
    those with its own key. If rows repeat a query's key, the greatest vector
    asks; as candidates, repeated rows stand for themselves.
    """
    rows = vectors.where(_usable(key, vector)).select(
        F.col(key).cast("long").alias("id"), quantized(vector, scale).alias("vector"), queries.alias("_asks")
    )
    table = pivot_table(rows.select("id", "vector", F.size("vector").alias("size")), pivots)
    asking = rows.where("_asks").groupBy("id").agg(F.max("vector").alias("vector"))
    asking = materialize(table.join(asking, ["id", "vector"], "left_semi").dropDuplicates(["id"]))
    blocks, tiles = (max(1, -(-df.count() // block)) for df in (table, asking))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(asking, "tile", tiles, "block", blocks).groupBy("size", "tile", "block")
    right = dealt(table, "block", blocks, "tile", tiles).groupBy("size", "tile", "block")
    found = left.cogroup(right).applyInArrow(lambda q, x: _best(q, x, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
