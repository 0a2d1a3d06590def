"""Hard negatives for contrastive training, chosen by slots between the positives' scores.

An anchor's positives are its best rows of the same label. A hard negative for a
positive is a row of another label that scores at most as high as the positive,
but not much lower. These windows overlap, as each reaches down from its
positive's score. The positives' scores, from high to low, cut all scores into
slots that don't overlap. Each block of rows keeps its best few of every slot,
blocks are combined slot by slot, and a positive's negatives are the best of its
own slot followed by those of the slots below, cut where its window ends. So the
rows are scored once for all of an anchor's positives.

Anchors meet all rows block by block: a task holds one block of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.topk import quantized
from wardline.session import materialize

BLOCK = 8192
_CELLS = 1 << 20
_LOWEST = np.iinfo(np.int64).min
_EXACT = 2.0**53


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in doubles where these hold them exactly."""
    largest = max(np.abs(anchors).max(initial=0), np.abs(rows).max(initial=0))
    if float(largest) ** 2 * max(rows.shape[1], 1) < _EXACT:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return anchors @ rows.T


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the ``k`` best allowed scores of each line, ties going to the smaller id."""
    if scores.shape[1] > k:
        least = np.partition(np.where(allowed, scores, _LOWEST), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    line, at = np.nonzero(allowed)
    order = np.lexsort((ids[at], -scores[line, at], line))
    line, at = line[order], at[order]
    first = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[first], at[first]


def _blocks(anchors: pa.Table, rows: pa.Table):
    """Scores of some anchors and all rows at a time, with the anchors' places."""
    a, x = _matrix(anchors.column("vector")), _matrix(rows.column("vector"))
    step = max(1, _CELLS // len(x))
    for start in range(0, len(a), step):
        part = slice(start, start + step)
        yield part, _scores(a[part], x)


def _positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of one block, all of the anchors' label, for each anchor."""
    found = [np.empty((3, 0), np.int64)]
    if anchors.num_rows and rows.num_rows:
        asked, ids = anchors.column("id").to_numpy(), rows.column("id").to_numpy()
        for part, scores in _blocks(anchors, rows):
            line, at = _best(scores, asked[part, None] != ids, ids, k)
            found.append(np.array([asked[part][line], ids[at], scores[line, at]]))
    return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, rows: pa.Table, k: int, percent: int) -> pa.Table:
    """The ``k`` best rows of one block with another label, for each anchor and slot."""
    found = [np.empty((4, 0), np.int64)]
    if anchors.num_rows and rows.num_rows:
        asked, ids = anchors.column("id").to_numpy(), rows.column("id").to_numpy()
        own, labels = anchors.column("label").to_numpy(), rows.column("label").to_numpy()
        limits = anchors.column("limits").to_pylist()
        most = max(map(len, limits))
        # Slot n holds the scores up to limit n and above limit n+1. Missing limits let nothing in.
        edges = np.array([v + [_LOWEST] * (most + 1 - len(v)) for v in limits], np.int64)
        for part, scores in _blocks(anchors, rows):
            other = own[part, None] != labels
            for slot in range(most):
                high, low = edges[part, slot, None], edges[part, slot + 1, None]
                # Below the end of its highest positive's window, a slot's row is in no window at all.
                near = (scores <= high) & (scores > low) & (100 * scores >= percent * np.maximum(high, -(1 << 55)))
                line, at = _best(scores, near & other, ids, k)
                found.append(np.array([asked[part][line], np.full(len(line), slot), ids[at], scores[line, at]]))
    return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "slot", "negative_id", "negative_score"])


def _dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
    """Rows dealt into ``count`` blocks by id, each sent to every block of the other side."""
    df = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))


def mine(
    vectors: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    block: int = BLOCK,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows that meet ``anchors``.

    Scores are inner products of the components times ``scale``, rounded down,
    and must stay below 2**55. Higher ones come first, ties by the smaller key.
    An anchor's positives are its first ``positives`` rows of the same label. For
    each, the first ``negatives`` rows of other labels are returned that score
    between ``percent`` in a hundred of the positive's score and that score;
    positives with a score below 0 thus have none.

    Rows without key, label or vector, or with null or non-finite components,
    take no part. Vectors are compared with those of their own length. An
    anchor is never compared with rows of its own key; if rows repeat an
    anchor's key, the one with the smallest label and vector asks.
    """
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    whole = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.coalesce(odd, F.lit(False))
    rows = vectors.where(whole).select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        quantized(vector, scale).alias("vector"),
        F.size(vector).alias("size"),
        anchors.alias("_asks"),
    )
    rows = materialize(rows.where("size > 0"))
    own = F.min(F.struct("label", "vector", "size"))
    asking = materialize(rows.where("_asks").groupBy("id").agg(own.alias("_own")).select("id", "_own.*"))
    table = rows.drop("_asks")
    blocks, tiles = (max(1, -(-df.count() // block)) for df in (table, asking))

    left = _dealt(asking, "tile", tiles, "block", blocks).groupBy("label", "size", "tile", "block")
    right = _dealt(table, "block", blocks, "tile", tiles).groupBy("label", "size", "tile", "block")
    shape = "anchor_id long, positive_id long, positive_score long"
    found = left.cogroup(right).applyInArrow(lambda a, x: _positives(a, x, positives), shape)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = materialize(found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= positives).drop("_place"))

    limits = best.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score"), asc=False).alias("limits"))
    limited = asking.withColumnRenamed("id", "anchor_id").join(limits, "anchor_id").withColumnRenamed("anchor_id", "id")
    left = _dealt(limited, "tile", tiles, "block", blocks).groupBy("size", "tile", "block")
    right = _dealt(table, "block", blocks, "tile", tiles).groupBy("size", "tile", "block")
    shape = "anchor_id long, slot long, negative_id long, negative_score long"
    found = left.cogroup(right).applyInArrow(lambda a, x: _negatives(a, x, negatives, percent), shape)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("negative_score"), "negative_id")
    slots = found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= negatives)

    # From a slot downwards, the slots in turn hold falling scores: their best rows are the first ones.
    place = F.struct("slot", "_place", "negative_id", "negative_score")
    merged = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(place)).alias("_all"))
    from_slot = F.array_position("limits", F.col("positive_score")) - 1
    below = F.slice(F.filter("_all", lambda s: s["slot"] >= F.col("_slot")), 1, negatives)
    inside = F.filter(below, lambda s: s["negative_score"] * 100 >= F.col("positive_score") * percent)
    windows = best.join(limits, "anchor_id").withColumn("_slot", from_slot).join(merged, "anchor_id")
    listed = windows.select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("_rank", "_row"))
    return listed.select(
        "anchor_id", "positive_id", (F.col("_rank") + 1).alias("rank"), "_row.negative_id", "positive_score", "_row.negative_score"
    )
