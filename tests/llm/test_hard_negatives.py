"""Mined hard negatives against all scores, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import hard_negatives

SHAPE = "vec_id long, embedding array<float>, label int, id string, size int"


def _plain(rows, anchors, k, percent):
    """(anchor, positive, rank, negative, their scores) from the scores of all pairs."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int)
    out = []
    for a in np.flatnonzero(anchors(ids)):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            inside = [i for i in order if labels[i] != labels[a] and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(ids[a], ids[p], n + 1, ids[i], scores[p], scores[i]) for n, i in enumerate(inside[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 50])
def test_negatives_match_all_scores(spark, block):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=5) + 1).tolist(), int(rng.integers(4))) for i in range(300)]
    rows += [(300 + i, rows[10][1], i % 4) for i in range(60)]  # ties within and between labels
    rows += [(400, [0.0] * 5, 1), (410, [-1.0] * 5, 9), (421, [-1.0] * 5, 9)]  # scores of 0, a label of two rows
    odd = [(500, None, 1), (510, [1.0, None, 0.0, 0.0, 0.0], 1), (520, [float("nan")] * 5, 1), (530, [1.0] * 5, None), (None, [1.0] * 5, 1), (540, [], 1)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SHAPE).repartition(3)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, positives=4, negatives=4, percent=70, block=block)
    want = _plain(rows, lambda ids: ids % 10 == 0, 4, 70)
    assert len(want) > 100
    assert sorted(map(tuple, found.collect())) == want


def test_negatives_of_nothing_and_of_repeated_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SHAPE), F.lit(True)).count() == 0
    rows = [(1, [1.0], 0, "x", 1)] * 2 + [(2, [1.0], 0, "x", 1), (3, [0.9], 1, "x", 1), (3, [0.9], 1, "x", 1)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SHAPE), F.col("vec_id") == 1)
    assert [(r.positive_id, r["rank"], r.negative_id) for r in found.orderBy("rank").collect()] == [(2, 1, 3), (2, 2, 3)]
