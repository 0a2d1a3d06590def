"""The chunked sequence operator against a brute-force replay in Python.

Input is random, with one entity holding a third of the rows, NULL entities,
NULL order values and ties, over many chunks.
"""

import random

from wardline.operators.sequence import sequence_scan


def _brute(rows):
    def k(v):
        return (v is not None, v if v is not None else 0)

    ordered = sorted(rows, key=lambda r: (k(r[0]), k(r[1]), k(r[2])))
    out = {}
    for i, r in enumerate(ordered):
        prev = ordered[i - 1] if i and ordered[i - 1][0] == r[0] else None
        nxt = ordered[i + 1] if i + 1 < len(ordered) and ordered[i + 1][0] == r[0] else None
        run = sum(x[3] for x in ordered[: i + 1] if x[0] == r[0])
        out[r[2]] = (prev[3] if prev else None, nxt[3] if nxt else None, run)
    return out


def test_matches_brute_force_with_a_hot_entity(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        entity = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"e{rnd.randrange(40)}")
        day = None if i % 29 == 0 else rnd.randrange(30)
        rows.append((entity, day, i, rnd.randrange(5)))
    df = spark.createDataFrame(rows, "entity string, day int, id int, v int")
    want = _brute(rows)
    # Default split, every entity split, no entity split.
    for hot_rows in (None, 0, 10**9):
        got = sequence_scan(df, "entity", ["day", "id"], lag=["v"], lead=["v"], running_sum=["v"], chunks=13, hot_rows=hot_rows)
        result = {r.id: (r.prev_v, r.next_v, r.cum_v) for r in got.collect()}
        assert result == want, hot_rows
        assert got.count() == len(rows)


def test_sequence_over_the_result_of_another(spark):
    rows = [("hot" if i % 3 else f"e{i}", i, i % 4) for i in range(90)]
    df = spark.createDataFrame(rows, "entity string, id int, v int")
    results = []
    for hot_rows in (10**9, 5):
        once = sequence_scan(df, "entity", ["id"], lag=["v"], hot_rows=hot_rows, chunks=7)
        twice = sequence_scan(once, "entity", ["id"], lag=["v"], running_sum=["v"], hot_rows=hot_rows, chunks=7)
        results.append(sorted(twice.collect(), key=lambda r: r.id))
        assert len(set(twice.columns)) == len(twice.columns)
    assert [r.asDict() for r in results[0]] == [r.asDict() for r in results[1]]
