"""Importance resampling against a plain version, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from wardline.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SHAPE = "doc_id long, text string, rank string, score string, key int"


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _buckets(text, longest, buckets):
    words = _words(text)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % buckets for r in runs]


def _plain(docs, target, percent, min_words, buckets, longest):
    """{key: (words, features, weight, score, rank)} with unique keys."""
    everything = Counter(b for _, t in docs for b in _buckets(t, longest, buckets))
    wanted = Counter(b for t in target for b in _buckets(t, longest, buckets))
    s, t = everything.total() + buckets, wanted.total() + buckets
    out = {}
    for key, text in docs:
        own = _buckets(text, longest, buckets)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((everything[b] + 1) * t))) for b in own)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(_words(text)), len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-v[3], k) for k, v in out.items() if v[0] >= min_words)
    for place, (_, key) in enumerate(able[: len(able) * percent // 100]):
        out[key][4] = place + 1
    return {k: tuple(v) for k, v in out.items()}


def test_resampling_matches_a_plain_version(spark):
    draw = random.Random(4)
    say = lambda n, top: " ".join(f"{draw.choice('abcdé')}{draw.randrange(top)}" for _ in range(n))
    docs = [(i * 7919 - 900_000, say(draw.randrange(60), 30)) for i in range(400)]
    docs += [(10**17, None), (-(10**17), ""), (3, "Don't STOP-me 42"), (4, "é ß 日本 " * 20), (5, "a1 " * 5000)]
    docs += [(10 + i, docs[7][1]) for i in range(40)]
    target = [say(50, 8), None, ""]
    rows = [(k, t, "x", "y", 1) for k, t in docs]
    for longest in (1, 2):
        found = resampling.resample(
            spark.createDataFrame(rows, SHAPE).repartition(3),
            spark.createDataFrame([(t,) for t in target], "text string"),
            percent=30, min_words=10, buckets=97, longest=longest,
        )
        got = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
        assert got == _plain(docs, target, 30, 10, 97, longest)


def test_radix_order_of_the_whole_range(spark):
    draw = random.Random(5)
    ends = [-(2**63), 2**63 - 1, 0, -1, 1]
    rows = [(draw.choice([1, 2, 3]), draw.choice(ends + [draw.randrange(-(2**40), 2**40)])) for _ in range(500)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(4)
    placed = resampling.radix_ranked(df, [F.col("a"), F.col("b")], stretch=64).collect()
    assert sorted(r.place for r in placed) == list(range(500))
    assert [(r.a, r.b) for r in sorted(placed, key=lambda r: r.place)] == sorted(rows)


def test_resampling_of_odd_tables(spark):
    empty = spark.createDataFrame([], SHAPE)
    assert resampling.resample(empty, empty).count() == 0
    # Repeated rows stand for themselves; one without a key is weighed but not drawn.
    docs = spark.createDataFrame([(1, "w " * 30)] * 4 + [(None, "w " * 30)], "doc_id long, text string")
    found = resampling.resample(docs, empty, percent=50).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in found) == [(0, 0), (1, 0), (1, 0), (1, 1), (1, 2)]
