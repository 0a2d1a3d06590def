"""Importance resampling towards a target text distribution, ranked by a distributed radix sort.

Texts are described by how often their words (or short runs of words) fall into
hash buckets. A bucket's gain is the logarithm of how much likelier the target
texts use it than all documents do, kept as a whole number of thousandths. A
document's weight is the sum of its features' gains, read from one array with
an entry for each bucket. Adding Gumbel noise to the weights and taking the
highest scores draws documents without replacement in proportion to the
exponential of their weights. The noise comes from a hash of the key, so reruns
draw the same ones.

The highest scores are found by sorting. The composite key (highest score, then
smallest key) is cut into digits and sorted from the last one to the first.
Each pass is a stable counting sort: rows are counted for each digit and stretch
of the present order, running totals over these counts give every row its place
in the new order, and that place says which stretch it belongs to next. No task
holds more than a stretch, whatever values repeat, and after the last pass a
row's place is its final rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import slices
from wardline.session import materialize

DIGIT_BITS = 16
STRETCH = 1 << 20
# Buckets of single words remembered per task.
KNOWN_WORDS = 500_000

# Word characters are ASCII letters and digits and everything beyond ASCII; upper-case ASCII is lower-cased.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


class _Buckets(dict):
    """Hash buckets by word."""

    def __init__(self, count: int):
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        found = zlib.crc32(feature) % self.count
        if len(self) < KNOWN_WORDS:
            self[feature] = found
        return found


def _features(text: bytes, longest: int, buckets: _Buckets) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the buckets of all runs of 1 to ``longest`` consecutive words."""
    words = text.translate(_FOLD).split()
    found = list(map(buckets.__getitem__, words))
    for run in range(2, longest + 1):
        found += [zlib.crc32(b" ".join(words[i : i + run])) % buckets.count for i in range(len(words) - run + 1)]
    return len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in slices(batches, "_text"):
            found = [_features(value, longest, known)[1] for value in batch.column("_text").to_pylist()]
            total += np.bincount(np.concatenate(found), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(F.col(text).cast("binary").alias("_text")).where("_text IS NOT NULL")
    sums = rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in sums:  # one row for each bucket at most
        counts[bucket] = n
    return counts


def gains(target: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target and of all texts, rounded down."""
    size = len(target)
    ratio = ((target + 1.0) * (everything.sum() + float(size))) / ((everything + 1.0) * (target.sum() + float(size)))
    return np.floor(1000.0 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, text: str = "text", key: str = "doc_id", longest: int = 1) -> DataFrame:
    """(key, n_words, n_features, weight) of every document; a text without features weighs 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        known = _Buckets(len(gain))
        for batch in slices(batches, "_text"):
            out = []
            for value in batch.column("_text").to_pylist():
                words, found = _features(value, longest, known)
                out.append((words, len(found), int(gain[found].sum())))
            columns = [pa.array(c, pa.int64()) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], names=["key", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    return rows.mapInArrow(score, f"key {kind}, n_words long, n_features long, weight long").withColumnRenamed("key", key)


def gumbel_noise(key: str, seed: int) -> Column:
    """Thousandths of a Gumbel draw, rounded down, from the SHA-256 digest of ``<seed>:<key>``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    part = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296.0))).cast("long")


def _digits(df: DataFrame, values: list[Column]) -> tuple[DataFrame, list[str]]:
    """Adds each value's digits, last value and lowest digit first, and names those that differ between rows.

    A value is cut into two halves without a sign, the upper one counted from
    its smallest, so that the whole range of 64 bits is supported.
    """
    halves = {}
    for n, value in enumerate(values):
        halves[f"_h{n}"], halves[f"_l{n}"] = F.shiftright(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))
    df = materialize(df.withColumns(halves))
    ends = df.agg(*[f(c).alias(f"{f.__name__}{c}") for c in halves for f in (F.min, F.max)]).first()
    digits: dict[str, Column] = {}
    for n in reversed(range(len(values))):
        for half in (f"_l{n}", f"_h{n}"):
            low, high = ends[f"min{half}"] or 0, ends[f"max{half}"] or 0
            for shift in range(0, (high - low).bit_length(), DIGIT_BITS):
                digit = F.shiftright(F.col(half) - F.lit(low), shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
                digits[f"_d{len(digits)}"] = digit.cast("int")
    return df.withColumns(digits).drop(*halves), list(digits)


def radix_ranked(df: DataFrame, values: list[Column], name: str = "place", stretch: int = STRETCH) -> DataFrame:
    """``df`` with each row's place, from 0, in ascending order of whole-number values without nulls.

    Rows that tie in all values get places next to each other, in an order that
    is fixed once the rows are written. A pass moves each row once.
    """
    own = df.columns
    df, digits = _digits(df, values)
    placed = df.withColumn(name, F.monotonically_increasing_id())
    # The first order is the one in which the rows are stored, a partition being a stretch.
    part = F.shiftrightunsigned(name, 33)
    for digit in digits or [None]:
        bucket = F.col(digit) if digit else F.lit(0)
        rows = materialize(placed.withColumns({"_part": part, "_digit": bucket}))
        counts = rows.groupBy("_digit", "_part").agg(F.count(F.lit(1)).alias("_rows"))
        before = Window.partitionBy("_digit").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        smaller = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
        # One row for each value of a digit, 65,536 at most.
        totals = counts.groupBy("_digit").agg(F.sum("_rows").alias("_all"))
        totals = totals.select("_digit", F.coalesce(F.sum("_all").over(smaller), F.lit(0)).alias("_start"))
        starts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).join(F.broadcast(totals), "_digit")
        starts = starts.select("_digit", "_part", (F.col("_start") + F.col("_before")).alias("_start"))
        within = F.row_number().over(Window.partitionBy("_part", "_digit").orderBy(name)) - 1
        placed = rows.withColumn("_within", within).join(starts, ["_part", "_digit"])
        placed = placed.withColumn(name, F.col("_start") + F.col("_within")).drop("_part", "_digit", "_start", "_within")
        part = F.floor(F.col(name) / stretch)
    return placed.select(*own, name)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    text: str = "text",
    key: str = "doc_id",
    target_text: str = "text",
    buckets: int = 10_000,
    longest: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """(key, n_words, n_features, weight, score, rank): which documents to draw to resemble the target texts.

    ``key`` is a whole number. Of the documents with at least ``min_words``
    words, ``percent`` in a hundred are drawn, those with the highest scores,
    ties going to the smaller key. ``rank`` counts them from 1 and is null for
    the others. Null texts count as empty. Repeated rows stand for themselves,
    and rows without a key are never drawn.
    """
    gain = gains(bucket_counts(target, target_text, buckets, longest), bucket_counts(docs, text, buckets, longest))
    scored = weigh(docs, gain, text, key, longest).withColumn("score", F.col("weight") + gumbel_noise(key, seed))
    scored = materialize(scored)
    able = F.col(key).isNotNull() & (F.col("n_words") >= min_words)
    ranked = radix_ranked(scored.where(able), [-F.col("score"), F.col(key).cast("long")])
    drawn = scored.where(able).count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return ranked.withColumn("rank", rank).drop("place").unionByName(scored.where(~able), allowMissingColumns=True)
