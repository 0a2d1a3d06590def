"""Quality scores learned from preference pairs (Bradley-Terry).

A better text should be preferred to a worse one. The model gives every text a
worth, a weighted sum of features, and the chance that one is preferred grows
with the difference of the two worths. Weights are fitted by logistic loss on
the feature differences of pairs of a good and a bad text. A quantile of the
worths of the labelled texts, their share of bad ones, is the threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import slices

FEATURES = (
    "log_words", "word_length", "distinct_words", "commonest_word", "repeated_neighbours", "capitals", "digits",
    "symbols", "marks", "lone_symbols", "symbol_ends", "words_per_line", "distinct_lines",
)
_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = np.isin(_BYTES, list(b".,;:!?'\"()-"))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_MARK
_SYMBOL_BYTES = frozenset(np.flatnonzero(_SYMBOL | (_BYTES == 33)).tolist())


def features(text: bytes) -> list[float]:
    """The values named in ``FEATURES`` for one UTF-8 text; zeros without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters, size, n = max(1, counts[_LETTER].sum()), len(text), len(words)
    known = Counter(words)
    lines = text.split(b"\n")
    lone = ends = 0
    for word, k in known.items():
        if word[-1] in _SYMBOL_BYTES:
            ends += k
            lone += k * (len(word) == 1)
    return [
        float(np.log1p(n)),
        min(size / n, 50.0),
        # Longer texts repeat words anyway: compare with the square root of the length.
        float(np.log(len(known) / np.sqrt(n))),
        max(known.values()) / n,
        sum(map(eq, words, islice(words, 1, None))) / n,
        float(counts[_CAPITAL].sum() / letters),
        float(counts[_DIGIT].sum() / size),
        float(counts[_SYMBOL].sum() / size),
        float(counts[_MARK].sum() / size),
        lone / n,
        ends / n,
        float(np.log1p(n / len(lines))),
        len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 is the threshold."""
        worth = _scaled(values, self.center, self.spread) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(worth, -30, 30)))


def _scaled(values: np.ndarray, center: np.ndarray, spread: np.ndarray) -> np.ndarray:
    # Bounded, so that one extreme feature can't decide alone.
    return np.clip((values - center) / spread, -4, 4)


def fit(values: np.ndarray, good: np.ndarray, pairs: int = 50_000, penalty: float = 1e-3, seed: int = 5) -> QualityModel:
    """Learns from up to ``pairs`` random pairs of a good and a bad row by Newton's method.

    Without rows of both kinds there is nothing to prefer: all texts then score
    0.5 or more if there are good ones or no labels, else below 0.5.
    """
    if good.all() or not good.any():
        none = np.zeros(len(FEATURES))
        return QualityModel(none, none + 1, none, 0.0 if good.all() else 1.0)
    center, spread = values.mean(axis=0), values.std(axis=0) + 1e-9
    x = _scaled(values, center, spread)
    draw = np.random.default_rng(seed)
    better, worse = (draw.choice(np.flatnonzero(side), pairs) for side in (good, ~good))
    apart = x[better] - x[worse]
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(apart @ weights, -30, 30)))
        slope = apart.T @ (chance - 1) / pairs + penalty * weights
        curve = (apart * (chance * (1 - chance))[:, None]).T @ apart / pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    # Halfway between the two texts next to the quantile, so that neither lies on the threshold.
    return QualityModel(center, spread, weights, float(np.quantile(x @ weights, (~good).mean(), method="midpoint")))


def _with_features(docs: DataFrame, text: str, columns: list[str], finish, out: str, kind: str) -> DataFrame:
    """``columns`` of ``docs`` and a column ``out`` that ``finish`` makes from the rows' features."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            values = np.array([features(t) for t in batch.column("_text").to_pylist()]).reshape(-1, len(FEATURES))
            yield batch.drop_columns(["_text"]).append_column(out, finish(values))

    rows = docs.select(*columns, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]), f"{out} {kind}"])
    return rows.mapInArrow(read, schema)


def train(
    docs: DataFrame, labels: DataFrame, usable: Column, text: str = "text", key: str = "doc_id", label: str = "quality", sample: int = 20_000
) -> QualityModel:
    """A model from the labels (1 good, 0 bad) that meet ``usable``, joined to ``docs`` by key.

    Learns from up to ``sample`` labels, chosen by a hash of their key; only
    their features come to the driver. Null labels and keys are left out.
    """
    known = labels.where(usable & F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("_good")).distinct()
    chosen = known.orderBy(F.xxhash64(key), key, "_good").limit(sample)
    rows = docs.select(key, F.col(text).alias("_body")).join(F.broadcast(chosen), key)
    as_lists = lambda values: pa.array(values.tolist(), pa.list_(pa.float64()))
    found = _with_features(rows, "_body", [key, "_good"], as_lists, "_features", "array<double>")
    found = found.dropDuplicates([key, "_good"]).orderBy(key, "_good").collect()
    values = np.array([r["_features"] for r in found], float).reshape(-1, len(FEATURES))
    return fit(values, np.array([r["_good"] == 1 for r in found], bool))


def score(docs: DataFrame, model: QualityModel, text: str = "text", columns: list[str] | None = None) -> DataFrame:
    """``columns`` of every row (default: all) and its ``score`` from 0 to 1; 0.5 and more is good.

    Null counts as empty text, which is scored by its (zero) features like any
    other. An input column named ``score`` is replaced.
    """
    columns = [c for c in columns or docs.columns if c != "score"]
    return _with_features(docs, text, columns, lambda values: pa.array(model.scores(values)), "score", "double")
