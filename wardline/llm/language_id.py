"""Language identification of texts that may mix languages.

A word's script narrows the candidates to the languages that use it. Character
n-grams learned from labelled texts score the word for each of them. The
Viterbi algorithm then finds the best sequence of languages over all words,
where each change of language costs a fixed penalty, so single odd words don't
break up a passage but a longer quotation gets its own span.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import slices
from wardline.session import materialize

# First and last code points of scripts' letters.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xAA, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
_RANGES = sorted((low, high, name) for name, own in SCRIPTS.items() for low, high in own)
_LOWS = [r[0] for r in _RANGES]

UNKNOWN = "und"
SWITCH_PENALTY = 6.0
KNOWN_WORDS = 500_000
GRAMS = 3


def script(word: str) -> str:
    """Script of the word's first letter; "other" outside the ranges above."""
    if word.isascii():
        return "latin"
    code = ord(next(filter(str.isalpha, word)))
    at = bisect_right(_LOWS, code) - 1
    return _RANGES[at][2] if at >= 0 and code <= _RANGES[at][1] else "other"


def grams(word: str) -> list[str]:
    """Each ``GRAMS`` characters in a row of the word's letters, its ends marked; none without letters."""
    letters = (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()
    if not letters:
        return []
    marked = f"<{letters}>"
    return [marked[i : i + GRAMS] for i in range(len(marked) - GRAMS + 1)]


class LanguageModel:
    """Scores of n-grams and the scripts of each language, from counts of (lang, kind, item)."""

    def __init__(self, languages: list[str], counts: list[tuple[str, str, str, int]]):
        self.languages = languages
        place = {lang: i for i, lang in enumerate(languages)}
        items = {g: i for i, g in enumerate(sorted({item for _, kind, item, _ in counts if kind == "gram"}))}
        table = np.full((len(items) + 1, len(languages)), 0.5)
        self.scripts = {name: np.zeros(len(languages)) for name in [*SCRIPTS, "other"]}
        for lang, kind, item, n in counts:
            if kind == "gram":
                table[items[item], place[lang]] += n
            else:
                self.scripts[item][place[lang]] += n
        table = np.log(table / table.sum(axis=0))
        # N-grams overlap; undivided, their evidence would count several times.
        self.scores = (table - table.mean(axis=1, keepdims=True)) / GRAMS
        self.items = items
        total = sum(self.scripts.values()) + 1
        self.barred: dict[str, np.ndarray] = {}
        for name, own in self.scripts.items():
            used = own / total >= 0.01
            if used.any() and not used.all():
                self.barred[name] = np.where(used, 0.0, -50.0)
        self.known: dict[str, int] = {}
        self.rows = np.zeros((0, len(languages)))
        self.letters = np.zeros(0, np.int64)

    def look_up(self, words: list[list[str]]) -> np.ndarray:
        """Rows of ``self.rows`` for all words in turn, new ones being scored first."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.rows, self.letters = {}, self.rows[:0], self.letters[:0]
        fresh = list(set().union(*words).difference(self.known))
        found = [grams(w) for w in fresh]
        lengths = np.array([len(g) for g in found], np.int64)
        flat = np.fromiter((self.items.get(g, -1) for g in chain.from_iterable(found)), np.int64, int(lengths.sum()))
        sums = np.vstack([np.zeros(len(self.languages)), self.scores[flat].cumsum(axis=0)])
        ends = lengths.cumsum()
        rows = sums[ends] - sums[ends - lengths]
        if self.barred:
            for i in np.flatnonzero(lengths):
                rows[i] += self.barred.get(script(fresh[i]), 0.0)
        self.known.update(zip(fresh, range(len(self.rows), len(self.rows) + len(fresh))))
        self.rows = np.vstack([self.rows, rows])
        self.letters = np.r_[self.letters, [sum(map(str.isalpha, w)) for w in fresh]].astype(np.int64)
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, sum(map(len, words)))

    def label(self, texts: list[str], penalty: float) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
        """For each text its main language, that language's share of the letters, and the spans."""
        words = [t.split() for t in texts]
        rows = self.look_up(words)
        sizes = np.array([len(w) for w in words], np.int64)
        starts = sizes.cumsum() - sizes
        states = best_sequences(self.rows, rows, starts, sizes, penalty)
        letters = self.letters[rows]
        out = []
        for start, size in zip(starts.tolist(), sizes.tolist()):
            own, weight = states[start : start + size], letters[start : start + size]
            share = np.bincount(own, weight, len(self.languages))
            if not share.sum():
                out.append((UNKNOWN, 0.0, []))
                continue
            cuts = np.r_[0, np.flatnonzero(own[1:] != own[:-1]) + 1, size].tolist()
            spans = [(a, b, self.languages[own[a]]) for a, b in zip(cuts, cuts[1:])]
            main = int(share.argmax())
            out.append((self.languages[main], float(share[main] / share.sum()), spans))
        return out


def best_sequences(scores: np.ndarray, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi over many texts at once: the best state of every word.

    ``rows[starts[i] + t]`` is the row of ``scores`` for word t of text i. All
    texts take their t-th step together, the longest first, so that each step
    works on the leading texts only.
    """
    count = scores.shape[1]
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    longest = int(sizes.max(initial=0))
    running = np.searchsorted(-sizes, -np.arange(longest), "left")  # texts with more than t words
    state_kind = np.min_scalar_type(count)
    came = np.zeros((len(rows), count), state_kind)
    total = np.zeros((len(sizes), count))
    states = np.zeros(len(rows), np.int64)
    stay = np.arange(count, dtype=state_kind)
    for t in range(longest):
        n = running[t]
        at = starts[:n] + t
        top = total[:n].argmax(axis=1)
        switched = total[np.arange(n), top][:, None] - penalty
        change = switched > total[:n]
        came[at] = np.where(change, top[:, None].astype(state_kind), stay)
        total[:n] = np.where(change, switched, total[:n]) + scores[rows[at]]
    state = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        states[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return states


def train(docs: DataFrame, usable: Column, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = 1000) -> LanguageModel:
    """A model of the languages found in the ``usable`` rows with a text and a language.

    Learns from about ``sample`` texts of each language, chosen by a hash of
    their key and text.
    """
    rows = docs.where(usable & F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = materialize(rows.groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("n")))
    share = F.shiftrightunsigned(F.xxhash64(key, text), 11) * F.lit(2.0**-53)
    sizes = sizes.withColumn("share", F.lit(float(sample)) / F.col("n"))
    chosen = rows.select(F.col(lang).alias("lang"), F.col(text).alias("text"), share.alias("draw")).join(sizes, "lang")
    chosen = chosen.where("draw < share").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], Counter] = {}
        for batch in slices(batches, "text"):
            words: dict[str, Counter] = {}
            for own, body in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words.setdefault(own, Counter()).update(body.split())
            for own, counted in words.items():
                parts, scripts = (found.setdefault((own, kind), Counter()) for kind in ("gram", "script"))
                for word, n in counted.items():
                    if cut := grams(word):
                        scripts[script(word)] += n
                        for part in cut:
                            parts[part] += n
        flat = [(*k, item, n) for k, own in found.items() for item, n in own.items()]
        columns = list(zip(*flat)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64()))], names=["lang", "kind", "item", "n"]
        )

    counts = chosen.mapInArrow(count, "lang string, kind string, item string, n long")
    counts = counts.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    return LanguageModel(sorted(r["lang"] for r in sizes.collect()), [tuple(r) for r in counts.orderBy("lang", "kind", "item").collect()])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(key, lang_pred, score, spans) of every row of ``docs``.

    ``spans`` are (first word, word after the last, language). ``lang_pred`` is
    the language with the most letters, ``score`` its share of them. Null texts
    and those without letters are "und" with a score of 0 and no spans, and so
    is every text if there was nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    arrow_spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in slices(batches, "_text"):
            texts = batch.column("_text").to_pylist()
            found = own.label(texts, penalty) if own.languages else [(UNKNOWN, 0.0, [])] * len(texts)
            spans = [[{"start": a, "end": b, "lang": lang} for a, b, lang in row[2]] for row in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([r[0] for r in found], pa.string()), pa.array([r[1] for r in found], pa.float64()), pa.array(spans, arrow_spans)],
                names=["key", "lang_pred", "score", "spans"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    out = f"key {kind}, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    return rows.mapInArrow(label, out).withColumnRenamed("key", key)
