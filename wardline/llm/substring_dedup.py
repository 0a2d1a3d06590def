"""Removal of word sequences that an earlier document already has.

A window is ``window`` consecutive words. Each word that lies in a window also
found in a document with a smaller key is removed.

Every document is cut into non-overlapping reference blocks, half a window
long, so that each window holds at least one whole block. All rolling
sequences of block length probe these blocks. Around every hit, the match is
extended to all whole windows that contain it; consecutive matching windows
are the maximal exact repeats. Two exchanges do this:

1. Block hashes, rolling and aligned. A document gets back the hashes that
   another document shares in a way that can matter: it has a block of an
   earlier one, or a later one has its block.
2. Window hashes around these hits only. A document gets back the windows that
   an earlier one holds too.

Both send hashes in packed arrays, dealt by hash, with each document's repeats
counted once, and return them in arrays dealt by document. The texts are dealt
by document once for both. There are enough buckets for each to hold about
``BUCKET_BYTES`` of text, so a task's memory doesn't grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import slices

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PACKED = "bucket int, base long, docs binary, codes binary"
_SHARED = "target int, bucket int, keys binary, codes binary"
_KEPT = "key long, n_words long, n_removed long, kept_text binary"
_ARROW_PACKED = pa.schema([("bucket", pa.int32()), ("base", pa.int64()), ("docs", pa.binary()), ("codes", pa.binary())])
_ARROW_KEPT = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.binary())])
BUCKET_BYTES = 16 << 20
# Constants of a linear congruential step, which spreads keys with any stride.
_PRIME, _STEP = 2**31 - 1, 48271


class _Words:
    """The words of a batch of texts in one row, with their hashes and owners."""

    def __init__(self, texts: list[bytes | None]):
        self.lists = [t.split() if t else [] for t in texts]
        self.counts = np.fromiter(map(len, self.lists), np.int64, len(self.lists))
        self.starts = self.counts.cumsum() - self.counts
        digest = xxhash.xxh64_intdigest
        self.hashes = np.fromiter((digest(w) for words in self.lists for w in words), np.uint64, int(self.counts.sum()))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def rolling(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions where ``length`` words of one text start, and a hash of each such sequence."""
        last = len(self.hashes) - length + 1
        if last <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.owner[:last] == self.owner[length - 1 :])
        code = np.zeros(last, np.uint64)
        for j in range(length):
            code = code * _FACTOR + self.hashes[j : last + j]
        code = code[at]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            code = (code ^ (code >> np.uint64(shift))) * np.uint64(factor)
        return at, code ^ (code >> np.uint64(31))


def _split(code: np.ndarray, buckets: int, wide: bool) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each hash, and what is sent of it: the bits a bucket's rows don't share."""
    mixed = code * _FACTOR
    bucket = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    return bucket, code if wide else (code & np.uint64(0xFFFFFFFE)).astype(np.uint32)


def _pack(bucket: np.ndarray, doc: np.ndarray, codes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row per bucket: its codes and, as offsets from the batch's smallest key, whose they are."""
    order = np.lexsort((codes, doc, bucket))
    bucket, doc, codes = bucket[order], doc[order], codes[order]
    fresh = np.ones(len(codes), bool)
    fresh[1:] = (bucket[1:] != bucket[:-1]) | (doc[1:] != doc[:-1]) | (codes[1:] != codes[:-1])
    bucket, doc, codes = bucket[fresh], doc[fresh], codes[fresh]
    base = int(keys.min()) if len(keys) else 0
    offsets = keys.astype(np.uint64) - np.uint64(base % 2**64)
    offsets = offsets.astype(np.min_scalar_type(int(offsets.max()) if len(offsets) else 0))[doc]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.empty(0, np.int64)
    ends = np.r_[cuts[1:], len(bucket)]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[cuts], pa.int32()),
            pa.array(np.full(len(cuts), base), pa.int64()),
            pa.array([offsets[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            pa.array([codes[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        ],
        names=["bucket", "base", "docs", "codes"],
    )


def _shared(packed: DataFrame, buckets: int, wide: bool) -> DataFrame:
    """The codes each document shares with an earlier one (or, of its own blocks, with a later one)."""
    kind = np.uint64 if wide else np.uint32

    def compare(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        codes, keys = [], []
        for base, docs, own in zip(*(table.column(c).to_pylist() for c in ("base", "docs", "codes"))):
            codes.append(np.frombuffer(own, kind))
            width = len(docs) // len(codes[-1])
            keys.append((np.frombuffer(docs, f"u{width}").astype(np.uint64) + np.uint64(base % 2**64)).view(np.int64))
        code, key = np.concatenate(codes), np.concatenate(keys)
        # The lowest bit of a narrow code tells a reference block from a rolling sequence.
        block = np.ones(len(code), bool) if wide else (code & np.uint32(1)).astype(bool)
        code = code if wide else code >> np.uint32(1)
        order = np.argsort(code, kind="stable")
        code, key, block = code[order], key[order], block[order]
        first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
        sizes = np.diff(np.r_[first, len(code)])
        top = np.iinfo(np.int64).max
        earliest = np.repeat(np.minimum.reduceat(np.where(block, key, top), first), sizes)
        latest = np.repeat(np.maximum.reduceat(key, first), sizes)
        # Window holders stay unreported if they are first: nothing is removed from them.
        hit = earliest < key if wide else (earliest < key) | (block & (latest > key))
        code, key = code[hit], key[hit]
        target = key % _PRIME * _STEP % _PRIME % buckets
        order = np.argsort(target, kind="stable")
        code, key, target = code[order], key[order], target[order]
        cuts = np.flatnonzero(np.r_[True, target[1:] != target[:-1]]) if len(key) else np.empty(0, np.int64)
        ends = np.r_[cuts[1:], len(key)]
        return pa.table(
            [
                pa.array(target[cuts], pa.int32()),
                pa.array(np.full(len(cuts), bucket), pa.int32()),
                pa.array([key[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                pa.array([code[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            ],
            names=["target", "bucket", "keys", "codes"],
        )

    return packed.groupBy("bucket").applyInArrow(compare, _SHARED)


class _Shared:
    """The codes that came back to the documents of one target."""

    def __init__(self, table: pa.Table | None, wide: bool):
        rows = list(zip(*(table.column(c).to_pylist() for c in ("bucket", "keys", "codes")))) if table else []
        keys = [np.frombuffer(k, np.int64) for _, k, _ in rows]
        codes = [np.frombuffer(c, np.uint64 if wide else np.uint32) for *_, c in rows]
        self.wide = wide
        self.keys = np.concatenate(keys) if rows else np.empty(0, np.int64)
        bucket = np.repeat([b for b, *_ in rows], [len(k) for k in keys]) if rows else self.keys
        self.items = self._item(self.keys, bucket, np.concatenate(codes) if rows else self.keys)

    @staticmethod
    def _item(key: np.ndarray, bucket: np.ndarray, code: np.ndarray) -> np.ndarray:
        """One number that stands for a document, a bucket and a code together."""
        return (key.astype(np.uint64) * _FACTOR + bucket.astype(np.uint64)) * _FACTOR ^ code.astype(np.uint64)

    def places(self, words: _Words, keys: np.ndarray, length: int, buckets: int) -> np.ndarray:
        """Where the sequences of ``length`` words start that came back to their own document."""
        if not len(self.items):
            return np.empty(0, np.int64)
        at, code = words.rolling(length)
        bucket, sent = _split(code, buckets, self.wide)
        sent = sent if self.wide else sent >> np.uint32(1)
        return at[np.isin(self._item(keys[words.owner[at]], bucket, sent), self.items)]


def _around(words: _Words, blocks: np.ndarray, block: int, window: int) -> np.ndarray:
    """Which words start a window that contains one of the sequences found at ``blocks``."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, np.maximum(blocks - (window - block), 0), 1)
    np.add.at(change, blocks + 1, -1)
    return change[:-1].cumsum() > 0


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = 13) -> DataFrame:
    """(key, n_words, n_removed, kept_text) of every row of ``docs``.

    ``kept_text`` has the words that stay, joined by one space. Null texts have
    no words. The key must be a whole number. Rows that share a key count as
    one document and don't remove each other's words; rows with a null key
    take no part: nothing is removed from them or because of them.
    """
    block = (window + 1) // 2
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    target = F.pmod("key", F.lit(_PRIME)) * _STEP % _PRIME % buckets
    keyed = rows.where("key IS NOT NULL").withColumn("target", target.cast("int"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = _Words(batch.column("text").to_pylist())
            at, code = words.rolling(block)
            bucket, sent = _split(code, buckets, wide=False)
            owner = words.owner[at]
            aligned = (at - words.starts[owner]) % block == 0
            yield _pack(bucket, owner, sent | aligned.astype(np.uint32), batch.column("key").to_numpy())

    def windows(texts: pa.Table, found: pa.Table) -> pa.Table:
        shared = _Shared(found, wide=False)
        texts = texts.filter(pa.array(np.isin(texts.column("key").to_numpy(), shared.keys)))
        packed = []
        for batch in slices(texts.to_batches(), "text"):
            words, keys = _Words(batch.column("text").to_pylist()), batch.column("key").to_numpy()
            at, code = words.rolling(window)
            near = _around(words, shared.places(words, keys, block, buckets), block, window)[at]
            bucket, sent = _split(code[near], buckets, wide=True)
            packed.append(_pack(bucket, words.owner[at[near]], sent, keys))
        return pa.Table.from_batches(packed, _ARROW_PACKED)

    def keep(batch: pa.RecordBatch, shared: _Shared) -> pa.RecordBatch:
        words = _Words(batch.column("text").to_pylist())
        keys = batch.column("key").fill_null(0).to_numpy(zero_copy_only=False)
        starts = shared.places(words, keys, window, buckets)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        stays = change[:-1].cumsum() == 0
        kept = [stays[a : a + n] for a, n in zip(words.starts.tolist(), words.counts.tolist())]
        columns = [
            batch.column("key"),
            pa.array(words.counts, pa.int64()),
            pa.array([int(len(k) - k.sum()) for k in kept], pa.int64()),
            pa.array([b" ".join(compress(w, k)) for w, k in zip(words.lists, kept)], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, schema=_ARROW_KEPT)

    def keep_keyed(texts: pa.Table, found: pa.Table) -> pa.Table:
        shared = _Shared(found, wide=True)
        return pa.Table.from_batches([keep(b, shared) for b in slices(texts.to_batches(), "text")], _ARROW_KEPT)

    def keep_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (keep(b, _Shared(None, wide=True)) for b in slices(batches, "text"))

    by_target = keyed.groupBy("target")
    touched = _shared(keyed.select("key", "text").mapInArrow(blocks, _PACKED), buckets, wide=False)
    packed = by_target.cogroup(touched.groupBy("target")).applyInArrow(windows, _PACKED)
    repeats = _shared(packed, buckets, wide=True)
    kept = by_target.cogroup(repeats.groupBy("target")).applyInArrow(keep_keyed, _KEPT)
    kept = kept.union(rows.where("key IS NULL").mapInArrow(keep_all, _KEPT))
    return kept.select(F.col("key").alias(key), "n_words", "n_removed", F.col("kept_text").cast("string").alias("kept_text"))
