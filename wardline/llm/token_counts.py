"""Token counts with a cache of counts by content digest.

A count depends only on the text and the tokenizer, so counts are stored under
the digests of both. A run joins its texts' digests to the stored counts,
encodes each missing text once however often it occurs, appends the new counts
and reads all of them from the cache.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import broadcast_if_small, slices
from wardline.session import materialize

BROADCAST_ROWS = 500_000
# Counts of words are remembered per Python worker, up to this many.
KNOWN_WORDS = 1_000_000
LONGEST_WORD = 64

# A single space between other characters: the tokenizer's split pattern always
# cuts before it, so the parts on either side are encoded independently.
_CUT = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")
_OTHER_SPACE = re.compile(r"[^\S \n]|\u180e")


class _Counter:
    """Counts tokens of whole texts, encoding each distinct word once."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer)
        self.known: dict[str, int] = {}
        pre = self.tokenizer.pre_tokenizer
        parts = [s for s, _ in pre.pre_tokenize_str("a b")] if pre else []
        # Only a byte-level split with the space leading its word is known to be cut there.
        self.by_word = isinstance(pre, tokenizers.pre_tokenizers.ByteLevel) and parts == ["a", "Ġb"] and not self.tokenizer.normalizer

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self._encode(texts)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        parts = [_parts(text) for text in texts]
        fresh = list(set().union(*parts).difference(self.known))
        sizes = self._encode([p[1:] if p[:1] == " " else " " + p for p in fresh])
        self.known.update(zip(fresh, sizes))
        found = [sum(map(self.known.__getitem__, own)) for own in parts]
        for part in fresh:
            if len(part) > LONGEST_WORD:
                del self.known[part]
        return found


def _parts(text: str) -> list[str]:
    """The text cut before its single spaces; the space is left out.

    The first part has no space before it and gets one as a mark, which no
    other part can start with.
    """
    odd = text[:1] == " " or text[-1:] == " " or "  " in text or "\n " in text or " \n" in text or _OTHER_SPACE.search(text)
    parts = _CUT.split(text) if odd else text.split(" ")
    parts[0] = " " + parts[0]
    return parts


@lru_cache(maxsize=1)
def _counter(definition: str) -> _Counter:
    """The worker's counter; it outlives a task, and so do the words it knows."""
    return _Counter(definition)


def _open_cache(docs: DataFrame, folder: str) -> Callable[[], DataFrame]:
    """Creates the cache if it is missing; returns a function that reads it as it then is."""
    schema = "digest string, n_tokens long"
    docs.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    return lambda: docs.sparkSession.read.schema(schema).parquet(folder)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_bytes, n_tokens) of every row of ``docs``; null counts as empty text.

    Counts are those of the ``tokenizers`` library without added special
    tokens. ``cache`` is a folder all executors can write to; counts of other
    tokenizers or library versions are kept apart in it. Two runs that add to
    one cache at the same time may store a count twice, which changes nothing.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    version = hashlib.sha256(f"{tokenizers.__version__}\n{definition}".encode()).hexdigest()
    folder = f"{cache.rstrip('/')}/tokenizer={version[:32]}"
    stored = _open_cache(docs, folder)

    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), content.alias("_text"), F.sha2(content, 256).alias("digest"))
    misses = materialize(rows.select("digest").distinct().join(stored(), "digest", "left_anti"))
    small = broadcast_if_small(misses, BROADCAST_ROWS)
    texts = rows.select("digest", "_text")
    if small is misses:  # too many to filter by before the texts are shuffled
        texts = texts.dropDuplicates(["digest"]).join(misses, "digest", "left_semi")
    else:
        texts = texts.join(small, "digest", "left_semi").dropDuplicates(["digest"])
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in slices(batches, "_text"):
            counts = counter.counts(batch.column("_text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    texts.select("digest", "_text").mapInArrow(encode, "digest string, n_tokens long").write.mode("append").parquet(folder)
    counts = stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sized = rows.select(key, "digest", F.octet_length("_text").cast("long").alias("n_bytes"))
    return sized.join(materialize(counts), "digest").select(key, "n_bytes", "n_tokens")
