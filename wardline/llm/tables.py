"""What the document operators share: words, sized broadcasts and held-out rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space ones.
# ``bytes.split()`` cuts UTF-8 text at exactly the same places.
WORD = r"[^\x20\x09-\x0D]+"


class Recent(dict):
    """Values made once for each key; when ``size`` are held, those not used since the last time go."""

    def __init__(self, make: Callable, size: int):
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; otherwise joins shuffle it."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the checksum of its key as text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces whose ``column`` has about ``size`` bytes, one row at least.

    Python objects made from a text take many times its bytes, so whole Arrow
    batches would need too much memory at once.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(piece)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(int(start), int(end - start))
