"""SimHash near-duplicates: fingerprints, links at a maximum bit distance, components.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles. Two fingerprints link if at most ``max_bits`` differ.

Fingerprints are embedded as the bit counts of their 32 two-bit segments. The
Manhattan distance of two such vectors never exceeds the number of differing
bits, so it is a lower bound. The segments are cut into ``max_bits + 1`` bands:
vectors at a distance of ``max_bits`` or less agree in at least one band, so
each band's counts are the cells of a grid and linked fingerprints share a
cell. Within a cell the total bit count bounds the distance again (a range
over rows sorted by it), and the bits themselves decide.

Only distinct fingerprints enter the grid, and a cell reports links that
connect its groups, not all pairs in them. Cells above ``BLOCK`` fingerprints
are compared block by block, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import broadcast_if_small, slices
from wardline.operators.graph import edge_components
from wardline.session import materialize

SHINGLE_SEED = 42
SEGMENTS = 32
BLOCK = 8192
# Up to this many dropped keys are broadcast to the documents.
BROADCAST_ROWS = 1_000_000

# Row b holds the bits of the byte b, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACES = (np.arange(8) * 256).astype(np.int64)


def simhash(text: bytes | None, shingle: int) -> int:
    """Fingerprint of one UTF-8 text; ASCII letters count in lower case.

    A text with fewer words than a shingle is one shingle; without words, or
    null, its fingerprint is 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = ends.cumsum()
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SHINGLE_SEED) for a, b in spans], np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES
    counts = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256)
    majority = (counts @ _BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4) -> DataFrame:
    """(key, fingerprint) of every row; the fingerprint's 64 bits are held in a long."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([simhash(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(read, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def connecting_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct fingerprints that connect all those within reach of each other."""
    counts = np.bitwise_count(values)
    order = np.argsort(counts, kind="stable")
    values, counts = values[order], counts[order].astype(np.int64)
    linked = np.zeros(len(values), bool)
    for start in range(0, len(values), 256):
        end = min(start + 256, len(values))
        stop = int(np.searchsorted(counts, counts[end - 1] + max_bits, "right"))
        near = np.bitwise_count(values[start:end, None] ^ values[None, start:stop]) <= max_bits
        near[np.arange(end - start), np.arange(end - start)] = False
        linked[start:end] |= near.any(axis=1)
        linked[start:stop] |= near.any(axis=0)
    rest, left, right = values[linked], [], []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            value = waiting.pop()
            near = np.bitwise_count(rest ^ value) <= max_bits
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), value))
                right.append(found)
                waiting.extend(found)
                rest = rest[~near]
    none = [np.empty(0, np.uint64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def _cells(values: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, band, cell) for every band of the segment counts."""
    # Each two-bit segment is replaced by its number of set bits: both set is 2, one of them 1.
    value, next_bit, low_bits = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1), F.lit(0x5555555555555555)
    both, one = value.bitwiseAND(next_bit).bitwiseAND(low_bits), value.bitwiseXOR(next_bit).bitwiseAND(low_bits)
    counts = F.shiftleft(both, 1).bitwiseOR(one)
    bands = max_bits + 1
    cuts = [2 * (SEGMENTS * b // bands) for b in range(bands + 1)]
    cells = [
        F.struct(
            F.lit(b).alias("band"),
            F.shiftrightunsigned(counts, low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 63 else -1)).alias("cell"),
        )
        for b, (low, high) in enumerate(zip(cuts, cuts[1:]))
    ]
    return values.select("fingerprint", F.explode(F.array(*cells)).alias("_at")).select("fingerprint", "_at.*")


def link_fingerprints(values: DataFrame, max_bits: int = 4, block: int = BLOCK) -> DataFrame:
    """(src, dst) links that connect distinct fingerprints wherever they link directly or by a chain.

    ``max_bits`` may be 0 to 31; more bands than that would leave some empty.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be 0 to {SEGMENTS - 1}")
    cells = _cells(values, max_bits)
    # At most 3 ** (segments of a band) cells a band, however many fingerprints there are.
    sizes = cells.groupBy("band", "cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"))
    cells = cells.join(F.broadcast(sizes) if max_bits >= 3 else sizes, ["band", "cell"])
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("mine"))
    )
    pairs = cells.withColumn("mine", mine).withColumn("other", F.explode(others))
    pairs = pairs.withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))

    def compare(cell: pa.Table) -> pa.Table:
        found = connecting_links(cell.column("fingerprint").to_numpy().view(np.uint64), max_bits)
        return pa.table([pa.array(side.view(np.int64)) for side in found], names=["src", "dst"])

    keyed = pairs.select("fingerprint", "band", "cell", "low", "high")
    return keyed.groupBy("band", "cell", "low", "high").applyInArrow(compare, "src long, dst long")


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """(key, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest key reachable over links, the row's own
    included. Null keys never are a smallest one; a component of nothing else
    has a null id.
    """
    marked = materialize(fingerprints(docs, text, key, shingle))
    values = materialize(marked.groupBy("fingerprint").agg(F.min(key).alias("_first")))
    groups = edge_components(link_fingerprints(values, max_bits))
    rooted = values.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("_root"), "_first"
    )
    rooted = materialize(rooted)
    smallest = materialize(rooted.groupBy("_root").agg(F.min("_first").alias("component_id")))
    named = materialize(rooted.join(smallest, "_root").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without all but one row of each near-duplicate group.

    The row with the group's smallest key stays, and so do rows with null keys,
    since nothing tells them from each other. Rows that repeat a key count as
    one document and stay or go together.
    """
    groups = near_duplicates(docs, text, key, shingle, max_bits)
    dropped = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(broadcast_if_small(materialize(dropped), BROADCAST_ROWS), key, "left_anti")
