"""Exact deduplication by progressive refinement.

Texts can only be equal if their lengths are, so the first pass counts
lengths. The second hashes a prefix of the texts whose length occurs more than
once. Only texts that share both with another one are hashed in full, and
groups of equal full hashes are the copies. Each pass aggregates before it
shuffles, so a group of any size costs a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import broadcast_if_small
from wardline.session import materialize

PREFIX_CHARACTERS = 256
# Tables of shared lengths, prefixes and copies up to this many rows are
# broadcast to the documents; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _content(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _repeated(df: DataFrame, *keys: str) -> DataFrame:
    return materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))


def mark_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``; input columns of these names are replaced.

    Null counts as empty text. Of equal texts, the row with the largest key
    stays; a null key loses to any other. If several equal texts repeat the
    largest key, exactly one of these rows stays.
    """
    own = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept")]
    sized = docs.select(*own, F.octet_length(_content(text)).alias("_length"))
    lengths = broadcast_if_small(_repeated(sized, "_length"), broadcast_rows)

    headed = sized.withColumn("_head", F.xxhash64(F.substring(_content(text), 1, PREFIX_CHARACTERS)))
    heads = _repeated(headed.join(lengths, "_length", "left_semi"), "_length", "_head")
    heads = broadcast_if_small(heads, broadcast_rows)

    suspects = headed.join(heads, ["_length", "_head"], "left_semi").select(
        F.col(key).alias("_key"), F.sha2(_content(text), 256).alias("_full")
    )
    # First per key, then per text: the second step sees how many rows repeat the largest key.
    by_key = suspects.groupBy("_full", "_key").agg(F.count(F.lit(1)).alias("_rows"))
    groups = by_key.groupBy("_full").agg(
        F.max(F.struct("_key", "_rows")).alias("_top"), F.sum("_rows").alias("group_size")
    )
    groups = materialize(
        groups.where("group_size > 1").select("_full", F.col("_top._key").alias("keep_id"), "group_size", F.col("_top._rows").alias("_tied"))
    )
    tied = not groups.where("_tied > 1").isEmpty()

    flagged = headed.join(heads.withColumn("_suspect", F.lit(True)), ["_length", "_head"], "left")
    # Texts that were never hashed in full get a short hash of their own, which
    # matches no group and spreads them evenly should the join shuffle.
    full = F.when(F.col("_suspect"), F.sha2(_content(text), 256)).otherwise(F.hex(F.xxhash64("_length", "_head")))
    marked = flagged.withColumn("_full", full).join(broadcast_if_small(groups, broadcast_rows), "_full", "left")
    single = F.col("group_size").isNull()
    marked = marked.select(
        *own,
        F.when(single, F.col(key)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | F.col(key).eqNullSafe(F.col("keep_id"))).alias("kept"),
        "_full",
        F.coalesce("_tied", F.lit(1)).alias("_tied"),
    )
    if tied:
        marked = _keep_one_of_tied(marked)
    return marked.drop("_full", "_tied")


def _keep_one_of_tied(marked: DataFrame) -> DataFrame:
    """Lets one row stay where several repeat the largest key of their text."""
    repeats = F.col("kept") & (F.col("_tied") > 1)
    rows = materialize(marked.where(repeats).withColumn("_row", F.monotonically_increasing_id()))
    first = materialize(rows.groupBy("_full").agg(F.min("_row").alias("_first")))
    rows = rows.join(first, "_full").withColumn("kept", F.col("_row") == F.col("_first"))
    return marked.where(~repeats).unionByName(rows.drop("_row", "_first"))


def drop_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with their own columns."""
    return mark_duplicates(docs, text, key).where("kept").select(*docs.columns)
