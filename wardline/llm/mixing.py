"""Mixing sources to target weights by repeating their documents.

Every source has a target number of tokens. Its repetition rate is the target
divided by the tokens it has. Each document is taken floor(rate) times, and
once more if a number drawn from a hash of its key and a seed falls below the
rate's fraction. No document is taken more than ceil(rate) times, and a rerun
takes the same ones.

A single draw can miss the target of a source that has few documents or a very
long one. So the draws of several seeds are added up for every source, and each
source uses the seed whose taken tokens come nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import WORD, broadcast_if_small
from wardline.operators.ranking import numbered
from wardline.session import materialize

# Source tables of up to this many rows are broadcast to the documents.
BROADCAST_SOURCES = 20_000
# Seeds that each source can choose from.
SEEDS = 48


def count_words(text: str) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame, source: str, size: Column) -> DataFrame:
    """(source, source_size): tokens per source, null being a source of its own."""
    return materialize(docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size")))


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Sources with ``weight``: the given weights in turn, in code-point order, null last."""
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    placed = numbered(sizes, F.col("source").asc_nulls_last(), name="place")
    return placed.withColumn("weight", F.get(cycle, (F.col("place") % len(weights)).cast("int"))).drop("place")


def target_sizes(sizes: DataFrame, share: float, max_repeat: float) -> DataFrame:
    """Adds ``target``: what each source gives to a mix of ``share`` times all tokens.

    ``sizes`` has source, source_size and weight. Targets are in proportion to
    the weights but stop at ``max_repeat`` times the source's size. What is cut
    off is shared again among the other sources by weight, until no target is
    above its stop. If every source reaches it, the mix is smaller than asked.
    """
    sizes = materialize(sizes)
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    most = F.col("source_size") * F.lit(float(max_repeat))
    level, stopped = 0.0, -1
    while True:
        at_stop = F.lit(stopped >= 0) & (F.col("weight") * F.lit(level) >= most)
        now = sizes.agg(
            F.coalesce(F.sum(F.when(at_stop, most)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~at_stop, F.col("weight"))), F.lit(0.0)).alias("weight"),
            F.count(F.when(at_stop, 1)).alias("stopped"),
        ).first()
        if now["stopped"] == stopped or not now["weight"]:
            break
        stopped = now["stopped"]
        level = max(level, (share * total - now["given"]) / now["weight"])
    target = F.least(most, F.col("weight") * F.lit(level)) if now["weight"] else most
    return sizes.withColumn("target", target)


def mix(
    docs: DataFrame, targets: DataFrame, size: Column, source: str = "source", key: str = "doc_id", seed: int = 17, seeds: int = SEEDS
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    Input columns of these names are replaced. A null source is a source like
    any other; rows of a source without tokens are taken 0 times. Rows that
    repeat a key share its draw; keys that are null draw by all other columns.
    Each source draws with one of ``seeds`` seeds from ``seed`` on.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    rest = [c for c, kind in docs.dtypes if c != key and not kind.startswith(("map", "variant"))]
    identity = F.when(F.col(key).isNull(), F.xxhash64(*rest)).otherwise(F.xxhash64(key))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    given = targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("_rate"))
    given = broadcast_if_small(materialize(given), BROADCAST_SOURCES)
    same_source = F.col(source).eqNullSafe(F.col("_source"))

    def once_more(seed: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(seed, F.col("_identity")), 11) * F.lit(2.0**-53)
        return draw < F.col("_rate") - F.floor("_rate")

    sized = docs.select(*own, size.alias("size"), identity.alias("_identity"))
    extra = [F.sum(F.when(once_more(F.lit(seed + n)), F.col("size")).otherwise(0)).alias(f"_extra{n}") for n in range(seeds)]
    drawn = sized.select(source, "size", "_identity").join(given, same_source).groupBy("_source", "source_size", "target", "_rate").agg(*extra)
    wanted = F.col("target") - F.floor("_rate") * F.col("source_size")
    misses = F.array(*[F.struct(F.abs(F.col(f"_extra{n}") - wanted).alias("miss"), F.lit(seed + n).alias("seed")) for n in range(seeds)])
    chosen = drawn.select("_source", "source_size", "target", "_rate", F.array_min(misses)["seed"].alias("_seed"))
    chosen = broadcast_if_small(materialize(chosen), BROADCAST_SOURCES)
    copies = F.floor("_rate") + once_more(F.col("_seed")).cast("long")
    return sized.join(chosen, same_source).select(*own, "size", "source_size", "target", copies.alias("copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say; the columns that ``mix`` added are dropped."""
    taken = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return taken.drop("_copy", "copies", "size", "source_size", "target")
