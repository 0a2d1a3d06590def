"""The document operators applied to the tables of a folder.

Each job is ``job(spark, folder) -> DataFrame`` over ``<folder>/documents.parquet``
(and, where named, other tables) and returns one row per document unless its
docstring says otherwise. Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import exact_dedup, language_id, mixing, piece_codec, quality, resampling, secret_scan, simhash, substring_dedup, token_counts, token_files, topk
from wardline.llm.tables import fold
from wardline.session import checkpoint_dir
from wardline.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
TOKEN_LIMIT = 512


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document.

    The mix has one and a half times all words; no source gives more than twice
    what it has.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    size = mixing.count_words("text")
    sizes = mixing.source_sizes(docs, "source", size)
    targets = mixing.target_sizes(mixing.cycled_weights(sizes, SOURCE_WEIGHTS), share=1.5, max_repeat=2)
    mixed = mixing.mix(docs, targets, size)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", _digest(F.col("text")).alias("text_sha256"))
    marked = exact_dedup.mark_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, counted through a cache that this run starts anew."""
    docs = read_table(spark, folder, "documents")
    cache = f"{checkpoint_dir(spark)}/token-counts-{uuid.uuid4().hex}"
    counts = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document: counts per strong kind and all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    kinds = F.array(*[F.lit(k) for k in secret_scan.STRONG + secret_scan.WEAK])

    def listed(spans: Column) -> Column:
        placed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"], s["kind"].alias("kind")))
        texts = F.transform(F.array_sort(placed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(texts, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secret_scan.STRONG), F.sha2(listed(F.col("strong")), 256).alias("base_sha256"), listed(F.concat("strong", "weak")).alias("spans")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best rows of ``embeddings`` for every hundredth vector: one row per query and rank."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return topk.top_k(vectors, F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages an earlier document has, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document; a quarter of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    found = language_id.identify(docs, language_id.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document and the text decoded from them, as digests."""
    coded = piece_codec.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document as ``labels`` marks it; a third of the labels is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    model = quality.train(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = quality.score(docs, model, columns=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents of 20 words or more that is drawn to resemble the texts of ``benchmark``."""
    drawn = resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand in the files of token ids that this run writes, and their checksums."""
    files = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), files, end_id=2)
    return token_files.read(spark, files, with_ids=False)
