"""From raw documents to training input: five stages, each written and read again.

    quality      documents that the quality ranking rejects go
    exact        one of several equal texts stays
    near         one document of each near-duplicate group stays
    mix          smaller sources are repeated more often than large ones
    pieces       texts become SentencePiece ids, with the text decoded from them

Every stage is ``stage(spark, docs, folder) -> DataFrame``; all but the last
return the columns of ``documents``. ``run`` writes each result into the
session's checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import exact_dedup, mixing, piece_codec, quality, simhash
from wardline.llm.jobs import tokenizer_file
from wardline.session import checkpoint_dir
from wardline.sources.tables import read_table

# The mix has this many times the input's words. Every document is in it once;
# the sources share the rest. They weigh by a power of their size below 1,
# which favours small ones without flattening all.
MIX_SHARE = 1.5
MIX_POWER = 0.8


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is above the learned threshold."""
    model = quality.train(docs, read_table(spark, folder, "labels"), F.lit(True))
    return quality.score(docs, model).where("score >= 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once or twice, those of small sources more often twice; sources without a word go."""
    size = mixing.count_words("text")
    sizes = mixing.source_sizes(docs, "source", size).withColumn("weight", F.pow(F.col("source_size").cast("double"), MIX_POWER))
    repeats = mixing.target_sizes(sizes, share=MIX_SHARE - 1, max_repeat=1)
    targets = repeats.withColumn("target", F.col("source_size") + F.col("target"))
    return mixing.repeat_rows(mixing.mix(docs, targets, size)).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training input: doc_id, ids and the text decoded from them."""
    return piece_codec.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    out = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{place}")
        docs = spark.read.parquet(f"{out}/{place}")
    return docs
