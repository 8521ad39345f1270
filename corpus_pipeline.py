"""From raw documents to training data: rate, deduplicate, mix and encode.

Every stage takes (spark, docs, folder of the source tables) and returns what it keeps. Its
result is written as Parquet, and the next stage reads it from there, so that a lost
executor costs no more than the tasks it held.

Null and empty texts are rated like others; where they are kept, deduplication leaves one of
them, and the mix, which counts words, drops it. Repeated rows are copies. An empty table
passes through all stages. Other columns stay until the texts are encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.exact_dedup import drop_duplicates
from starloom.llm.jobs import GOOD
from starloom.llm.mixing import mix, raised_targets, shuffled
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.pieces import encode_pieces, load_pieces
from starloom.llm.quality import quality_score, train_quality
from starloom.session import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, rates as good."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, and those of small sources up to twice, so that no source drowns the others.

    They are written in random order within shards, so that repeats lie apart.
    """
    return shuffled(mix(docs, targets=raised_targets, whole=True)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every text, which training reads."""
    pieces = load_pieces(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return docs.select("doc_id", "lang", "source", encode_pieces(F.col("text"), pieces).alias("piece_ids")) \
        .withColumn("n_pieces", F.coalesce(F.size("piece_ids"), F.lit(0)))


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the encoded corpus."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for nth, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{nth}")
        docs = spark.read.parquet(f"{folder}/{nth}")
    return docs
