"""One job per corpus operator: reads its table under a root folder and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.alignment import align_tokens, load_vocabularies
from starloom.llm.collocations import collocations
from starloom.llm.curve_sharding import shard_along_curve
from starloom.llm.exact_dedup import exact_duplicates
from starloom.llm.language import language, train_language
from starloom.llm.lm_scoring import score_texts
from starloom.llm.mixing import plan_mix
from starloom.llm.near_dedup import near_duplicates
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.personal_data import RULES, personal_data
from starloom.llm.pieces import load_pieces, round_trip
from starloom.llm.quality import quality_score, train_quality
from starloom.llm.word_bpe import encode_words, load_words

GOOD = 0.7  # least quality score of a document worth keeping


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, and into which shards."""
    return plan_mix(documents(spark, root)).drop("key")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards with equal row counts along a Hilbert curve through language, source and length."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = documents(spark, root).select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    sharded = shard_along_curve(rows, ["lang", "source", "size"], F.col("size"), shards=8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                          F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                          "lang", "source")


def deduplicate_exactly(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(documents(spark, root))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every whole text, and whether decoding them returns the text."""
    pieces = load_pieces(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    encoded = documents(spark, root).select("doc_id", round_trip(F.col("text"), pieces).alias("found"))
    ids = F.col("found.piece_ids")
    return encoded.select("doc_id", ids.alias("piece_ids"), F.coalesce(F.size(ids), F.lit(0)).alias("n_pieces"), "found.restored")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    found = nearest_neighbours(vectors, "vec_id", "embedding", F.col("vec_id") % 100 == 0, k=10)
    return found.withColumnRenamed("id", "vec_id")


def fold(parts: int) -> Column:
    """Fold of a document for held-out tests, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def rate_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three of four folds."""
    docs = documents(spark, root)
    model = train_quality(docs, spark.read.parquet(f"{root}/labels.parquet").where(fold(4) != 2))
    return docs.select("doc_id", (fold(4) == 2).alias("held_out"), quality_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(documents(spark, root))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four of five folds."""
    docs = documents(spark, root)
    network = train_language(docs.where(fold(5) != 0))
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"), language(F.col("text"), network).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How usual every document's wording is, given all others."""
    return score_texts(documents(spark, root))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by rule, a digest of the rules' spans, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data(documents(spark, root))
    return found.select(
        "doc_id", *map(count, RULES),
        F.sha2(listed(F.filter("spans", lambda s: s["by_rule"])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, with a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = load_vocabularies(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokens(documents(spark, root), vocabularies).withColumn("groups_sha256", groups).drop("groups")


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations(documents(spark, root))


def encode_lower_case_words(spark: SparkSession, root: str) -> DataFrame:
    """Word-end BPE ids of every whole text and what they decode to, as digests."""
    words = encode_words(F.col("text"), load_words(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"))
    return documents(spark, root).select("doc_id", words.alias("words")).select(
        "doc_id", F.expr("octet_length(words.ids) div 4").alias("n_tokens"), F.sha2("words.ids", 256).alias("ids_sha256"),
        F.sha2("words.decoded", 256).alias("decoded_sha256"))
