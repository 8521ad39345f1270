"""Exact duplicates, found by combining copies step by step.

Copies are first merged where they lie, then within salted digest groups, then the
winners of all salts are merged. Each step groups by the text itself next to its digest,
so texts are compared in full and two texts with equal digests stay apart. A text with
millions of copies reaches the last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import lower_ascii, row_key

SALTS = 16


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: digest, check (a second hash), keep_id and group_size.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The
    largest doc_id of a group stays.
    """
    text = docs.select("doc_id", lower_ascii(F.col("text")).alias("text"))
    salted = text.groupBy(F.unhex(F.sha2("text", 256)).alias("digest"), "text",
                          F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")) \
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return salted.groupBy("digest", "text") \
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")) \
        .select("digest", F.xxhash64("text").alias("check"), "keep_id", "group_size")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays for it.

    Returns one row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256
    (of the normalised text). Rows that repeat a doc_id count as copies and are all marked
    kept if their doc_id stays. A null doc_id is an id like any other, and the smallest. An
    empty table gives an empty result.
    """
    text = lower_ascii(F.col("text"))
    rows = docs.select("doc_id", text.alias("text")) \
        .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("check"))
    return rows.join(duplicate_groups(docs), ["digest", "check"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def keep_rows(docs: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The documents whose ``key`` is in the column key of ``wanted``, one of each key, with all their columns."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    return keyed.join(wanted.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without exact duplicates: of equal texts the one with the largest doc_id stays."""
    wanted = duplicate_groups(docs).select(F.struct(F.col("keep_id").alias("doc_id"), "digest").alias("key"))
    return keep_rows(docs, row_key(lower_ascii(F.col("text"))), wanted)
