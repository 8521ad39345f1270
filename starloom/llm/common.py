"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def durable(df: DataFrame) -> DataFrame:
    """Store ``df`` once in the cluster's shared checkpoint folder and read it from there.

    Later stages then neither recompute it nor depend on the executors that made it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def row_key(text: Column, *more: str) -> Column:
    """doc_id, the columns ``more`` and a digest of ``text``: tells rows apart whose doc_id is null or repeated.

    As a struct it is never null itself, and nulls in it equal each other.
    """
    return F.struct("doc_id", *more, F.unhex(F.sha2(text, 256)).alias("digest"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
