"""Keyed merges on immutable tables: insert-if-absent, upsert and conditional update.

Parquet tables cannot be updated in place, so every merge is a join that
produces the next version of the table; sinks then write that version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k] == right[k] for k in keys])


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` plus the ``source`` rows whose key is absent from it.

    Existing rows never change. The source must hold one row per key
    (de-duplicate first). Only the new rows are returned by
    :func:`missing_rows`; this returns the whole next version.
    """
    return target.unionByName(missing_rows(target, source, keys))


def missing_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key is not in the target (a left anti join)."""
    return source.join(target.select(*keys), on=keys, how="left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           update_cols: list[str]) -> DataFrame:
    """Insert new keys; on a match overwrite only ``update_cols`` (NULLs included).

    Keys only in the target stay as they are; nothing is deleted. Presence is
    tracked with flags rather than ``coalesce`` so that a NULL in the source
    really overwrites. The source must hold one row per key.
    """
    cols = target.columns
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.select(*cols).withColumn("_in_source", F.lit(True)).alias("s")
    joined = t.join(s, on=keys, how="full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_source"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("_in_target"), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*out)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Change the assigned columns on rows meeting ``condition``; others are unchanged."""
    return df.withColumns({c: F.when(condition, v).otherwise(F.col(c)) for c, v in assignments.items()})


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each column of ``defaults`` that ``df`` lacks, set to its default.

    Columns already present are left alone, so an explicit NULL stays NULL;
    defaults such as today or now are passed in as literals fixed once per run.
    """
    return df.withColumns({c: v for c, v in defaults.items() if c not in df.columns})


def scd1_from_extracts(extracts: DataFrame, key: str, update_cols: list[str],
                       snapshot_col: str = "extracted_on") -> DataFrame:
    """Type-1 dimension from a series of full extracts, merged in date order.

    A member is inserted with every column of its first extract; later
    extracts overwrite only ``update_cols`` (NULL overwrites too), so the
    result holds the first extract's values for the other columns and the
    latest extract's values for ``update_cols``. Members missing from later
    extracts stay. One aggregate pass, so no per-extract loop.
    """
    keep_cols = [c for c in extracts.columns if c not in (key, snapshot_col) and c not in update_cols]
    agg = extracts.groupBy(key).agg(
        F.min_by(F.struct(*keep_cols), F.col(snapshot_col)).alias("_first"),
        F.max_by(F.struct(*update_cols), F.col(snapshot_col)).alias("_last"),
    )
    out = [F.col(key)]
    for c in extracts.columns:
        if c in (key, snapshot_col):
            continue
        out.append(F.col(f"_last.{c}" if c in update_cols else f"_first.{c}").alias(c))
    return agg.select(*out)


def scd1_merge(dim: DataFrame, extract: DataFrame, key: str, update_cols: list[str]) -> DataFrame:
    """Apply one extract to a type-1 dimension (insert new, overwrite listed columns)."""
    return upsert(dim, extract.select(*dim.columns), [key], update_cols)
