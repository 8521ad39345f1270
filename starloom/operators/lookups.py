"""Dimension key lookups used by the fact loads.

Static dimensions (a handful of rows, fixed by definition) are broadcast
explicitly. Dimensions that grow with the data are joined without a hint:
adaptive execution turns the join into a broadcast at run time only when
the measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and
otherwise keeps a shuffled join with skew splitting for hot keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_current(df: DataFrame, dim: DataFrame, key: str, version_as: str,
                   extra: dict[str, str] | None = None, how: str = "inner") -> DataFrame:
    """Attach the current version of ``key``'s member (``version`` renamed).

    With ``how='inner'`` rows without a current version are dropped.
    ``extra`` maps dimension columns to names to carry onto the rows.
    """
    extra = extra or {}
    side = dim.filter(F.col("is_current")).select(
        F.col(key), F.col("version").alias(version_as),
        *[F.col(c).alias(n) for c, n in extra.items()])
    return df.join(side, on=key, how=how)


def lookup_as_of(df: DataFrame, dim: DataFrame, key: str, date_col: str, version_as: str,
                 extra: dict[str, str] | None = None, how: str = "inner") -> DataFrame:
    """Attach the member version whose ``[valid_from, valid_to]`` holds ``date_col``.

    Planned as an equi-join on the key with a residual range condition, so it
    stays a hash or sort-merge join. Validity intervals of one member do not
    overlap, so a row matches at most one version.
    """
    extra = extra or {}
    side = dim.select(
        F.col(key).alias("_lk_key"), F.col("version").alias(version_as),
        F.col("valid_from").alias("_lk_from"), F.col("valid_to").alias("_lk_to"),
        *[F.col(c).alias(n) for c, n in extra.items()])
    cond = (df[key] == side["_lk_key"]) & df[date_col].between(side["_lk_from"], side["_lk_to"])
    return df.join(side, on=cond, how=how).drop("_lk_key", "_lk_from", "_lk_to")


def lookup_with_fallback(df: DataFrame, static_dim: DataFrame, match: dict[str, Column],
                         fallback: dict[str, Column]) -> DataFrame:
    """Attach a static member by a composite key, else a fallback member.

    ``match`` maps each dimension key column to the expression it must equal;
    when no member matches, the key columns take the ``fallback`` values.
    The static dimension is broadcast (its size is fixed by definition).
    """
    keys = list(match)
    side = F.broadcast(static_dim.select(*[F.col(k).alias(f"_fb_{k}") for k in keys])
                       .withColumn("_fb_hit", F.lit(True)))
    cond = reduce(lambda a, b: a & b, [side[f"_fb_{k}"] == expr for k, expr in match.items()])
    joined = df.join(side, on=cond, how="left")
    hit = F.col("_fb_hit").isNotNull()
    return joined.withColumns({k: F.when(hit, F.col(f"_fb_{k}")).otherwise(fallback[k]) for k in keys}) \
                 .drop(*[f"_fb_{k}" for k in keys], "_fb_hit")


def lookup_period(df: DataFrame, periods: DataFrame, key: str, date_col: str,
                  value_col: str, value_as: str) -> DataFrame:
    """Attach the entity's value for the calendar year and quarter of ``date_col``.

    ``periods`` holds one row per (key, year, quarter); rows with no value for
    their quarter get NULL.
    """
    side = periods.select(F.col(key).alias("_p_key"), F.col("year").alias("_p_year"),
                          F.col("quarter").alias("_p_quarter"), F.col(value_col).alias(value_as))
    cond = ((df[key] == side["_p_key"]) & (F.year(df[date_col]) == side["_p_year"])
            & (F.quarter(df[date_col]) == side["_p_quarter"]))
    return df.join(side, on=cond, how="left").drop("_p_key", "_p_year", "_p_quarter")
