"""Latest row per key, for change feeds and repeated extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    One ``max_by`` per column, so a reader of a few columns scans only those,
    and each map task keeps only its own latest row per key before the shuffle.
    Rows sharing the key and ``order_col`` must be copies of one another.
    """
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max_by(c, order_col).alias(c) for c in others]).select(*df.columns)


def first_rows(df: DataFrame, keys: list[str], *order: Column, clustered_by: list[str] | None = None) -> DataFrame:
    """One whole row per combination of ``keys``: the first in ``order``.

    For tables of which few rows are superseded or repeated. Rows are shuffled as they are and
    sorted after it, so that the tasks that read the table hold none of them, whatever the size
    of its files. ``clustered_by`` names those of the ``keys``, put first, that the rows are
    shuffled by: a later join or grouping by them then needs neither a shuffle nor a sort.
    """
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.repartition(*(clustered_by or keys)).withColumn("_nth", nth).filter(F.col("_nth") == 1).drop("_nth")
