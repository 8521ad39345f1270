"""Running sums that never put a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Consecutive ids per chunk: the most rows that one window partition can hold, whatever the group.
CHUNK_IDS = 4096


def sums_before(rows: DataFrame, group: list[str], place: list[str], sums: dict[str, Column],
                newest_first: bool = False, chunk_ids: int = CHUNK_IDS) -> DataFrame:
    """Add, per name in ``sums``, the sum of its column over the rows of the group that come before.

    ``place`` orders a group's rows, its last column being a unique whole number. Rows are
    cut into chunks of up to ``chunk_ids`` consecutive ids that share all other columns of
    ``place``; sums inside a chunk and sums over whole chunks (one row each) are then added.
    """
    *dates, key = place
    chunk = [*group, *dates, "_block"]

    def order(*columns: str) -> list[Column]:
        return [F.desc(c) if newest_first else F.asc(c) for c in columns]

    def running(df: DataFrame, within: list[str], by: list[Column], columns: dict[str, Column]) -> DataFrame:
        earlier = Window.partitionBy(*within).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({name: F.coalesce(F.sum(column).over(earlier), F.lit(0)) for name, column in columns.items()})

    rows = rows.withColumn("_block", F.floor(F.col(key) / chunk_ids))
    totals = rows.groupBy(*chunk).agg(*[F.sum(column).alias(f"_all_{name}") for name, column in sums.items()])
    totals = running(totals, group, order(*dates, "_block"), {f"_before_{name}": F.col(f"_all_{name}") for name in sums})
    rows = running(rows, chunk, order(key), sums).join(totals.drop(*[f"_all_{name}" for name in sums]), chunk)
    return rows.withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in sums}) \
        .drop("_block", *[f"_before_{name}" for name in sums])
