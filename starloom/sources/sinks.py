"""Writers for warehouse tables stored as Parquet folders.

* dimensions and the control table are written whole (``write_snapshot``),
  each time to a new folder; readers take the newest finished one
  (``read_snapshot``), so a failed write leaves the previous table readable;
* facts are insert-only and partitioned by month (``insert_missing_rows``):
  only rows whose key is absent are appended, so a rerun, or a restart after
  a crash, adds nothing twice;
* partial rewrites replace only the months they touch
  (``overwrite_partitions``, dynamic partition overwrite).

Older snapshots are kept: a running reader may still need them. Delete those
no longer wanted with the storage's own retention rules.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.functions.dates import month_of_key

PARTITION_COL = "month"
# What Spark reports for a folder that is missing, or that no write has finished in.
NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def write_snapshot(df: DataFrame, path: str, *partitions: str) -> None:
    """Write a table whole, as a new snapshot that replaces the previous one once it is finished."""
    df.write.partitionBy(*partitions).parquet(f"{path}/snapshot-{time.time_ns():020d}")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished snapshot at ``path``, or None; Spark marks a finished write with a _SUCCESS file."""
    files = spark._jvm.org.apache.hadoop.fs
    place = files.Path(path)
    store = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not store.exists(place):
        return None
    folders = sorted(entry.getPath().toString() for entry in store.listStatus(place))
    finished = (f for f in reversed(folders) if store.exists(files.Path(f, "_SUCCESS")))
    newest = next(finished, None)
    return newest and spark.read.parquet(newest)


def with_month(df: DataFrame, date_key_col: str) -> DataFrame:
    """Add the ``yyyyMM`` partition column derived from a ``yyyyMMdd`` key."""
    return df.withColumn(PARTITION_COL, month_of_key(date_key_col))


def clustered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Range-partition rows by (month, key) so each task writes a contiguous slice.

    Every month folder then gets a few evenly sized files (a big month is
    split across tasks, small months share one) instead of one small file
    per task and month; rows are also sorted by key inside each file, which
    keeps Parquet min/max statistics tight for key lookups.
    """
    return df.repartitionByRange(PARTITION_COL, *keys).sortWithinPartitions(PARTITION_COL, *keys)


def insert_missing_rows(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                        date_key_col: str, first_month: int | None = None) -> None:
    """Append the rows of ``df`` whose key is not yet stored, partitioned by month.

    The stored keys are anti-joined with the new rows, so existing rows never
    change and a rerun appends nothing. Where no row of ``df`` is dated before
    ``first_month`` (``yyyyMM``), earlier months need not be read.
    """
    existing = read_table(spark, path)
    if existing is not None and first_month is not None:
        existing = existing.filter(F.col(PARTITION_COL) >= first_month)
    fresh = df if existing is None else df.join(existing.select(*keys), keys, "left_anti")
    clustered(with_month(fresh, date_key_col), keys).write.mode("append").partitionBy(PARTITION_COL).parquet(path)


def overwrite_partitions(df: DataFrame, path: str) -> None:
    """Replace only the month partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COL).parquet(path))


def replace_months(df: DataFrame, path: str, months: list[int]) -> None:
    """Replace the given months with the rows of ``df``, which are all dated in them; a month without rows becomes empty."""
    filled = {row[0] for row in df.select(PARTITION_COL).distinct().collect()}  # a few per year
    overwrite_partitions(df, path)
    for month in set(months) - filled:
        df.drop(PARTITION_COL).limit(0).write.mode("overwrite").parquet(f"{path}/{PARTITION_COL}={month}")
