"""Type-2 slowly changing dimensions.

A member gets a new version whenever one of its tracked columns changes
(null-safe, exact text); all attributes of the new version come from the
extract that created it, and untracked changes are not written. Versions
are numbered 1..n, valid ``[valid_from, valid_to]`` with both ends inclusive;
the current version is open until 9999-12-31. Members missing from an
extract stay current.

Two entry points give the same result:

* :func:`scd2_from_extracts` replays any number of extracts in one pass
  (a window over each member's own extracts, so a group never holds more
  rows than there are extracts);
* :func:`scd2_merge` applies one new extract to an existing dimension, the
  incremental form used between full rebuilds.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = _dt.date(9999, 12, 31)
HISTORY_COLS = ["valid_from", "valid_to", "is_current"]


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality (``IS DISTINCT FROM``)."""
    return ~a.eqNullSafe(b)


def any_differs(pairs: list[tuple[Column, Column]]) -> Column:
    return reduce(lambda x, y: x | y, [differs(a, b) for a, b in pairs])


def scd2_from_extracts(extracts: DataFrame, key: str, tracked: list[str],
                       snapshot_col: str = "extracted_on",
                       initial_valid_from: _dt.date | None = None) -> DataFrame:
    """Replay full extracts (one row per member and extract) into a type-2 dimension.

    The current version's tracked values always equal those of the member's
    previous extract (an extract without a tracked change writes nothing), so
    comparing each extract with the member's previous one finds every version
    start. Returns the extract columns minus ``snapshot_col`` plus
    ``version``, ``valid_from``, ``valid_to`` and ``is_current``.

    ``initial_valid_from`` backdates every version 1 to that date, so events
    older than a member's first extract still find a version.
    """
    by_member = Window.partitionBy(key).orderBy(snapshot_col)
    starts = extracts.withColumn(
        "_starts",
        F.lag(F.lit(1)).over(by_member).isNull()
        | any_differs([(F.col(c), F.lag(c).over(by_member)) for c in tracked]),
    ).filter("_starts")
    versions = (
        starts
        .withColumn("version", F.row_number().over(by_member).cast("int"))
        .withColumn("valid_from", F.col(snapshot_col))
        .withColumn("_next", F.lead(snapshot_col).over(by_member))
        .withColumn("valid_to", F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END)))
        .withColumn("is_current", F.col("_next").isNull())
    )
    if initial_valid_from is not None:
        versions = versions.withColumn(
            "valid_from", F.when(F.col("version") == 1, F.lit(initial_valid_from)).otherwise(F.col("valid_from")))
    attrs = [c for c in extracts.columns if c not in (key, snapshot_col)]
    return versions.select(key, "version", *attrs, *HISTORY_COLS)


def scd2_merge(dim: DataFrame, extract: DataFrame, key: str, tracked: list[str],
               as_of: _dt.date, initial_valid_from: _dt.date | None = None) -> DataFrame:
    """Apply one extract taken on ``as_of`` to a type-2 dimension.

    One full outer join of the extract with the current rows decides, per
    member: insert version 1 (new member), close the current row at
    ``as_of - 1 day`` and insert version + 1 (tracked change), or leave it
    (no change, or member absent). Closed history is carried over untouched.
    ``as_of`` must not precede the dimension's latest ``valid_from``;
    ``initial_valid_from`` backdates the version 1 of new members.
    """
    attrs = [c for c in dim.columns if c not in (key, "version", *HISTORY_COLS)]
    history = dim.filter(~F.col("is_current"))
    current = dim.filter(F.col("is_current")).alias("d")
    incoming = extract.select(key, *attrs).withColumn("_present", F.lit(True)).alias("x")
    joined = current.join(incoming, on=key, how="full_outer")
    in_dim, in_src = F.col("d.version").isNotNull(), F.col("x._present").isNotNull()
    changed = in_dim & in_src & any_differs([(F.col(f"d.{c}"), F.col(f"x.{c}")) for c in tracked])
    as_of_lit = F.lit(as_of)

    kept = F.struct(F.col("d.version").alias("version"), *[F.col(f"d.{c}").alias(c) for c in attrs],
                    F.col("d.valid_from").alias("valid_from"),
                    F.when(changed, F.date_sub(as_of_lit, 1)).otherwise(F.col("d.valid_to")).alias("valid_to"),
                    (~changed).alias("is_current"))
    fresh = F.struct(F.coalesce(F.col("d.version") + 1, F.lit(1)).cast("int").alias("version"),
                     *[F.col(f"x.{c}").alias(c) for c in attrs],
                     (as_of_lit if initial_valid_from is None
                      else F.when(in_dim, as_of_lit).otherwise(F.lit(initial_valid_from))).alias("valid_from"),
                     F.lit(OPEN_END).alias("valid_to"),
                     F.lit(True).alias("is_current"))
    rows = F.array(F.when(in_dim, kept), F.when(~in_dim | changed, fresh))
    merged = (joined.select(F.col(key), F.explode(rows).alias("_r"))
              .filter(F.col("_r").isNotNull()).select(key, "_r.*"))
    return history.unionByName(merged.select(*dim.columns))
