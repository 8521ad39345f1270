"""Deterministic surrogate keys for dimension members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_SLOTS = 100000


def surrogate_key(natural_key: Column | str, version: Column | str) -> Column:
    """``natural_key * 100000 + version`` as a long: stable across reruns and retries.

    It is a pure function of the member and its version, so it needs no
    shuffle or sequence; a version of 100000 or more raises instead of
    colliding with the next member.
    """
    nk = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    v = F.col(version) if isinstance(version, str) else version
    key = nk.cast("long") * VERSION_SLOTS + v.cast("long")
    return F.when(v < VERSION_SLOTS, key).otherwise(F.raise_error(F.lit("version exceeds surrogate key slots")))
