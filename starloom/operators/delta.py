"""Delta selection for incremental loads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_since(df: DataFrame, date_col: str, mark: _dt.datetime, lookback_days: int = 0) -> DataFrame:
    """Rows dated on or after the mark's day (minus ``lookback_days``).

    The comparison is on the mark's date, so the boundary day is read again on
    the next run; the filter is a literal on a bare column and reaches the scan.
    """
    since = mark.date() - _dt.timedelta(days=lookback_days)
    return df.filter(F.col(date_col) >= F.lit(since))
