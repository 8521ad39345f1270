"""Property tests on random inputs: money measures and type-2 history.

Each example is one Spark job over a batch of generated rows, so a handful of
examples covers hundreds of rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.functions.money import line_measures
from starloom.operators.scd2 import OPEN_END, scd2_from_extracts, scd2_merge

CENTS = st.integers(min_value=1, max_value=999_999).map(lambda c: D(c).scaleb(-2))
PCT = st.integers(min_value=0, max_value=15_000).map(lambda c: D(c).scaleb(-2))
RATES = st.sampled_from([D("0.00"), D("0.50"), D("4.00"), D("7.00"), D("10.00")])
LINE = st.tuples(st.integers(min_value=-5, max_value=200), CENTS, st.none() | PCT, RATES, st.none() | CENTS)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _r2(x: D) -> D:
    return x.quantize(D("0.01"), rounding=ROUND_HALF_UP)


def _expected(q, p, d, t, c):
    d = d or D(0)
    c = c or D(0)
    gross = q * p
    n = gross * (100 - d) / 100
    cost = q * c
    return (gross, _r2(gross * d / 100), _r2(n), _r2(n * t / 100), _r2(n * (100 + t) / 100), cost, _r2(n - cost))


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=300))
def test_measures_match_decimal_arithmetic(spark, rows):
    df = spark.createDataFrame(rows, "q int, p decimal(10,2), d decimal(5,2), t decimal(5,2), c decimal(10,2)")
    m = line_measures("q", "p", "d", "t", "c")
    cols = ["gross", "discount", "net", "tax", "total", "line_cost", "line_margin"]
    got = df.select(*[m[k].alias(k) for k in cols]).collect()
    assert [tuple(r) for r in got] == [_expected(*row) for row in rows]


DATES = [dt.date(2022, 1, 1), dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2025, 1, 1)]
# per member and extract date: absent, or a (city, phone) pair from small pools (NULL included)
CELL = st.none() | st.tuples(st.sampled_from([None, "A", "B", "b"]), st.sampled_from(["p", "q"]))
HISTORY = st.lists(st.lists(CELL, min_size=4, max_size=4), min_size=1, max_size=12)


def _extract_rows(history):
    return [(m, cell[0], cell[1], day) for m, cells in enumerate(history) for day, cell in zip(DATES, cells)
            if cell is not None]


@SETTINGS
@given(HISTORY)
def test_replay_equals_successive_merges_and_history_is_sound(spark, history):
    rows = _extract_rows(history)
    if not rows:
        return
    ext = spark.createDataFrame(rows, "id long, city string, phone string, extracted_on date")
    replay = scd2_from_extracts(ext, "id", ["city"])
    present = sorted({r[3] for r in rows})
    dim = scd2_from_extracts(ext.filter(ext.extracted_on == present[0]), "id", ["city"])
    for day in present[1:]:
        dim = scd2_merge(dim, ext.filter(ext.extracted_on == day).drop("extracted_on"), "id", ["city"], day)
    got = sorted(tuple(r) for r in dim.select(*replay.columns).collect())
    assert got == sorted(tuple(r) for r in replay.collect())

    by_member: dict = {}
    for r in replay.collect():
        by_member.setdefault(r.id, []).append(r)
    for versions in by_member.values():
        versions.sort(key=lambda r: r.version)
        assert [v.version for v in versions] == list(range(1, len(versions) + 1))
        assert sum(v.is_current for v in versions) == 1 and versions[-1].valid_to == OPEN_END
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from - dt.timedelta(days=1)
            assert a.city != b.city  # consecutive versions differ in the tracked column (None-aware)
