"""Static dimensions and the calendar."""

from __future__ import annotations

import datetime as dt

from starloom.plans import dimensions as dims


def test_static_dimensions(spark):
    assert dims.dim_channel(spark).count() == 3
    assert dims.dim_location(spark).count() == 3
    tax = dims.dim_tax(spark)
    assert tax.count() == 7 and tax.select("tax_type", "tax_pct").distinct().count() == 7


def test_calendar_rows_and_unknown_member(spark):
    cal = dims.date_dimension(spark)
    assert cal.count() == 4019
    unknown = cal.filter("date_key = 0").first()
    assert unknown.date == dt.date(1900, 1, 1) and unknown.quarter_label == "Q0-0000"
    assert unknown.month_name == unknown.day_name == "Desconocido"
    assert not unknown.is_weekend and not unknown.is_holiday


def test_iso_week_beside_calendar_year(spark):
    r = dims.date_dimension(spark).filter("date_key = 20210103").first()
    assert (r.year, r.iso_week, r.iso_weekday, r.is_weekend) == (2021, 53, 7, True)
    r = dims.date_dimension(spark).filter("date_key = 20240101").first()
    assert (r.iso_weekday, r.quarter_label, r.month_name, r.day_name) == (1, "Q1-2024", "Enero", "Lunes")


def test_holidays_parameter(spark):
    cal = dims.date_dimension(spark, holidays=[dt.date(2024, 12, 25)])
    assert cal.filter("is_holiday").select("date_key").first()[0] == 20241225
