"""Regular loads of the facts: what they add and change, what they read, and what a failure leaves."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import increments as I
from starloom.plans.facts import SALES_COLUMNS
from starloom.plans.loads import FACT_KEYS, late_order_changes, read_mark, record_load
from starloom.plans.warehouse import FACTS, Warehouse
from starloom.sources.catalog import SourceSet
from starloom.sources.sinks import read_snapshot

MARK = dt.datetime(2024, 7, 1, 12, 0, 0)
FACTS_MARK = dt.datetime(2023, 7, 1, 12, 0, 0)
MEMBERS = {"fact_inventory": ("dim_product", "product"), "fact_shipments": ("dim_customer", "customer"),
           "fact_payments": ("dim_customer", "customer"), "fact_commissions": ("dim_employee", "employee")}


@pytest.fixture(scope="module")
def incremental(spark, sf01, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("inc") / "wh")
    at_mark = I.prepare_prior_warehouse(spark, sf01, target, MARK)
    before = Warehouse.from_path(spark, target).fact_sales.select(*SALES_COLUMNS).toPandas()
    I.incremental_sales_load(spark, SourceSet(spark, sf01), target, at_mark)
    after = Warehouse.from_path(spark, target).fact_sales.select(*SALES_COLUMNS).toPandas()
    return target, at_mark, before, after


def test_incremental_inserts_and_updates_status(spark, sf01, incremental):
    target, at_mark, before, after = incremental
    assert after.line_id.is_unique
    assert set(before.line_id) <= set(after.line_id)
    orders = SourceSet(spark, sf01).orders.toPandas().set_index("order_id")
    merged = after.set_index("line_id")
    kept = before.set_index("line_id")
    for line_id, row in kept.iterrows():
        o = orders.loc[row.order_id]
        expected = o.status if o.order_date >= MARK.date() else row.order_status
        assert merged.loc[line_id, "order_status"] == expected
        # nothing but the status changes on known lines
        assert merged.loc[line_id, "net"] == row.net and merged.loc[line_id, "quantity"] == row.quantity
    new = merged.loc[sorted(set(after.line_id) - set(before.line_id))]
    assert len(new) > 0
    assert all(orders.loc[o].order_date >= MARK.date() for o in new.order_id)


def test_incremental_stores_mark_and_rerun_changes_nothing(spark, sf01, incremental):
    target, at_mark, _, after = incremental
    control = read_snapshot(spark, f"{target}/load_control").filter("process = 'fact_sales'").first()
    assert control.mark > MARK and control.status == "ok" and control.rows > 0
    record_load(spark, target, "fact_sales", MARK, 0, 0)  # rerun from the same mark
    I.incremental_sales_load(spark, SourceSet(spark, sf01), target, at_mark)
    again = Warehouse.from_path(spark, target).fact_sales.select(*SALES_COLUMNS).toPandas()
    key = ["line_id"]
    assert again.sort_values(key).reset_index(drop=True).equals(after.sort_values(key).reset_index(drop=True))


def test_late_order_changes_are_outside_the_delta(spark, sf01):
    late = late_order_changes(SourceSet(spark, sf01), MARK).toPandas()
    assert (late.order_date < MARK.date()).all() and (late.lag_days >= 0).all()


def test_new_sales_lines_have_the_values_of_their_order_date(spark, sf01, incremental):
    _, _, before, after = incremental
    src = SourceSet(spark, sf01)
    versions = I.SourcesAsOf(spark, sf01, MARK)
    as_of = Warehouse(spark, src=src)
    for dim in ("dim_product", "dim_customer", "dim_employee"):
        as_of.__dict__[dim] = Warehouse(spark, src=versions).table(dim)
    want = as_of.fact_sales_as_of.toPandas().set_index("line_id")
    cost = {r.product_id: r.cost.unit_cost if r.cost else 0 for r in src.latest_extract("product_master", "product_id").collect()}
    new = after[~after.line_id.isin(before.line_id)].set_index("line_id")
    own = [c for c in SALES_COLUMNS if c not in ("line_id", "line_cost", "line_margin")]
    assert new[own].astype(str).equals(want.loc[new.index, own].astype(str))
    assert all(r.line_cost == r.quantity * cost[r.product_id] for r in new.itertuples())


def expected_fact(spark, root, fact):
    """The merged fact by plain lookups: bindings from the versions' dates, all else from full loads."""
    key, date_key = FACT_KEYS[fact]
    dim, member = MEMBERS[fact]
    src, whole = SourceSet(spark, root), Warehouse.from_sources(spark, root)
    now = whole.table(fact).toPandas().set_index(key)
    then = Warehouse(spark, src=I.SourcesUntil(spark, root, FACTS_MARK, fact)).table(fact).toPandas().set_index(key)
    periods = {}
    for v in whole.table(dim).select(f"{member}_id", "version", "valid_from", "valid_to").collect():
        periods.setdefault(v[0], []).append(v[1:])
    suppliers = {r.supplier_id for r in whole.dim_supplier.collect()}
    latest = {r.product_id: r.cost.supplier_id if r.cost else None for r in src.latest_extract("product_master", "product_id").collect()}
    rows = {}
    for i, row in now.to_dict("index").items():
        day = dt.datetime.strptime(str(row[date_key]), "%Y%m%d").date()
        valid = [v for v, start, end in periods[row[f"{member}_id"]] if start <= day <= end]
        if i in then.index:
            known = then.loc[i].to_dict()
            delivered = row.get("delivered_key", 0) >= 20230701 or day >= FACTS_MARK.date()
            rows[i] = row | {f"{member}_version": known[f"{member}_version"]} if fact == "fact_shipments" and delivered else known
        elif day >= FACTS_MARK.date() and valid:
            rows[i] = row | {f"{member}_version": valid[0]}
            if fact == "fact_inventory":
                supplier = latest[row["product_id"]]
                rows[i]["supplier_id"] = supplier if supplier in suppliers else None
    return then, rows


@pytest.mark.parametrize("fact", list(MEMBERS))
def test_other_facts_grow_and_change_from_their_marks(spark, sf01, tmp_path, fact):
    target, key = str(tmp_path / "wh"), FACT_KEYS[fact][0]
    load = getattr(jobs, f"incremental_{fact.removeprefix('fact_')}_load")
    got = load(spark, sf01, warehouse=target).toPandas()
    then, want = expected_fact(spark, sf01, fact)
    assert got[key].is_unique and len(want) > len(then) > 0
    want = pd.DataFrame.from_dict(want, orient="index").rename_axis(key).reset_index()[list(got.columns)]

    def plain(df):
        return sorted(tuple(None if pd.isna(v) else str(v).removesuffix(".0") for v in row) for row in df.itertuples(index=False))

    assert plain(got) == plain(want)
    assert read_mark(spark, target, fact) > FACTS_MARK
    record_load(spark, target, fact, FACTS_MARK, 0, 0)  # rerun from the same mark
    again, = I.incremental_load(spark, SourceSet(spark, sf01), target, [fact])
    assert again.inserted == 0 and again.total_rows == len(got)
    assert plain(Warehouse.from_path(spark, target).table(fact).select(*got.columns).toPandas()) == plain(got)


def test_only_months_of_the_delta_are_read(spark, sf001, tmp_path):
    I.store_prior_fact(spark, sf001, str(tmp_path), "fact_sales", MARK)
    stored = spark.read.parquet(f"{tmp_path}/fact_sales")
    delta = stored.filter("month = 202406").limit(5)
    delta.write.parquet(f"{tmp_path}/delta")
    found = I.stored_rows(stored, spark.read.parquet(f"{tmp_path}/delta"), "line_id")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, delta.collect()))
    assert "PartitionFilters: [isnotnull(month" in (plan := found._jdf.queryExecution().toString()) and "202406" in plan
    moved = spark.read.parquet(f"{tmp_path}/delta").withColumn("month", F.lit(202407))
    assert I.stored_rows(stored, moved, "line_id").count() == 5  # a corrected date does not hide a known row


def test_a_failed_fact_keeps_its_mark_and_the_others_finish(spark, sf001, tmp_path, monkeypatch):
    target = str(tmp_path / "wh")
    for fact in FACTS:
        I.store_prior_fact(spark, sf001, target, fact, FACTS_MARK)
    real = I.fact_delta

    def broken(src, wh, fact, mark):
        if fact == "fact_payments":
            raise OSError("no payments today")
        return real(src, wh, fact, mark)

    monkeypatch.setattr(I, "fact_delta", broken)
    with pytest.raises(ExceptionGroup, match="not loaded"):
        I.incremental_load(spark, SourceSet(spark, sf001), target)
    control = {r.process: r for r in read_snapshot(spark, f"{target}/load_control").collect()}
    assert control["fact_payments"].mark == FACTS_MARK and control["fact_payments"].status == "failed"
    assert all(control[f].mark > FACTS_MARK and control[f].status == "ok" for f in FACTS if f != "fact_payments")


def test_the_whole_run_reports_every_fact(spark, sf001, tmp_path):
    target = str(tmp_path / "wh")
    report = {r.fact_name: r for r in jobs.incremental_warehouse_load(spark, sf001, warehouse=target).collect()}
    assert list(report) == FACTS
    for fact, r in report.items():
        assert r.total_rows == r.prior_rows + r.inserted == Warehouse.from_path(spark, target).table(fact).count()
        assert r.inserted > 0
    assert sum(r.matched for r in report.values()) > 0


@pytest.mark.parametrize("source", ["sf001", "odd_root"])
def test_backfill_repairs_the_chosen_months_only(spark, request, source, tmp_path):
    root, target = request.getfixturevalue(source), str(tmp_path / "wh")

    def rows(df):
        return {r.line_id: tuple(r) for r in df.select(*SALES_COLUMNS).collect()}

    def stored():
        return rows(Warehouse.from_path(spark, target).fact_sales)

    def chosen(row):
        return 202401 <= row[SALES_COLUMNS.index("date_key")] // 100 <= 202406

    jobs.incremental_sales_load(spark, root, warehouse=target)
    merged, fresh, mark = stored(), rows(jobs.fact_sales_as_of(spark, root)), read_mark(spark, target, "fact_sales")
    ids = {i for table in (merged, fresh) for i, row in table.items() if chosen(row)}
    want = {i: row for i, row in merged.items() if i not in ids} | {i: fresh[i] for i in ids if i in fresh}
    src = SourceSet(spark, root)
    for _ in range(2):
        I.backfill_sales(spark, src, target, 202401, 202406)
        assert stored() == want
    assert read_mark(spark, target, "fact_sales") == mark and want != merged
    # A line that the sources do not know goes, and with it all that its month held.
    stray = Warehouse.from_path(spark, target).fact_sales.limit(1).withColumns(
        {"line_id": F.lit(-1).cast("long"), "date_key": F.lit(20190115)})
    I.insert_missing_rows(spark, stray, f"{target}/fact_sales", ["line_id"], "date_key")
    assert stored().keys() - want.keys() == {-1}
    I.backfill_sales(spark, src, target, 201901, 201901)
    assert stored() == want


def test_whole_rows_are_read_only_from_months_that_hold_a_known_line(spark, tmp_path):
    spark.createDataFrame([(1, "a", 202401), (9, "b", 202401), (4, "c", 202402)], "line_id long, order_status string, month int") \
        .write.partitionBy("month").parquet(str(tmp_path / "fact"))
    stored = spark.read.parquet(str(tmp_path / "fact"))

    def known(*delta):
        return I.stored_rows(stored, spark.createDataFrame(delta, "line_id long, month int"), "line_id")

    new = known((2, 202403), (8, 202403))  # between stored ids, but in no month
    assert new.count() == 0
    assert "Union" not in new._jdf.queryExecution().optimizedPlan().toString()
    assert [row.line_id for row in known((2, 202403), (4, 202403), (8, 202403)).collect()] == [4]
