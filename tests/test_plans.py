"""Every registered job runs, on the regular tables and on the odd ones, with a sound plan."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from starloom import jobs

BATCH_JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                    if f.__module__ == "starloom.jobs" and not n.startswith("_")
                    and n not in ("warehouse_full_load", "incremental_sales_load", "stream_sales_load"))

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# A window spec that starts with a sort key (or directly with its frame) has no
# partition key, so the window runs in a single task.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\((?:[^,()]+ (?:ASC|DESC)|specifiedwindowframe)")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_cartesian_product_python_udf_or_global_window(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(op in plan for op in FORBIDDEN), plan
    assert not UNPARTITIONED_WINDOW.search(plan), plan


def test_global_window_is_detected(spark):
    from pyspark.sql import Window, functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert UNPARTITIONED_WINDOW.search(_plan(df))


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(jobs.late_order_changes(spark, sf001))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    # the listing is cut at 100 characters; the order_date predicate shows as its NULL check
    assert "GreaterThanOrEqual(changed_at" in pushed and "IsNotNull(order_date)" in pushed
    assert "ReadSchema: struct<order_id:bigint,order_date:date,status:string,changed_at:timestamp_ntz>" in plan


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_runs_on_odd_tables(spark, odd_root, name):
    if not os.path.isdir(odd_root):
        pytest.skip("odd tables not present")
    getattr(jobs, name)(spark, odd_root).collect()


def test_star_reports_read_only_the_columns_they_use(spark, sf001, tmp_path):
    from starloom.plans import reports as R
    from starloom.plans.loads import full_load
    from starloom.plans.warehouse import Warehouse
    target = str(tmp_path / "wh")
    full_load(Warehouse.from_sources(spark, sf001), target)
    wh = Warehouse.from_path(spark, target)
    plan = _plan(R.revenue_by_year(wh))
    assert "ReadSchema: struct<date_key:int,net:decimal(12,2)>" in plan
    plan = _plan(R.customs_delay_by_carrier(wh))
    assert "ReadSchema: struct<carrier_id:bigint,customs_hours:decimal(6,2),total_logistics_cost:decimal(12,2)>" \
        in plan
