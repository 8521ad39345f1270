"""Reports at order grain read each fact in tasks of its own, so that no task holds many sorted or summed tables at once."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from starloom import jobs

# Dimensions are small enough to broadcast, orders are not: as in a large warehouse.
LARGE_ORDERS = {"spark.sql.autoBroadcastJoinThreshold": "100k", "spark.sql.adaptive.autoBroadcastJoinThreshold": "150k"}


@pytest.fixture
def large_orders(spark):
    before = {key: spark.conf.get(key, None) for key in LARGE_ORDERS}
    for key, value in LARGE_ORDERS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def tables_held_at_once(plan: str) -> int:
    """The most sorts and hash tables between the shuffles of an executed plan."""
    held, above = Counter(), []  # above: (depth, stage) of the nodes over the current line
    for nth, line in enumerate(plan.splitlines()):
        node = re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w+)", line)
        if not node:
            continue
        depth, name = len(node[1]), node[2]
        while above and above[-1][0] >= depth:
            above.pop()
        stage = nth if not above or "Exchange" in name else above[-1][1]
        held[stage] += name in ("Sort", "HashAggregate", "ObjectHashAggregate")
        above.append((depth, stage))
    return max(held.values())


@pytest.mark.parametrize("job", ["sales_by_province", "free_shipping_provinces", "net_margin_by_province", "product_affinity",
                                 "net_margin_by_province_across"])
def test_tasks_hold_few_tables_at_once(spark, sf01, large_orders, job):
    report = getattr(jobs, job)(spark, sf01)
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert tables_held_at_once(plan) <= 6, plan
