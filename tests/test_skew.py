"""Hot products and customers are split over several tasks when their dimension is too big to broadcast."""

from __future__ import annotations

import itertools

import pytest

from starloom import jobs

SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def never_broadcast(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL_LIMITS}
    for key, value in SMALL_LIMITS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_joins_with_dimensions_built_from_sources_split_hot_keys(spark, sf01, never_broadcast):
    fact = jobs.fact_sales(spark, sf01)
    fact.collect()
    plan = fact._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    split = [line for line in plan.splitlines() if "SortMergeJoin(skew=true)" in line]
    for key in ("product_id", "customer_id"):
        assert any(f"[{key}#" in line for line in split), plan


def test_sums_per_customer_split_hot_customers(spark, sf01, never_broadcast):
    for limit in ("advisoryPartitionSizeInBytes", "skewJoin.skewedPartitionThresholdInBytes"):
        spark.conf.set(f"spark.sql.adaptive.{limit}", "4k")
    activity = jobs.customer_activity(spark, sf01)
    activity.collect()
    plan = activity._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    split = [line for line in plan.splitlines() if "SortMergeJoin(skew=true)" in line and "[customer_id#" in line]
    assert len(split) >= 3, plan  # sales, shipments and payments


def test_a_big_customer_dimension_shuffles_orders_and_not_their_lines(spark, sf01, never_broadcast):
    plan = jobs.fact_sales(spark, sf01)._jdf.queryExecution().executedPlan().toString().splitlines()
    joins = [i for i, line in enumerate(plan) if "SortMergeJoin [customer_id#" in line]
    assert joins
    for i in joins:
        depth = plan[i].index("SortMergeJoin")
        below = itertools.takewhile(lambda line: len(line) - len(line.lstrip(" :+-")) > depth, plan[i + 1:])
        assert not [line for line in below if "line_id#" in line]
