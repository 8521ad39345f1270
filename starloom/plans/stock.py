"""How old the stock on hand is, and how fast suppliers refill it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import days_between
from starloom.functions.money import dec
from starloom.operators.running import CHUNK_IDS, sums_before
from starloom.plans import dimensions as dims
from starloom.plans.analyses import running_stock
from starloom.plans.warehouse import Warehouse

PAIR = ["product_id", "location"]


def stock_aging(wh: Warehouse) -> DataFrame:
    """When the stock on hand came in, and what it cost.

    Stock leaves oldest first, so each entry of a product's latest extract is assigned to
    its newest inbound movements up to the extract's date, each up to its own quantity.
    Units that no movement accounts for form one row without movement. Values are in the
    cost's currency, NULL where no cost is known.
    """
    latest = wh.src.latest_extract("product_master", "product_id").select(
        "product_id", "extracted_on", F.col("cost.unit_cost").alias("unit_cost"), F.col("cost.currency").alias("currency"), "stock")
    entries = latest.select("product_id", "extracted_on", "unit_cost", "currency", F.inline("stock")) \
        .groupBy(*PAIR, "extracted_on", "unit_cost", "currency").agg(F.max("quantity").alias("in_stock")).filter("in_stock > 0")
    inbound = wh.src.table("stock_moves", (F.col("move_type") == "entrada") & (F.col("quantity") > 0)) \
        .select("move_id", *PAIR, "move_date", "quantity")
    # Movements after the extract are none of its stock.
    inbound = inbound.join(latest.select("product_id", "extracted_on"), "product_id") \
        .filter(F.col("move_date") <= F.col("extracted_on")).drop("extracted_on")
    newest = sums_before(inbound, PAIR, ["move_date", "move_id"], {"newer": F.col("quantity")}, newest_first=True)
    used = newest.join(entries, PAIR).filter(F.col("newer") < F.col("in_stock")) \
        .withColumn("remaining", F.least(F.col("quantity"), F.col("in_stock") - F.col("newer")))
    received = inbound.groupBy(*PAIR).agg(F.sum("quantity").alias("received"))
    unknown = entries.join(received, PAIR, "left") \
        .withColumn("remaining", F.col("in_stock") - F.coalesce("received", F.lit(0))).filter("remaining > 0")
    return used.unionByName(unknown.drop("received"), allowMissingColumns=True).select(
        *PAIR, "move_id", F.col("move_date").alias("received_on"), days_between("extracted_on", "move_date").alias("age_days"),
        F.col("remaining").cast("int").alias("remaining"), (F.col("remaining") * F.col("unit_cost")).cast(dec(22)).alias("stock_value"),
        F.when(F.col("unit_cost").isNotNull(), F.col("currency")).alias("currency"))


def supplier_lead_time(wh: Warehouse, chunk_ids: int = CHUNK_IDS) -> DataFrame:
    """Mean days from a product's stock falling below its minimum to the next inbound movement, per supplier.

    The next inbound movement is looked for inside a chunk of movements first, then among
    the first ones of all later chunks, so that no task holds a busy product's history.
    """
    minimum = dims.latest_stock(wh.src).groupBy(*PAIR).agg(F.max("minimum").alias("minimum"))
    kinds = wh.src.table("stock_moves").select("move_id", F.when(F.col("move_type") == "entrada", F.col("move_date")).alias("inbound_on"))
    moves = running_stock(wh, chunk_ids=chunk_ids).join(kinds, "move_id").withColumn("_block", F.floor(F.col("move_id") / chunk_ids))
    chunk = [*PAIR, "move_date", "_block"]

    def next_inbound(column: str, within: list[str], *order: str) -> F.Column:
        later = Window.partitionBy(*within).orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
        return F.first(column, ignorenulls=True).over(later)

    chunks = moves.groupBy(*chunk).agg(F.min("inbound_on").alias("_first")) \
        .withColumn("_later", next_inbound("_first", PAIR, "move_date", "_block")).drop("_first")
    moves = moves.withColumn("_next", next_inbound("inbound_on", chunk, "move_id"))
    falls = moves.join(minimum, PAIR).filter((F.col("balance_after") < F.col("minimum"))
                                             & (F.col("balance_after") - F.col("signed_quantity") >= F.col("minimum")))
    days = falls.join(chunks, chunk).select("product_id", days_between(F.coalesce("_next", "_later"), "move_date").alias("days"))
    # A product's shortages are summed before its supplier is looked up.
    per_product = days.groupBy("product_id").agg(F.count(F.lit(1)).alias("shortages"), F.count("days").alias("restocked"),
                                                 F.sum("days").alias("days"))
    suppliers = wh.src.latest_extract("product_master", "product_id") \
        .select("product_id", F.col("cost.supplier_id").alias("supplier_id")).filter(F.col("supplier_id").isNotNull())
    total = suppliers.join(per_product, "product_id", "left").groupBy("supplier_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("shortages", "restocked", "days")])
    mean = F.round(F.try_divide(F.col("days").cast(dec(28)), F.col("restocked")), 2).cast(dec(18))
    return total.select("supplier_id", "shortages", "restocked", mean.alias("mean_days"))
