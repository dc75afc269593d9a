"""SKUs that keep appearing in the same purchase orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.model import Model
from stockroom.session import checkpointed

MIN_ORDERS = 10
BLOCK = 500  # SKUs of one order that one task pairs with the others


def _extended(held: DataFrame) -> DataFrame:
    """Sets with one SKU more in each order, from two of its sets that differ in the last SKU only."""
    one = held.withColumn("block", F.pmod("last", "blocks"))
    other = held.select("order", "head", F.col("last").alias("next"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return one.join(other, ["order", "head", "block"]).where("last < next").select(
        "order", "blocks", F.concat("head", F.array("last")).alias("head"), F.col("next").alias("last"))


def skus_ordered_together(model: Model, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Every set of two or more SKUs that at least ``min_orders`` orders contain in full.

    An order is all lines of active SKUs with the same number; lines without a number belong to none.
    ``lift`` compares the set's share of all orders with what chance would give if its SKUs were
    ordered independently.

    Sets grow by one SKU at a time.  Only sets that are frequent themselves are extended, since a
    larger one cannot be in more orders.  They meet within their order, so a SKU that is in very
    many orders makes no large group, and a long order is dealt to several tasks.
    """
    orders = checkpointed(model.po.where("po_number is not null").groupBy("po_number").agg(F.collect_set("sku_id").alias("items")))
    n = orders.count()
    # Numbered before the lines are taken apart, or each line would have a number of its own.
    numbered = orders.withColumn("order", F.monotonically_increasing_id())
    lines = numbered.select("order", F.ceil(F.size("items") / BLOCK).alias("blocks"), F.explode("items").alias("sku_id"))
    alone = checkpointed(lines.groupBy("sku_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders).select(
        F.monotonically_increasing_id().alias("item"), "sku_id", (F.col("orders") / n).alias("share")))
    held = checkpointed(lines.join(alone, "sku_id").select("order", "blocks", F.array().cast("array<bigint>").alias("head"), F.col("item").alias("last")))
    found = []
    while not found or not found[-1].isEmpty():
        larger = _extended(held)
        found.append(checkpointed(larger.groupBy("head", "last").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)))
        held = checkpointed(larger.join(found[-1].drop("orders"), ["head", "last"]))
    sets = reduce(DataFrame.unionByName, found).select(F.concat("head", F.array("last")).alias("items"), "orders")
    members = sets.withColumn("item", F.explode("items")).join(alone, "item")
    return members.groupBy("items", "orders").agg(F.array_sort(F.collect_list("sku_id")).alias("skus"), F.product("share").alias("by_chance")).select(
        "skus", "orders", (100.0 * F.col("orders") / n).alias("order_share_pct"), (F.col("orders") / n / F.col("by_chance")).alias("lift"))
