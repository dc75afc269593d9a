"""What to do about stock that runs short: move it between warehouses, or order within a budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.rounding import positive_or_zero
from stockroom.model import POLICY, Model, Policy
from stockroom.operators.inventory import demand_stats, with_inventory_measures
from stockroom.operators.planning import reorder_points
from stockroom.operators.running import total_before


def _largest(product: DataFrame, *columns: str) -> list[Column]:
    """The largest value of each column; null where the tab lacks it."""
    return [F.max(F.col(c) if c in product.columns else F.lit(None).cast("double")).alias(c) for c in columns]


def site_balances(model: Model, policy: Policy = POLICY) -> DataFrame:
    """Per SKU and warehouse, the units on hand, missing (``qty_to_order``) and to spare (``qty_to_reduce``).

    Each site is held against the whole demand of the SKU, as in the inventory report.
    Stock without a warehouse belongs to no site.
    """
    bands = model.product.groupBy("sku_id").agg(*_largest(model.product, "min_stock_level_month", "max_stock_level_month"))
    sites = model.stock_rows.where(F.col("warehouse").isNotNull()).groupBy("sku_id", "warehouse").agg(F.sum("stock_qty").alias("stock_qty"))
    known = sites.join(bands, "sku_id").join(demand_stats(model.sales, policy), "sku_id", "left").na.fill(0.0, ["avg_sales_3m"])
    return with_inventory_measures(known, policy).select("sku_id", "warehouse", "stock_qty", "qty_to_order", "qty_to_reduce")


def warehouse_transfers(model: Model, policy: Policy = POLICY) -> DataFrame:
    """Who sends how many units to whom, so that a SKU's surplus covers its needs as far as it goes.

    The SKU's surplus and its needs are laid out as two lines of equal scale, the largest
    site first on each.  Whatever giver and receiver lie opposite each other exchange the
    units that they share.  The sites of both lines are merged by where they begin, so the
    work grows with the number of sites, not of pairs.
    """
    gives = F.col("qty_to_reduce") > 0
    sites = site_balances(model, policy).where(gives | (F.col("qty_to_order") > 0)).select(
        "sku_id", "warehouse", gives.alias("gives"), F.when(gives, F.col("qty_to_reduce")).otherwise(F.col("qty_to_order")).alias("qty"))
    of_sku = Window.partitionBy("sku_id")
    earlier = Window.partitionBy("sku_id", "gives").orderBy(F.desc("qty"), "warehouse").rowsBetween(Window.unboundedPreceding, -1)

    def total(side: Column) -> Column:
        return F.sum(F.when(side, F.col("qty")).otherwise(0.0)).over(of_sku)

    laid_out = sites.select(
        "sku_id",
        F.coalesce(F.sum("qty").over(earlier), F.lit(0.0)).alias("start"),
        F.when(F.col("gives"), F.col("warehouse")).alias("giver"),
        F.when(~F.col("gives"), F.col("warehouse")).alias("receiver"),
        F.least(total(F.col("gives")), total(~F.col("gives"))).alias("end"),
    )
    line = Window.partitionBy("sku_id").orderBy("start")
    # A giver and a receiver may begin at the same point; the frame by range sees both.
    opposite = laid_out.select(
        "sku_id",
        F.last("giver", ignorenulls=True).over(line).alias("from_warehouse"),
        F.last("receiver", ignorenulls=True).over(line).alias("to_warehouse"),
        (F.least(F.lead("start").over(line), F.col("end")) - F.col("start")).alias("transfer_qty"),
    )
    return opposite.where("transfer_qty > 0")


def budgeted_order_plan(model: Model, budget: float | None = None, policy: Policy = POLICY) -> DataFrame:
    """What to order of each SKU that runs short, so that ``budget`` secures the most sales.

    SKUs are served by list price per unit of cost, best first; the one at which the money
    runs out gets a part.  By default the budget is half of what all shortfalls cost.  SKUs
    without a cost or a list price cannot be compared, and get no quantity.
    """
    prices = model.product.groupBy("sku_id").agg(*_largest(model.product, "unit_price", "sales_price_het"))
    short = reorder_points(model, policy=policy).where("shortfall_qty > 0").select("sku_id", "shortfall_qty").join(prices, "sku_id")
    is_priced = (F.col("unit_price") > 0) & (F.col("sales_price_het") > 0)
    priced = short.where(is_priced).withColumns({
        "cost": F.col("shortfall_qty") * F.col("unit_price"), "worth": F.col("sales_price_het") / F.col("unit_price")})
    served = total_before(priced, [F.desc("worth"), F.asc("sku_id")], "cost", "spent")
    if budget is None:
        budget_rows = served.agg((F.sum("cost") / 2).alias("budget"))
        served = served.crossJoin(F.broadcast(budget_rows))
    else:
        served = served.withColumn("budget", F.lit(float(budget)))
    left = positive_or_zero(F.col("budget") - F.col("spent"))
    whole = left >= F.col("cost")
    plan = served.select(
        "sku_id", "shortfall_qty", "unit_price", "sales_price_het",
        F.when(whole, F.col("shortfall_qty")).otherwise(left / F.col("unit_price")).alias("order_qty"),
        F.when(whole, F.col("cost")).otherwise(left).alias("order_cost"),
    )
    return plan.unionByName(short.where(~F.coalesce(is_priced, F.lit(False))), allowMissingColumns=True)
