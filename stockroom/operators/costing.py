"""What the units sold have cost, at the prices that were paid for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.text import month_start
from stockroom.model import POLICY, Model, Policy


def prices_paid(po_lines: DataFrame) -> DataFrame:
    """``sku_id, month, paid``: the last order day in each month and the highest price of that day.

    Cancelled lines and those without a date or a price do not count.
    """
    bought = po_lines.where("order_date is not null and unit_price is not null").where(
        F.coalesce(F.col("po_status") != "Cancelled", F.lit(True)))
    return bought.groupBy("sku_id", month_start("order_date").alias("month")).agg(
        F.max(F.struct(F.to_date("order_date").alias("day"), F.col("unit_price").alias("price"))).alias("paid"))


def cost_of_goods_sold(model: Model, policy: Policy = POLICY) -> DataFrame:
    """Per active SKU, the cost of all units sold and how often stock turned over at that cost.

    A month's sales cost what the latest order before that month paid.  Before the first
    order, the product's own price is taken, times the ratio that the scorecard uses;
    ``assumed_qty`` are the units that this concerns.  Without that price either, the cost
    of a SKU that sold anything is unknown (null).

    Prices enter the SKU's months as rows of their own, one month late.  The latest one so
    far is then a running maximum, and no sale is paired with more than one order.
    """
    product = model.product.groupBy("sku_id").agg(
        (F.avg("unit_price") * policy.cogs_ratio).alias("assumed_price"), F.sum(F.coalesce("unit_price", F.lit(0.0))).alias("prices"))
    sales = model.sales.long().groupBy("sku_id", "month").agg(F.sum("sales_qty").alias("qty"))
    prices = prices_paid(model.po_lines).select("sku_id", F.add_months("month", 1).alias("month"), "paid")
    months = sales.unionByName(prices, allowMissingColumns=True)
    so_far = Window.partitionBy("sku_id").orderBy("month")
    priced = months.withColumn("price", F.max("paid").over(so_far)["price"]).where("qty is not null").join(
        product.select("sku_id", "assumed_price"), "sku_id")
    cost = F.when(F.col("qty") == 0, 0.0).otherwise(F.col("qty") * F.coalesce("price", "assumed_price"))
    sold = priced.groupBy("sku_id").agg(
        F.sum("qty").alias("sales_qty"),
        F.sum(F.when(F.col("price").isNull(), F.col("qty")).otherwise(0.0)).alias("assumed_qty"),
        F.when(F.count_if(cost.isNull()) == 0, F.sum(cost)).alias("cost"),
    )
    # Every stock row is valued once for each product row of its SKU, as in the inventory report.
    stock = model.stock_rows.groupBy("sku_id").agg(F.sum("stock_qty").alias("stock_qty"))
    out = product.join(sold, "sku_id", "left").join(stock, "sku_id", "left").withColumns({
        "cost_of_goods": F.when(F.col("sales_qty").isNull(), 0.0).otherwise(F.col("cost")),
        "stock_value": F.coalesce(F.col("stock_qty") * F.col("prices"), F.lit(0.0)),
    })
    turnover = F.when(F.col("cost_of_goods").isNull(), None).when(F.col("stock_value") > 0, F.col("cost_of_goods") / F.col("stock_value")).otherwise(0.0)
    return out.select("sku_id", F.coalesce("sales_qty", F.lit(0.0)).alias("sales_qty"), F.coalesce("assumed_qty", F.lit(0.0)).alias("assumed_qty"),
                      "cost_of_goods", "stock_value", turnover.alias("turnover"))
