"""How long deliveries take, from small summaries of the order lines that can be added up.

A summary counts the delivered lines of a SKU and order month by their delivery time in days.
Counts add and subtract exactly: any number of summaries combined gives the same quantiles as
all lines at once, and an edited or deleted line can be taken out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.text import month_start
from stockroom.operators.cleaning import restrict_to_skus
from stockroom.operators.planning import lead_times

PERCENTILES = (50, 90, 95)


def delivery_counts(po_lines: DataFrame, copies: Column | None = None) -> DataFrame:
    """``sku_id, order_month, days, lines`` of parsed order lines, whatever their status.

    A line is delivered when both of its days are known and delivery is not before the order.
    ``copies`` says how often a line counts: -1 takes it out of the summaries it was in.
    """
    days = F.date_diff(F.to_date("actual_delivery_date"), F.to_date("order_date"))
    lines = po_lines.select("sku_id", month_start("order_date").alias("order_month"), days.alias("days"),
                            (F.lit(1) if copies is None else copies).cast("long").alias("lines"))
    return combine_counts(lines.where("days >= 0"))


def combine_counts(counts: DataFrame) -> DataFrame:
    """One row for each SKU, order month and delivery time that has lines left."""
    return counts.groupBy("sku_id", "order_month", "days").agg(F.sum("lines").alias("lines")).where("lines != 0")


def delivery_times(counts: DataFrame, product: DataFrame) -> DataFrame:
    """Per active SKU with delivered lines, quantiles of its delivery time beside the lead time typed for it.

    A percentile is the least number of days within which that part of the lines arrived.
    """
    per_day = restrict_to_skus(counts.groupBy("sku_id", "days").agg(F.sum("lines").alias("lines")), product)
    sku = Window.partitionBy("sku_id")
    ranked = per_day.withColumns({
        "arrived": F.sum("lines").over(sku.orderBy("days")),
        "all": F.sum("lines").over(sku),
    })
    quantiles = [F.min(F.when(F.col("arrived") * 100 >= F.col("all") * p, F.col("days"))).cast("double").alias(f"p{p}_days")
                 for p in PERCENTILES]
    found = ranked.groupBy("sku_id").agg(F.sum("lines").alias("delivered_lines"), *quantiles)
    return found.join(lead_times(product), "sku_id", "left")
