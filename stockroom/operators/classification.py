"""ABC classes from sales value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import strip_ws
from stockroom.model import Model
from stockroom.operators.running import total_before
from stockroom.operators.scope import filter_period
from stockroom.session import checkpointed


def abc_classes(model: Model, a_below: float = 80.0, b_below: float = 95.0, period: str = "last_12_months") -> DataFrame:
    """Each active SKU's class from its part in the period's sales value, beside the class typed for it.

    ``larger_share_pct`` is the percentage of all sales value that SKUs with a larger value
    hold; below ``a_below`` a SKU is in class A, below ``b_below`` in B.  SKUs of equal value
    share a class.  Without any sales value the share is unknown (null) and the class is C.

    The running total goes over the distinct values, so a value that very many SKUs have (such as 0)
    is one row there.
    """
    typed = F.upper(strip_ws("abc_classification")) if "abc_classification" in model.product.columns else F.lit(None).cast("string")
    product = model.product.groupBy("sku_id").agg(
        F.max("unit_price").alias("price"), F.min(F.when(typed != "", typed)).alias("typed_class"))
    sold = filter_period(model, period).sales.long().groupBy("sku_id").agg(F.sum("sales_qty").alias("qty"))
    # Written out: the values are joined with their own totals and must not change by a rounding.
    skus = checkpointed(product.join(sold, "sku_id", "left").select(
        "sku_id", F.coalesce(F.col("qty") * F.col("price"), F.lit(0.0)).alias("sales_value"), "typed_class"))
    values = skus.groupBy("sales_value").agg(F.sum("sales_value").alias("held"))
    larger = total_before(values, [F.desc("sales_value")], "held", "larger").drop("held")
    total = skus.agg(F.sum("sales_value").alias("total"))
    share = F.when(F.col("total") > 0, 100.0 * F.col("larger") / F.col("total"))
    return skus.join(larger, "sales_value").crossJoin(F.broadcast(total)).withColumn("larger_share_pct", share).select(
        "sku_id", "sales_value", "larger_share_pct",
        F.when(F.col("larger_share_pct") < a_below, "A").when(F.col("larger_share_pct") < b_below, "B").otherwise("C").alias("abc_class"),
        "typed_class",
    )
