"""Lasting changes in how much of a SKU is sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.model import Model
from stockroom.operators.monthly import MonthlyTab

SIDE_MONTHS = 3  # months that a level must last, before and after a break
SPREAD_EXPLAINED = 0.5  # part of a SKU's spread that a break must take away
ROUNDING = 1e-9  # relative difference below which two spreads are equal


def without_season(sales: MonthlyTab) -> DataFrame:
    """``sku_id, month, level``: each SKU's monthly sales with the course that all SKUs share taken out.

    A month's sales are divided by that month's total over all SKUs and scaled back by the mean
    total.  They are 0 in a month whose total is not positive.
    """
    sold = sales.long().groupBy("sku_id", "month").agg(F.sum("sales_qty").alias("qty"))
    totals = sold.groupBy("month").agg(F.sum("qty").alias("total"))  # a row for each month column
    mean = totals.agg(F.avg("total").alias("mean_total"))
    season = totals.crossJoin(F.broadcast(mean))
    level = F.when(F.col("total") > 0, F.col("qty") / F.col("total") * F.col("mean_total")).otherwise(0.0)
    return sold.join(F.broadcast(season), "month").select("sku_id", "month", level.alias("level"))


def sales_level_breaks(model: Model, side_months: int = SIDE_MONTHS, explained: float = SPREAD_EXPLAINED) -> DataFrame:
    """The SKUs whose sales moved to a new level, with the month and both levels.

    Of all splits of a SKU's months, the one that leaves the least squared deviation from the
    two sides' means is its break, if it takes away more than ``explained`` of the deviation
    from the common mean.  Splits that differ only by rounding are tied; the earliest counts.

    A split removes ``before**2 * n / (n_before * n_after)``, where ``before`` is the sum of the
    deviations before it, so running sums over each SKU's months test every split in one pass.
    """
    sku = Window.partitionBy("sku_id")
    earlier = sku.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = without_season(model.sales).withColumns({"mean": F.avg("level").over(sku), "n": F.count("*").over(sku)})
    deviation = F.col("level") - F.col("mean")
    splits = months.withColumns({
        "spread": F.sum(deviation * deviation).over(sku),
        "before": F.sum(deviation).over(earlier),
        "n_before": F.count("*").over(earlier),
    }).withColumn("n_after", F.col("n") - F.col("n_before"))
    possible = splits.where((F.col("n_before") >= side_months) & (F.col("n_after") >= side_months)).withColumn(
        "removed", F.col("before") * F.col("before") * F.col("n") / (F.col("n_before") * F.col("n_after")))
    best = possible.withColumn("most", F.max("removed").over(sku)).where(F.col("removed") >= F.col("most") * (1 - ROUNDING))
    # Sales that follow the season exactly deviate by rounding alone.
    real = F.col("spread") > F.col("n") * F.col("mean") * F.col("mean") * ROUNDING**2
    return best.where(real & (F.col("most") > F.col("spread") * explained * (1 + ROUNDING))).groupBy("sku_id").agg(
        F.min(F.struct(
            F.col("month").alias("break_month"),
            (F.col("mean") + F.col("before") / F.col("n_before")).alias("level_before"),
            (F.col("mean") - F.col("before") / F.col("n_after")).alias("level_after"),
        )).alias("first")).select("sku_id", "first.*")
