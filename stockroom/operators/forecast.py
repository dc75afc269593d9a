"""Forecast accuracy: the rolling forecast against purchase orders.

Purchase-order lines are aggregated to one row per (SKU, order month) first --
partial aggregation map-side, so a SKU that holds a large share of all lines
costs nothing extra in the shuffle -- and only then matched to forecast rows on
``(sku_id, month)``.  Every accuracy figure is an aggregate over that matched
detail table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.text import month_start
from stockroom.model import Model


def po_monthly(po: DataFrame) -> DataFrame:
    """Ordered units per SKU and order month, any status; undated lines drop out.

    The sum covers non-null quantities and is 0 when every quantity is null.
    Undated lines form a null-month group that is dropped by a test on an
    aggregate (``count(order_date) > 0``): unlike a filter on the parsed date, it
    cannot be pushed below the aggregation, so each date is parsed once, after
    the scan has been spread.
    """
    return (
        po.groupBy("sku_id", month_start("order_date").alias("order_month"))
        .agg(
            F.coalesce(F.sum("order_qty"), F.lit(0.0)).alias("order_qty"),
            F.count("order_date").alias("dated_lines"),
        )
        .where(F.col("dated_lines") > 0)
        .drop("dated_lines")
    )


def forecast_error_detail(forecast_long: DataFrame, monthly_orders: DataFrame) -> DataFrame:
    """Forecast rows matched to ordered units of the same SKU and month, with errors.

    ``forecast_error = order_qty - forecast_qty`` (positive: more ordered than
    forecast); ``ape`` divides by the forecast and is 0 when the forecast is not
    positive.  Unmatched rows on either side are not scored.
    """
    orders = monthly_orders.select("sku_id", F.col("order_month").alias("month"), "order_qty")
    matched = forecast_long.select("sku_id", "month", "forecast_qty").join(orders, ["sku_id", "month"], "inner")
    error = F.col("order_qty") - F.col("forecast_qty")
    return matched.select(
        "sku_id",
        "month",
        "forecast_qty",
        "order_qty",
        error.alias("forecast_error"),
        F.abs(error).alias("absolute_error"),
        percentage_error(F.col("order_qty"), F.col("forecast_qty")).alias("ape"),
    )


def model_po_monthly(model: Model) -> DataFrame:
    """po_monthly of the model: aggregate all parsed lines, then restrict the aggregate.

    Restricting on ``sku_id`` commutes with grouping by it, and the aggregate has
    at most one row per SKU and month, so the semi join no longer sees raw lines.
    """
    return model.restrict(po_monthly(model.po_lines))


def error_detail(model: Model) -> DataFrame:
    """forecast_error_detail of the model.

    Only order months that the forecast tab has can match, so PO lines outside the
    forecast's month range (known from its headers) are dropped before they are
    aggregated; the result is unchanged and less data reaches the shuffle.
    """
    months = model.forecast.months()
    lines = model.po_lines
    if months:
        order_month = month_start("order_date")
        lines = lines.where((order_month >= F.lit(months[0])) & (order_month <= F.lit(months[-1])))
    return forecast_error_detail(model.forecast.long(), model.restrict(po_monthly(lines)))


def _tracking(sum_err: Column, sum_abs: Column) -> Column:
    return F.when(sum_abs > 0, sum_err / sum_abs).otherwise(F.lit(0.0))


def forecast_mape(detail: DataFrame) -> DataFrame:
    """Mean APE and headline accuracy (100 - MAPE when MAPE > 0, else 0); no row when nothing matched."""
    agg = detail.agg(F.avg("ape").alias("mape"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    return agg.select(
        "mape", F.when(F.col("mape") > 0, F.lit(100.0) - F.col("mape")).otherwise(F.lit(0.0)).alias("accuracy")
    )


def forecast_accuracy(detail: DataFrame) -> DataFrame:
    """Overall MAPE, bias (mean signed error in units) and matched row count."""
    return detail.agg(
        F.avg("ape").alias("overall_mape"),
        F.avg("forecast_error").alias("forecast_bias"),
        F.count(F.lit(1)).alias("matched_rows"),
    ).where(F.col("matched_rows") > 0)


def tracking_signal(detail: DataFrame) -> DataFrame:
    """Sum of errors over sum of absolute errors (within [-1, 1]), and the row count."""
    agg = detail.agg(
        F.sum("forecast_error").alias("se"),
        F.sum("absolute_error").alias("sa"),
        F.count(F.lit(1)).alias("matched_rows"),
    ).where(F.col("matched_rows") > 0)
    return agg.select(_tracking(F.col("se"), F.col("sa")).alias("tracking_signal"), "matched_rows")


def monthly_accuracy(detail: DataFrame) -> DataFrame:
    """Per month: forecast and ordered totals, mean APE and accuracy (100 - mean APE)."""
    return (
        detail.groupBy("month")
        .agg(
            F.sum("forecast_qty").alias("forecast_qty"),
            F.sum("order_qty").alias("order_qty"),
            F.avg("ape").alias("mape"),
        )
        .withColumn("accuracy_pct", F.lit(100.0) - F.col("mape"))
        .orderBy("month")
    )


def monthly_forecast_vs_po(detail: DataFrame) -> DataFrame:
    """Per month: forecast and ordered units over matched SKU-months only."""
    return (
        detail.groupBy("month")
        .agg(F.sum("forecast_qty").alias("forecast_qty"), F.sum("order_qty").alias("order_qty"))
        .orderBy("month")
    )


def orders_beside_forecast(forecast_long: DataFrame, monthly_orders: DataFrame) -> DataFrame:
    """Forecast rows and SKUs' order months in one table, each told what the other side has for its SKU and month.

    ``month_orders`` holds the units ordered (null without orders) and ``month_plans`` counts
    the forecast rows.  ``monthly_orders`` has one row per ``sku_id`` and ``month``, so a
    window holds that row and the SKU's forecast rows only, and each table is read once.
    """
    same = Window.partitionBy("sku_id", "month")
    both = monthly_orders.unionByName(forecast_long.select("sku_id", "month", "forecast_qty"), allowMissingColumns=True)
    return both.withColumns({
        "month_orders": F.sum("order_qty").over(same),
        "month_plans": F.count("forecast_qty").over(same),
    })


def percentage_error(ordered: Column, planned: Column) -> Column:
    """Absolute error in per cent of the forecast; 0 when the forecast is not positive, null without orders."""
    return F.when(ordered.isNotNull() & planned.isNotNull(), F.when(
        planned > 0, F.abs(ordered - planned) / planned * F.lit(100.0)).otherwise(F.lit(0.0)))


def unmatched_forecast_orders(forecast_long: DataFrame, monthly_orders: DataFrame) -> DataFrame:
    """Per month, forecast rows with no orders and SKU order-months with no forecast."""
    orders = monthly_orders.select("sku_id", F.col("order_month").alias("month"), "order_qty")
    rows = orders_beside_forecast(forecast_long, orders)
    unordered = F.col("forecast_qty").isNotNull() & F.col("month_orders").isNull()
    unplanned = F.col("order_qty").isNotNull() & (F.col("month_plans") == 0)
    zero = F.lit(0.0)
    return (
        rows.where(unordered | unplanned)
        .groupBy("month")
        .agg(
            F.count("forecast_qty").alias("forecast_only_rows"),
            F.coalesce(F.sum("forecast_qty"), zero).alias("forecast_only_qty"),
            F.count("order_qty").alias("po_only_rows"),
            F.coalesce(F.sum("order_qty"), zero).alias("po_only_qty"),
        )
        .orderBy("month")
    )


def error_stats(detail: DataFrame, *keys: str) -> DataFrame:
    """Matched rows, MAPE, bias and tracking signal per key."""
    return detail.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matched_rows"),
        F.avg("ape").alias("mape"),
        F.avg("forecast_error").alias("bias"),
        _tracking(F.sum("forecast_error"), F.sum("absolute_error")).alias("tracking_signal"),
    )


def forecast_accuracy_by_sku(detail: DataFrame) -> DataFrame:
    return error_stats(detail, "sku_id")


def sku_categories(product: DataFrame) -> DataFrame:
    """Distinct (sku_id, category) pairs: a SKU listed under two categories belongs to both."""
    return product.select("sku_id", "category").distinct()


def forecast_accuracy_by_category(detail: DataFrame, product: DataFrame) -> DataFrame:
    """Forecast error statistics per product category (a SKU counts in each of its categories)."""
    # Pre-aggregate to one row per SKU so the category join sees SKU-grain rows.
    per_sku = detail.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ape").alias("sum_ape"),
        F.sum("forecast_error").alias("sum_err"),
    )
    joined = per_sku.join(sku_categories(product), "sku_id", "inner")
    out = joined.groupBy("category").agg(
        F.sum("n").alias("matched_rows"),
        (F.sum("sum_ape") / F.sum("n")).alias("mape"),
        (F.sum("sum_err") / F.sum("n")).alias("bias"),
    )
    return out.withColumn("accuracy_pct", F.lit(100.0) - F.col("mape"))


def with_month_trend(monthly: DataFrame, value: str, previous: str, by: Sequence[str] = ()) -> DataFrame:
    """Change against the previous *calendar* month's value, labelled up, down or neutral.

    ``monthly`` has one row per month (per ``by`` group).  With ``by`` the window is
    partitioned by the group keys, so each group is ordered on its own; without it
    the single ordered window runs over the few dozen aggregated month rows.
    """
    keys = list(by)
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(1))).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_value = F.lag(value).over(w)
    out = monthly.select(
        *keys,
        "month",
        value,
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_value).alias(previous),
    )
    change = F.when(
        F.col(previous).isNotNull() & (F.col(previous) != 0),
        (F.col(value) - F.col(previous)) / F.abs(F.col(previous)) * F.lit(100.0),
    )
    out = out.withColumn("change_pct", change)
    trend = (
        F.when(F.col("change_pct") > 0, F.lit("up"))
        .when(F.col("change_pct") < 0, F.lit("down"))
        .otherwise(F.lit("neutral"))
    )
    return out.withColumn("trend", trend).orderBy(*keys, "month")


ALL_TIME = "all_time"


def in_period(month: Column) -> Column:
    """Join condition of a month against a period row; only ``all_time`` has no bounds."""
    return (F.col("period") == F.lit(ALL_TIME)) | ((month >= F.col("start_month")) & (month <= F.col("end_month")))


def forecast_accuracy_by_period(detail: DataFrame, periods: DataFrame) -> DataFrame:
    """Matched rows, MAPE and bias per reporting period.

    ``periods`` has ``(period, start_month, end_month)``.
    The detail is first reduced to one row per month (count and sums), so only
    those few rows meet the period rows.
    """
    per_month = detail.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ape").alias("sum_ape"), F.sum("forecast_error").alias("sum_err")
    )
    joined = periods.join(F.broadcast(per_month), in_period(F.col("month")), "left")
    out = joined.groupBy("period", "start_month", "end_month").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("matched_rows"),
        (F.sum("sum_ape") / F.sum("n")).alias("overall_mape"),
        (F.sum("sum_err") / F.sum("n")).alias("forecast_bias"),
    )
    return out.orderBy("period")


def monthly_accuracy_trend(detail: DataFrame) -> DataFrame:
    return with_month_trend(monthly_accuracy(detail).select("month", "accuracy_pct"), "accuracy_pct", "previous_pct")

