"""Sales performance: the latest month against plan, monthly totals, top sellers, periods.

Totals that need no SKU matching are partial aggregates (per month, or one row), and
purchase-order lines are aggregated per SKU before they are restricted to in-scope
SKUs.  Month selection (latest month, recent months, reporting periods) comes from
the tab headers, so only the needed month columns are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.rounding import guarded_ratio
from stockroom.functions.text import month_start
from stockroom.model import POLICY, Model, Policy
from stockroom.operators.forecast import ALL_TIME, in_period, with_month_trend
from stockroom.operators.monthly import MonthlyTab


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def exists_flag(df: DataFrame) -> DataFrame:
    """One row (``one = 1``) if ``df`` has any row, else no row."""
    return df.select(F.lit(1).alias("one")).limit(1)


def recent_sales_months(model: Model, policy: Policy = POLICY) -> DataFrame:
    """The latest distinct sales months (rank 1 = latest); none when the sales history is empty."""
    spark = model.product.sparkSession
    months = list(reversed(model.sales.recent_months(policy.recent_months)))
    rows = [(m, i) for i, m in enumerate(months, start=1)]
    listed = spark.createDataFrame(rows, "month date, rank int")
    # Gate on the long table being non-empty: a one-row side, bounded.
    return listed.crossJoin(exists_flag(model.sales.wide)).select("month", "rank").orderBy("rank")


def _po_lines_by_sku(model: Model, month: dt.date | None) -> DataFrame:
    """Per in-scope SKU: all lines, and lines / non-null ordered units in ``month``."""
    in_month = (
        (month_start("order_date") == F.lit(month)) if month is not None else F.lit(False)
    )
    per_sku = model.po_lines.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(in_month).alias("month_lines"),
        F.sum(F.when(in_month, F.col("order_qty"))).alias("month_qty"),
    )
    return model.restrict(per_sku)


def sales_performance(model: Model) -> DataFrame:
    """Latest sales month: total sales, forecast and ordered units and their three ratios.

    No SKU matching between the three totals.  No row when the sales, forecast or
    purchase-order table is empty.
    """
    spark = model.product.sparkSession
    schema = (
        "month date, total_sales double, total_forecast double, total_po double, "
        "sales_vs_forecast double, sales_vs_po double, po_vs_forecast double"
    )
    latest = model.sales.latest_month()
    if latest is None or not model.forecast.columns:
        return _empty(spark, schema)
    s = model.sales.wide.agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum(model.sales.row_total([latest])).alias("total_sales")
    )
    f = model.forecast.wide.agg(
        F.count(F.lit(1)).alias("n_forecast"), F.sum(model.forecast.row_total([latest])).alias("total_forecast")
    )
    p = _po_lines_by_sku(model, latest).agg(
        F.sum("lines").alias("n_po"), F.sum("month_qty").alias("total_po")
    )
    # Three one-row aggregates side by side.
    joined = s.crossJoin(f).crossJoin(p).where(
        (F.col("n_sales") > 0) & (F.col("n_forecast") > 0) & (F.coalesce(F.col("n_po"), F.lit(0)) > 0)
    )
    ts = F.coalesce(F.col("total_sales"), F.lit(0.0))
    tf = F.coalesce(F.col("total_forecast"), F.lit(0.0))
    tp = F.coalesce(F.col("total_po"), F.lit(0.0))
    return joined.select(
        F.lit(latest).alias("month"),
        ts.alias("total_sales"),
        tf.alias("total_forecast"),
        tp.alias("total_po"),
        guarded_ratio(ts, tf, 100.0).alias("sales_vs_forecast"),
        guarded_ratio(ts, tp, 100.0).alias("sales_vs_po"),
        guarded_ratio(tp, tf, 100.0).alias("po_vs_forecast"),
    )


def latest_month_by_sku(model: Model) -> DataFrame:
    """Per SKU with activity in the latest sales month: sales, forecast and ordered units."""
    spark = model.product.sparkSession
    latest = model.sales.latest_month()
    if latest is None:
        return _empty(
            spark,
            "sku_id string, month date, sales_qty double, forecast_qty double, po_qty double, "
            "sales_vs_forecast double",
        )
    sales = model.sales.long([latest]).select(
        "sku_id", F.col("sales_qty").alias("s"), F.lit(0.0).alias("f"), F.lit(0.0).alias("p")
    )
    forecast = model.forecast.long([latest]).select(
        "sku_id", F.lit(0.0).alias("s"), F.col("forecast_qty").alias("f"), F.lit(0.0).alias("p")
    )
    po = (
        _po_lines_by_sku(model, latest)
        .where(F.col("month_lines") > 0)
        .select("sku_id", F.lit(0.0).alias("s"), F.lit(0.0).alias("f"),
                F.coalesce(F.col("month_qty"), F.lit(0.0)).alias("p"))
    )
    per_sku = sales.unionByName(forecast).unionByName(po).groupBy("sku_id").agg(
        F.sum("s").alias("sales_qty"), F.sum("f").alias("forecast_qty"), F.sum("p").alias("po_qty")
    )
    # Without any sales row there is no latest month.
    return per_sku.crossJoin(exists_flag(model.sales.wide)).select(
        "sku_id",
        F.lit(latest).alias("month"),
        "sales_qty",
        "forecast_qty",
        "po_qty",
        guarded_ratio(F.col("sales_qty"), F.col("forecast_qty"), 100.0).alias("sales_vs_forecast"),
    )


def sku_attribute(product: DataFrame, attribute: str) -> DataFrame:
    """Distinct (sku_id, attribute) pairs of the product rows."""
    return product.select("sku_id", attribute).distinct()


def sales_performance_by_brand(model: Model) -> DataFrame:
    """Latest-month units per brand (a SKU with two brands counts in both)."""
    per_sku = latest_month_by_sku(model)
    joined = per_sku.join(sku_attribute(model.product, "brand"), "sku_id", "inner")
    out = joined.groupBy("brand").agg(
        F.sum("sales_qty").alias("sales_qty"),
        F.sum("forecast_qty").alias("forecast_qty"),
        F.sum("po_qty").alias("po_qty"),
    )
    return out.withColumn(
        "sales_vs_forecast", guarded_ratio(F.col("sales_qty"), F.col("forecast_qty"), 100.0)
    )


def monthly_sales(model: Model) -> DataFrame:
    """Total units sold per month over the whole history."""
    return model.sales.monthly_totals().select("month", F.col("qty").alias("sales_qty")).orderBy("month")


def monthly_sales_trend(model: Model) -> DataFrame:
    return with_month_trend(monthly_sales(model), "sales_qty", "previous_qty")


def po_monthly_totals(model: Model) -> DataFrame:
    """``(month, qty, rows, dated)`` of in-scope PO lines by order month.

    Undated lines form the null-month row (``dated`` = 0); callers drop it with a
    test on ``dated``, which is not pushed below the aggregation.
    """
    per = model.po_lines.groupBy("sku_id", month_start("order_date").alias("month")).agg(
        F.coalesce(F.sum("order_qty"), F.lit(0.0)).alias("qty"),
        F.count(F.lit(1)).alias("rows"),
        F.count("order_date").alias("dated"),
    )
    return model.restrict(per).groupBy("month").agg(
        F.sum("qty").alias("qty"), F.sum("rows").alias("rows"), F.sum("dated").alias("dated")
    )


def monthly_plan_vs_actual(model: Model) -> DataFrame:
    """Per month: units sold, forecast and ordered side by side, without SKU matching."""

    def part(df: DataFrame, which: str) -> DataFrame:
        return df.select(
            "month",
            *[(F.col("qty") if which == k else F.lit(0.0)).alias(k) for k in ("s", "f", "p")],
        )

    po = po_monthly_totals(model).where(F.col("dated") > 0)
    combined = (
        part(model.sales.monthly_totals(), "s")
        .unionByName(part(model.forecast.monthly_totals(), "f"))
        .unionByName(part(po, "p"))
    )
    out = combined.groupBy("month").agg(
        F.sum("s").alias("sales_qty"), F.sum("f").alias("forecast_qty"), F.sum("p").alias("po_qty")
    )
    s, f, p = F.col("sales_qty"), F.col("forecast_qty"), F.col("po_qty")
    return out.select(
        "month", "sales_qty", "forecast_qty", "po_qty",
        guarded_ratio(s, f, 100.0).alias("sales_vs_forecast"),
        guarded_ratio(s, p, 100.0).alias("sales_vs_po"),
        guarded_ratio(p, f, 100.0).alias("po_vs_forecast"),
    ).orderBy("month")


PERIODS = ("last_3_months", "last_6_months", "last_12_months", "year_to_date", ALL_TIME)


def period_bounds(latest: dt.date | None) -> list[tuple[str, dt.date | None, dt.date | None]]:
    """(period, start_month, end_month) for the five reporting periods ending at ``latest``."""

    def back(months: int) -> dt.date:
        total = latest.year * 12 + (latest.month - 1) - months
        return dt.date(total // 12, total % 12 + 1, 1)

    if latest is None:
        return [(p, None, None) for p in PERIODS]
    return [
        ("last_3_months", back(2), latest),
        ("last_6_months", back(5), latest),
        ("last_12_months", back(11), latest),
        ("year_to_date", dt.date(latest.year, 1, 1), latest),
        (ALL_TIME, None, None),
    ]


def periods_frame(spark: SparkSession, latest: dt.date | None) -> DataFrame:
    return spark.createDataFrame(period_bounds(latest), "period string, start_month date, end_month date")


def model_periods(model: Model, as_of: dt.date | str | None = None) -> DataFrame:
    """The reporting periods ending at ``as_of``, by default at the latest sales month.

    Without any sales row there is no such month, and every period but ``all_time`` is empty.
    """
    periods = periods_frame(model.product.sparkSession, _as_of_month(model, as_of))
    if as_of is not None:
        return periods
    # One row, whether or not there are sales.
    sold = exists_flag(model.sales.wide).agg((F.count("one") > 0).alias("sold"))
    return periods.crossJoin(F.broadcast(sold)).select(
        "period", *[F.when(F.col("sold"), F.col(c)).alias(c) for c in ("start_month", "end_month")])


def _as_of_month(model: Model, as_of: dt.date | str | None) -> dt.date | None:
    if as_of is None:
        return model.sales.latest_month()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    return dt.date(as_of.year, as_of.month, 1)


def period_scope_totals(model: Model, as_of: dt.date | str | None = None) -> DataFrame:
    """Units sold, forecast and ordered (and row counts) in each reporting period."""
    periods = model_periods(model, as_of)

    def part(df: DataFrame, which: str) -> DataFrame:
        return df.select(
            "month",
            *[(F.col("qty") if which == k else F.lit(0.0)).alias(f"{k}_qty") for k in ("s", "f", "p")],
            *[(F.col("rows") if which == k else F.lit(0)).cast("bigint").alias(f"{k}_rows") for k in ("s", "f", "p")],
        )

    monthly = (
        part(model.sales.monthly_totals(), "s")
        .unionByName(part(model.forecast.monthly_totals(), "f"))
        .unionByName(part(po_monthly_totals(model), "p"))
    )
    # Both sides are small aggregates: five periods against one row per month.
    joined = periods.join(F.broadcast(monthly), in_period(F.col("month")), "left")
    out = joined.groupBy("period", "start_month", "end_month").agg(
        F.coalesce(F.sum("s_qty"), F.lit(0.0)).alias("sales_qty"),
        F.coalesce(F.sum("f_qty"), F.lit(0.0)).alias("forecast_qty"),
        F.coalesce(F.sum("p_qty"), F.lit(0.0)).alias("po_qty"),
        F.coalesce(F.sum("s_rows"), F.lit(0)).cast("bigint").alias("sales_rows"),
        F.coalesce(F.sum("f_rows"), F.lit(0)).cast("bigint").alias("forecast_rows"),
        F.coalesce(F.sum("p_rows"), F.lit(0)).cast("bigint").alias("po_lines"),
    )
    return out.orderBy("period")


def monthly_sales_by_category(model: Model) -> DataFrame:
    """Units sold per (category, month); a SKU with two categories counts in both."""
    per_sku_month = model.sales.long().groupBy("sku_id", "month").agg(F.sum("sales_qty").alias("qty"))
    joined = per_sku_month.join(sku_attribute(model.product, "category"), "sku_id", "inner")
    return joined.groupBy("category", "month").agg(
        F.sum("qty").alias("sales_qty"), F.count(F.lit(1)).alias("skus")
    )


def top_sellers(model: Model, k: int = 10, n: int = 3) -> DataFrame:
    """The k SKUs with the largest sales over the n recent months, with product name and brand.

    No rows when the history has fewer than n distinct months.  A SKU with two
    product rows appears twice with the same rank.
    """
    spark = model.product.sparkSession
    schema = "rank int, sku_id string, sales_qty double, product_name string, brand string"
    if len(model.sales.months()) < n:
        return _empty(spark, schema)
    recent = model.sales.recent_months(n)
    per_sku = model.sales.long(recent).groupBy("sku_id").agg(F.sum("sales_qty").alias("sales_qty"))
    top = per_sku.orderBy(F.desc("sales_qty"), F.asc("sku_id")).limit(k)
    # Ranking runs over the k rows left after the top-k.
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc("sales_qty"), F.asc("sku_id")))
    ranked = top.select(rank.cast("int").alias("rank"), "sku_id", "sales_qty")
    names = model.product.select("sku_id", "product_name", "brand")
    return ranked.join(names, "sku_id", "inner").select(
        "rank", "sku_id", "sales_qty", "product_name", "brand"
    ).orderBy("rank", "product_name")


def sales_revisions(old: MonthlyTab, new: MonthlyTab) -> DataFrame:
    """Sales figures that edition ``new`` adds to, drops from or restates in edition ``old``.

    A figure is a SKU's sum over its rows for one month.  Both editions are given
    unrestricted, so inactive SKUs count as well.
    """
    absent = F.lit(None).cast("double")
    sides = old.long().select("sku_id", "month", F.col("sales_qty").alias("old_qty"), absent.alias("new_qty")).unionByName(
        new.long().select("sku_id", "month", absent.alias("old_qty"), F.col("sales_qty").alias("new_qty")))
    figures = sides.groupBy("sku_id", "month").agg(F.sum("old_qty").alias("old_qty"), F.sum("new_qty").alias("new_qty"))
    change = F.when(F.col("old_qty").isNull(), "added").when(F.col("new_qty").isNull(), "removed").otherwise("changed")
    return figures.where(~F.col("old_qty").eqNullSafe(F.col("new_qty"))).withColumn("change", change)
