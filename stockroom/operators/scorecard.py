"""Scorecard, executive summary, model row counts and purchase-order status reports.

Each headline is a one-row global aggregate; several of them are placed side by
side with cross joins whose sides are all single rows.  Purchase-order figures are
pre-aggregated per SKU (or per SKU and month / status) before the restriction to
in-scope SKUs, so the raw lines are scanned once and never shuffled whole.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.rounding import guarded_ratio
from stockroom.functions.text import month_start
from stockroom.model import POLICY, Model, Policy
from stockroom.operators import forecast as fc
from stockroom.operators import inventory as invops
from stockroom.operators import sales as salesops

CLOSED = "Closed"  # the one status that counts as a perfect order (case and spaces significant)


def _closed(status: str = "po_status") -> F.Column:
    return F.col(status) == F.lit(CLOSED)


def po_line_counts_by_sku(model: Model) -> DataFrame:
    """Per in-scope SKU: PO lines and lines whose status is exactly ``Closed``."""
    per = model.po_lines.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(_closed()).alias("closed_lines")
    )
    return model.restrict(per)


def perfect_order_rate(model: Model) -> DataFrame:
    """One row: percentage of PO lines with status exactly ``Closed``; null without lines."""
    agg = po_line_counts_by_sku(model).agg(
        F.sum("lines").alias("lines"), F.sum("closed_lines").alias("closed")
    )
    return agg.select(
        F.when(F.col("lines") > 0, F.col("closed") * F.lit(100.0) / F.col("lines")).alias(
            "perfect_order_fulfillment"
        )
    )


def _turnover(sales_qty: F.Column, unit_price: F.Column, value: F.Column, policy: Policy) -> F.Column:
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        value > 0, sales_qty * unit_price * F.lit(policy.cogs_ratio) / value
    ).otherwise(F.lit(0.0))


def scor_metrics(model: Model, inv: DataFrame | None = None, policy: Policy = POLICY) -> DataFrame:
    """One row: perfect-order rate, total inventory value and estimated inventory turnover.

    Turnover is total units sold (all months) times the mean unit price of the
    product rows times the cost ratio, over total inventory value.
    """
    inv = inv if inv is not None else invops.inventory_metrics(model, policy)
    value = inv.agg(
        F.when(F.count(F.lit(1)) > 0, F.sum("stock_value")).alias("total_inventory_value")
    )
    sold = model.sales.long().agg(F.sum("sales_qty").alias("sales_qty"))
    price = model.product.agg(
        (F.avg("unit_price") if "unit_price" in model.product.columns else F.lit(None).cast("double")).alias(
            "unit_price"
        )
    )
    one = perfect_order_rate(model).crossJoin(value).crossJoin(sold).crossJoin(price)
    return one.select(
        "perfect_order_fulfillment",
        "total_inventory_value",
        _turnover(F.col("sales_qty"), F.col("unit_price"), F.col("total_inventory_value"), policy).alias(
            "inventory_turnover"
        ),
    )


def product_categories(model: Model) -> DataFrame:
    """Distinct categories of the product rows; null and the empty string are categories too."""
    return model.product.select("category").distinct()


def _beside(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on ``keys``, where null equals null."""
    named = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return left.join(named, same, "left").drop(*[f"_{k}" for k in keys])


def scor_by_category(model: Model, inv: DataFrame | None = None, policy: Policy = POLICY) -> DataFrame:
    """Scorecard per product category, each on the category's own model, in one job.

    A category's model holds its product rows and the facts of their SKUs; a SKU
    under two categories is in both.  Inventory rows belong to the category of
    their product row; facts are joined to the distinct (SKU, category) pairs after
    being aggregated per SKU.
    """
    inv = inv if inv is not None else invops.inventory_metrics(model, policy)
    pairs = fc.sku_categories(model.product)
    orders = (
        po_line_counts_by_sku(model)
        .join(pairs, "sku_id", "inner")
        .groupBy("category")
        .agg(F.sum("lines").alias("lines"), F.sum("closed_lines").alias("closed"))
    )
    value = inv.groupBy("category").agg(F.sum("stock_value").alias("total_inventory_value"))
    sold = (
        model.sales.long()
        .groupBy("sku_id")
        .agg(F.sum("sales_qty").alias("sales_qty"))
        .join(pairs, "sku_id", "inner")
        .groupBy("category")
        .agg(F.sum("sales_qty").alias("sales_qty"))
    )
    price = model.product.groupBy("category").agg(F.avg("unit_price").alias("unit_price"))
    out = reduce(lambda a, b: _beside(a, b, "category"), [orders, value, sold, price], product_categories(model))
    return out.select(
        "category",
        F.when(F.col("lines") > 0, F.col("closed") * F.lit(100.0) / F.col("lines")).alias(
            "perfect_order_fulfillment"
        ),
        "total_inventory_value",
        _turnover(F.col("sales_qty"), F.col("unit_price"), F.col("total_inventory_value"), policy).alias(
            "inventory_turnover"
        ),
    )


INVENTORY_FIGURES = (
    "inventory_rows", "inventory_units", "replenish_rows", "replenish_units", "ideal_rows", "ideal_units",
    "high_stock_rows", "high_stock_units", "total_inventory_value", "avg_doi", "avg_cover", "units_to_adjust",
)


def _inventory_figures() -> list[F.Column]:
    """Aggregates of inventory rows, named as in ``INVENTORY_FIGURES``."""
    zero = F.lit(0.0)
    return [
        *invops.inventory_overview_columns(),
        F.sum("stock_value").alias("total_inventory_value"),
        F.avg("doi").alias("avg_doi"),
        F.avg("cover_months").alias("avg_cover"),
        (F.coalesce(F.sum("qty_to_order"), zero) + F.coalesce(F.sum("qty_to_reduce"), zero)).alias("units_to_adjust"),
    ]


def _mean_price(product: DataFrame) -> F.Column:
    return (F.avg("unit_price") if "unit_price" in product.columns else F.lit(None).cast("double")).alias("mean_price")


def _activity(model: Model) -> DataFrame:
    """Sales rows, forecast rows and SKUs' order months in one table; each tab is read once."""
    orders = model.restrict(model.po_lines.groupBy("sku_id", month_start("order_date").alias("month")).agg(
        F.coalesce(F.sum("order_qty"), F.lit(0.0)).alias("order_qty"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_closed()).alias("closed_lines"),
    ))
    planned = fc.orders_beside_forecast(model.forecast.long(), orders).withColumn(
        "ape", fc.percentage_error(F.col("month_orders"), F.col("forecast_qty")))
    return planned.unionByName(model.sales.long().select("sku_id", "month", "sales_qty"), allowMissingColumns=True)


def _activity_sums(latest: dt.date | None) -> dict[str, F.Column]:
    """Sums over ``_activity`` rows; parts of them can be added up."""
    in_latest = F.col("month") == F.lit(latest).cast("date")
    return {
        "sold": F.sum("sales_qty"),
        "sales_rows": F.count("sales_qty"),
        "forecast_rows": F.count("forecast_qty"),
        "latest_sold": F.sum(F.when(in_latest, F.col("sales_qty"))),
        "latest_planned": F.sum(F.when(in_latest, F.col("forecast_qty"))),
        "lines": F.sum("lines"),
        "closed_lines": F.sum("closed_lines"),
        "scored": F.count("ape"),
        "ape": F.sum("ape"),
    }


def _summary_columns(policy: Policy) -> list[F.Column]:
    """The executive summary from inventory figures, activity sums and the mean price; absent parts are null."""
    zero = F.lit(0.0)
    stocked = F.coalesce(F.col("inventory_rows"), F.lit(0)) > 0
    value = F.when(stocked, F.col("total_inventory_value"))
    mape = F.when(F.col("scored") > 0, F.col("ape") / F.col("scored"))
    complete = (F.col("sales_rows") > 0) & (F.col("forecast_rows") > 0) & (F.col("lines") > 0)
    return [
        F.coalesce(_turnover(F.col("sold"), F.col("mean_price"), value, policy), zero).alias("inventory_turnover"),
        F.when(F.col("lines") > 0, F.col("closed_lines") * F.lit(100.0) / F.col("lines")).otherwise(zero).alias("perfect_order_rate"),
        F.when(mape > 0, F.lit(100.0) - mape).otherwise(zero).alias("forecast_accuracy"),
        F.coalesce(mape, zero).alias("overall_mape"),
        F.when(complete, guarded_ratio(F.coalesce("latest_sold", zero), F.col("latest_planned"), 100.0)).otherwise(zero).alias(
            "sales_vs_forecast"),
        *[F.when(stocked, F.col(c)).alias(c) for c in INVENTORY_FIGURES],
    ]


def executive_summary(model: Model, inv: DataFrame | None = None, policy: Policy = POLICY) -> DataFrame:
    """One-row headline: scorecard, forecast accuracy, sales against forecast, inventory KPIs."""
    inv = inv if inv is not None else invops.inventory_metrics(model, policy)
    sums = [c.alias(name) for name, c in _activity_sums(model.sales.latest_month()).items()]
    # Three one-row aggregates side by side.
    one = inv.agg(*_inventory_figures()).crossJoin(_activity(model).agg(*sums)).crossJoin(model.product.agg(_mean_price(model.product)))
    return one.select(*_summary_columns(policy))


def dashboard_by_selection(model: Model, policy: Policy = POLICY) -> DataFrame:
    """The executive summary for every reporting period, over all products and per category.

    ``all_categories`` marks the rows over all products; their category is null, which is also
    the category of products that have none.  A SKU under two categories counts in both.
    Stock is not cut by period, but demand is: it comes from the latest sales months within
    the period.  Each part is brought down to one row per selection and the parts are then
    grouped, so no selection is computed on its own.
    """
    spark = model.product.sparkSession
    latest = model.sales.latest_month()
    periods = salesops.model_periods(model)
    selection = ["all_categories", "category"]
    everything = F.struct(F.lit(True).alias("all_categories"), F.lit(None).cast("string").alias("category"))
    own = F.struct(F.lit(False).alias("all_categories"), F.col("category"))

    def selected(df: DataFrame) -> DataFrame:
        """Each product or inventory row once for all products and once for its category."""
        return df.withColumn("selection", F.explode(F.array(everything, own))).withColumns(
            {c: F.col(f"selection.{c}") for c in selection})

    sums = _activity_sums(latest)
    members = selected(fc.sku_categories(model.product)).select("sku_id", *selection).distinct()
    monthly = _activity(model).join(members, "sku_id").groupBy(*selection, "month").agg(*[c.alias(n) for n, c in sums.items()])
    # Five periods against one row per selection and month.
    activity = monthly.join(F.broadcast(periods), fc.in_period(F.col("month"))).groupBy("period", *selection).agg(
        *[F.sum(n).alias(n) for n in sums])

    demand_months: dict[tuple, list[str]] = {}
    for period, start, end in salesops.period_bounds(latest):
        months = [m for m in model.sales.months() if start is None or start <= m <= end]
        demand_months.setdefault(tuple(months[-policy.recent_months:]), []).append(period)
    parts = [activity]
    for months, names in demand_months.items():
        inv = invops.inventory_metrics(model.replace(sales=model.sales.only(months)), policy)
        figures = selected(inv).groupBy(*selection).agg(*_inventory_figures())
        parts.append(figures.withColumn("period", F.explode(F.array(*map(F.lit, names)))))
    prices = selected(model.product).groupBy(*selection).agg(_mean_price(model.product))
    # All products are a selection even where there are none.
    whole = spark.range(1).select(everything.alias("s")).select("s.*")
    parts.append(prices.unionByName(whole, allowMissingColumns=True).crossJoin(F.broadcast(periods.select("period"))))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    figures = [*sums, *INVENTORY_FIGURES, "mean_price"]
    one = merged.groupBy("period", *selection).agg(*[F.max(c).alias(c) for c in figures])
    return one.select("period", *selection, *_summary_columns(policy))


def data_status(model: Model) -> DataFrame:
    """Row counts of the loaded model (repeated rows count each time)."""
    products = model.product.agg(F.count(F.lit(1)).alias("active_products"))
    sales = model.sales.wide.agg(model.sales.row_count_expr().cast("bigint").alias("sales_records"))
    po = po_line_counts_by_sku(model).agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("po_records"))
    suppliers = model.suppliers.agg(F.count(F.lit(1)).alias("suppliers"))
    stock = model.stock.agg(F.count(F.lit(1)).alias("stock_items"))
    return (
        products.crossJoin(sales)
        .crossJoin(po)
        .crossJoin(suppliers)
        .crossJoin(stock)
        .select(
            "active_products",
            F.col("active_products").alias("active_skus"),
            "sales_records",
            "po_records",
            "suppliers",
            "stock_items",
        )
    )


def po_status_summary(model: Model) -> DataFrame:
    """Lines, ordered and received units per status as typed, with each status's share of lines."""
    per = model.po_lines.groupBy("sku_id", "po_status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").alias("order_qty"),
        F.sum("received_qty").alias("received_qty"),
    )
    by_status = model.restrict(per).groupBy("po_status").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("order_qty"), F.lit(0.0)).alias("order_qty"),
        F.coalesce(F.sum("received_qty"), F.lit(0.0)).alias("received_qty"),
    )
    # Share over the per-status rows (a handful), not over lines.
    total = F.sum("lines").over(Window.partitionBy(F.lit(1)))
    return by_status.select(
        "po_status", "lines", "order_qty", "received_qty",
        (F.col("lines") * F.lit(100.0) / total).alias("share_pct"),
    )


def perfect_order_rate_by_month(model: Model) -> DataFrame:
    """Per order month: lines, lines exactly ``Closed``, and their percentage."""
    # Undated lines are dropped by an aggregate test (see forecast.po_monthly).
    per = (
        model.po_lines.groupBy("sku_id", month_start("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(_closed()).alias("closed_lines"),
            F.count("order_date").alias("dated_lines"),
        )
        .where(F.col("dated_lines") > 0)
    )
    by_month = model.restrict(per).groupBy("order_month").agg(
        F.sum("lines").alias("lines"), F.sum("closed_lines").alias("closed_lines")
    )
    return by_month.select(
        "order_month", "lines", "closed_lines",
        (F.col("closed_lines") * F.lit(100.0) / F.col("lines")).alias("perfect_order_rate"),
    ).orderBy("order_month")


TABLE_NAMES = ("product", "sales", "forecast", "po", "stock")


def category_scope_counts(model: Model) -> DataFrame:
    """Rows and quantity totals of each clean table within each category's model, in one job."""
    spark = model.product.sparkSession
    pairs = fc.sku_categories(model.product)
    product = model.product.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.lit(None).cast("double").alias("qty_total")
    ).withColumn("table_name", F.lit("product"))

    def by_category(per_sku: DataFrame, name: str) -> DataFrame:
        return (
            per_sku.join(pairs, "sku_id", "inner")
            .groupBy("category")
            .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("qty").alias("qty_total"))
            .withColumn("table_name", F.lit(name))
        )

    sales = model.sales.long().groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales_qty").alias("qty")
    )
    forecast = model.forecast.long().groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("forecast_qty").alias("qty")
    )
    po = model.restrict(
        model.po_lines.groupBy("sku_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("order_qty").alias("qty"))
    )
    stock = model.restrict(
        model.stock_rows.groupBy("sku_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("stock_qty").alias("qty"))
    )
    counted = (
        product.unionByName(by_category(sales, "sales"))
        .unionByName(by_category(forecast, "forecast"))
        .unionByName(by_category(po, "po"))
        .unionByName(by_category(stock, "stock"))
    )
    tables = spark.createDataFrame([(t,) for t in TABLE_NAMES], "table_name string")
    # Every category against the five table names: categories x 5 rows, both small.
    grid = product_categories(model).crossJoin(F.broadcast(tables))
    out = _beside(grid, counted, "category", "table_name")
    return out.select(
        "category",
        "table_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.coalesce(F.col("rows"), F.lit(0)) > 0, F.col("qty_total")).alias("qty_total"),
    ).orderBy("category", "table_name")


def supplier_summary(model: Model) -> DataFrame:
    """Suppliers per (country, payment terms), with each pair's share of all suppliers."""
    suppliers = model.suppliers
    cols = [F.col(c).cast("string").alias(c) if c in suppliers.columns else F.lit(None).cast("string").alias(c)
            for c in ("country", "payment_terms")]
    per = suppliers.select(*cols).groupBy("country", "payment_terms").agg(F.count(F.lit(1)).alias("suppliers"))
    # Share over the aggregated pairs (a handful of rows), not over suppliers.
    total = F.sum("suppliers").over(Window.partitionBy(F.lit(1)))
    return per.select(
        "country", "payment_terms", "suppliers", (F.col("suppliers") * F.lit(100.0) / total).alias("share_pct")
    )


def on_time_complete_orders(model: Model) -> DataFrame:
    """Per order month, how many whole orders were closed, on time and complete, and the share that were all three.

    An order passes a test if all its lines do; a missing date or quantity fails it.
    Its month is that of its earliest order date.
    """
    tests = {
        "closed": _closed(),
        "on_time": F.to_date("actual_delivery_date") <= F.to_date("expected_delivery_date"),
        "complete": F.col("received_qty") >= F.col("order_qty"),
    }
    orders = model.po.groupBy("po_number").agg(
        F.min(month_start("order_date")).alias("order_month"),
        *[F.bool_and(F.coalesce(test, F.lit(False))).alias(name) for name, test in tests.items()],
    )
    perfect = F.count_if(F.col("closed") & F.col("on_time") & F.col("complete"))
    return orders.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(F.col(name)).alias(f"{name}_orders") for name in tests],
        perfect.alias("perfect_orders"),
        (F.lit(100.0) * perfect / F.count(F.lit(1))).alias("perfect_pct"),
    )
