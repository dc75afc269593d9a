"""Inventory health: recent demand, days and months of cover, status and actions.

Plan shape of :func:`inventory_metrics`: stock rows join their product rows on
``sku_id`` (inner; product repeats multiply rows, as the product master is not
deduplicated), then left join the per-SKU demand aggregate.  Demand is computed
from only the recent month columns of the wide sales tab, aggregated partially
before the shuffle, so the join sees one row per SKU.  All three inputs are
SKU-grain and the two joins share the ``sku_id`` partitioning; adaptive execution
turns a join into a broadcast only when the measured side is small, and splits
skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.rounding import positive_or_zero, round_half_even
from stockroom.model import POLICY, Model, Policy
from stockroom.operators.monthly import MonthlyTab

NEED = "Need Replenishment"
IDEAL = "Ideal"
HIGH = "High Stock"
UNKNOWN = "Unknown"

INVENTORY_PRODUCT_COLUMNS = (
    "product_name",
    "brand",
    "sku_tier",
    "category",
    "unit_price",
    "sales_price_het",
    "min_stock_level_month",
    "max_stock_level_month",
    "lead_time_days",
    "abc_classification",
)


def demand_stats(sales: MonthlyTab, policy: Policy = POLICY) -> DataFrame:
    """Per SKU mean and sample deviation of sales over the recent months.

    Repeated sales rows are averaged, not added.  Only the recent months'
    columns are melted and read.
    """
    recent = sales.recent_months(policy.recent_months)
    long = sales.long(recent)
    return long.groupBy("sku_id").agg(
        F.avg("sales_qty").alias("avg_sales_3m"),
        F.stddev_samp("sales_qty").alias("sales_std"),
    )


def _status(cover: Column, lo: Column, hi: Column) -> Column:
    # First match wins; a null bound fails its comparison and falls through.
    return (
        F.when(cover < lo, F.lit(NEED))
        .when((cover >= lo) & (cover <= hi), F.lit(IDEAL))
        .when(cover > hi, F.lit(HIGH))
        .otherwise(F.lit(UNKNOWN))
    )


def with_inventory_measures(inv: DataFrame, policy: Policy = POLICY) -> DataFrame:
    """Add doi, cover_months, inventory_status, stock_value and, with bands, order/reduce quantities.

    Needs ``stock_qty`` and ``avg_sales_3m``.  If either band column is absent the
    default band is used and no quantity columns are produced.
    """
    a = F.col("avg_sales_3m")
    s = F.col("stock_qty")
    sentinel = F.lit(policy.no_demand_sentinel)
    has_band = "min_stock_level_month" in inv.columns and "max_stock_level_month" in inv.columns
    if has_band:
        lo, hi = F.col("min_stock_level_month"), F.col("max_stock_level_month")
    else:
        lo, hi = F.lit(policy.default_band[0]), F.lit(policy.default_band[1])
    price = F.coalesce(F.col("unit_price"), F.lit(0.0)) if "unit_price" in inv.columns else F.lit(0.0)
    out = inv.withColumns(
        {
            "doi": F.when(a > 0, round_half_even(s / (a / F.lit(policy.days_per_month)), 1)).otherwise(sentinel),
            "cover_months": F.when(a > 0, round_half_even(s / a, 2)).otherwise(sentinel),
        }
    )
    out = out.withColumns(
        {"inventory_status": _status(F.col("cover_months"), lo, hi), "stock_value": s * price}
    )
    if has_band:
        status = F.col("inventory_status")
        out = out.withColumns(
            {
                "qty_to_order": F.when(
                    status == NEED, positive_or_zero(round_half_even(lo * a - s, 0))
                ).otherwise(F.lit(0.0)),
                "qty_to_reduce": F.when(
                    status == HIGH, positive_or_zero(round_half_even(s - hi * a, 0))
                ).otherwise(F.lit(0.0)),
            }
        )
    return out


def inventory_metrics(model: Model, policy: Policy = POLICY) -> DataFrame:
    """Each active stock row with product attributes, demand, cover, status, value and actions."""
    product_cols = [c for c in INVENTORY_PRODUCT_COLUMNS if c in model.product.columns]
    # model.product holds only in-scope product rows, so the inner join already
    # restricts stock to in-scope SKUs; no separate semi join is needed.
    inv = model.stock_rows.select("sku_id", "warehouse", "stock_qty").join(
        model.product.select("sku_id", *product_cols), "sku_id", "inner"
    )
    demand = demand_stats(model.sales, policy)
    inv = inv.join(demand, "sku_id", "left").withColumns(
        {
            "avg_sales_3m": F.coalesce(F.col("avg_sales_3m"), F.lit(0.0)),
            "sales_std": F.coalesce(F.col("sales_std"), F.lit(0.0)),
        }
    )
    out = with_inventory_measures(inv, policy)
    order = ["sku_id", "warehouse", "stock_qty", *product_cols, "avg_sales_3m", "sales_std", "doi",
             "cover_months", "inventory_status", "stock_value"]
    order += [c for c in ("qty_to_order", "qty_to_reduce") if c in out.columns]
    return out.select(*order)


def inventory_metrics_default_band(model: Model, policy: Policy = POLICY) -> DataFrame:
    """Inventory metrics for a product tab without band columns: fixed band, no action quantities."""
    product = model.product.drop("min_stock_level_month", "max_stock_level_month")
    inv = inventory_metrics(model.replace(product=product), policy)
    return inv.select(
        "sku_id", "warehouse", "stock_qty", "avg_sales_3m", "doi", "cover_months", "inventory_status",
        "stock_value",
    )


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _status_rows_units(status: str) -> tuple[Column, Column]:
    hit = F.col("inventory_status") == F.lit(status)
    return F.count_if(hit), _sum0(F.when(hit, F.col("stock_qty")).otherwise(F.lit(0.0)))


def inventory_overview_columns() -> list[Column]:
    cols = [F.count(F.lit(1)).alias("inventory_rows"), _sum0(F.col("stock_qty")).alias("inventory_units")]
    for prefix, status in (("replenish", NEED), ("ideal", IDEAL), ("high_stock", HIGH)):
        rows, units = _status_rows_units(status)
        cols += [rows.alias(f"{prefix}_rows"), units.alias(f"{prefix}_units")]
    return cols


def inventory_overview(inv: DataFrame) -> DataFrame:
    """Row count and units on hand, overall and for each named status (one row)."""
    return inv.agg(*inventory_overview_columns())


def status_distribution(inv: DataFrame) -> DataFrame:
    """Rows and share of rows per status, largest first."""
    counts = inv.groupBy("inventory_status").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the handful of aggregated status rows, not over inventory.
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        "inventory_status", "rows", (F.col("rows") * F.lit(100.0) / total).alias("share_pct")
    ).orderBy(F.desc("rows"), F.asc("inventory_status"))


def coverage_averages(inv: DataFrame) -> DataFrame:
    """Means of doi and cover (999 sentinels included) and of the non-null band bounds."""
    return inv.agg(
        F.avg("doi").alias("avg_doi"),
        F.avg("cover_months").alias("avg_cover"),
        F.avg("min_stock_level_month").alias("avg_min_level"),
        F.avg("max_stock_level_month").alias("avg_max_level"),
    )


def action_totals(inv: DataFrame) -> DataFrame:
    """Total units to order, to reduce, and their sum (0 for an empty inventory)."""
    return inv.agg(
        _sum0(F.col("qty_to_order")).alias("units_to_order"),
        _sum0(F.col("qty_to_reduce")).alias("units_to_reduce"),
    ).withColumn("units_to_adjust", F.col("units_to_order") + F.col("units_to_reduce"))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of ``column`` over [min, max]; the max falls in the last bin.

    Empty bins are omitted; nulls are ignored; a constant column puts every row in
    bin 0 with width 0.  Two passes: a one-row min/max aggregate (joined back as a
    single broadcast row) and a grouped count.
    """
    values = df.select(F.col(column).alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).where(F.col("lo").isNotNull())
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = values.crossJoin(F.broadcast(bounds)).select(
        F.when(
            F.col("hi") > F.col("lo"),
            F.least(F.floor((F.col("x") - F.col("lo")) / width), F.lit(bins - 1)),
        )
        .otherwise(F.lit(0))
        .cast("int")
        .alias("bin"),
        F.col("lo"),
        width.alias("w"),
    )
    counted = binned.groupBy("bin", "lo", "w").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
        "rows",
    ).orderBy("bin")


def top_doi(inv: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the highest doi; ties by sku_id ascending, then stock descending."""
    top = inv.orderBy(F.desc("doi"), F.asc("sku_id"), F.desc("stock_qty")).limit(k)
    # Ranking runs over the k rows left after the top-k, in a single small partition.
    rank = F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.desc("doi"), F.asc("sku_id"), F.desc("stock_qty"))
    )
    return top.select(
        rank.cast("int").alias("rank"), "sku_id", "product_name", "doi", "cover_months", "stock_qty"
    ).orderBy("rank")


DETAIL_COLUMNS = (
    "sku_id",
    "product_name",
    "brand",
    "abc_classification",
    "stock_qty",
    "avg_sales_3m",
    "doi",
    "cover_months",
    "inventory_status",
    "stock_value",
    "qty_to_order",
    "qty_to_reduce",
)


def filter_inventory(
    inv: DataFrame,
    statuses: Sequence[str] = (NEED, HIGH),
    abc_classes: Sequence[str] = ("A", "B"),
    brands: Sequence[str] = (),
) -> DataFrame:
    """AND of three IN lists; an empty list (or an absent column) applies no filter."""
    out = inv
    for column, values in (("inventory_status", statuses), ("abc_classification", abc_classes), ("brand", brands)):
        if values and column in inv.columns:
            out = out.where(F.col(column).isin(list(values)))
    return out


def inventory_detail(
    inv: DataFrame,
    statuses: Sequence[str] = (NEED, HIGH),
    abc_classes: Sequence[str] = ("A", "B"),
    brands: Sequence[str] = (),
) -> DataFrame:
    """Filtered action list, largest stock value first (ties: sku_id, then stock descending)."""
    cols = [c for c in DETAIL_COLUMNS if c in inv.columns]
    return (
        filter_inventory(inv, statuses, abc_classes, brands)
        .select(*cols)
        .orderBy(F.desc("stock_value"), F.asc("sku_id"), F.desc("stock_qty"))
    )


def filter_options(model: Model, inv: DataFrame) -> DataFrame:
    """Distinct filter values: product categories, and inventory statuses, ABC classes and brands."""
    parts = [model.product.select(F.lit("category").alias("dimension"), F.col("category").alias("value"))]
    for dim in ("inventory_status", "abc_classification", "brand"):
        if dim in inv.columns:
            parts.append(inv.select(F.lit(dim).alias("dimension"), F.col(dim).cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().orderBy("dimension", "value")


def zero_demand_stock(inv: DataFrame) -> DataFrame:
    """Rows holding stock with no recent demand (they carry the 999 sentinel)."""
    return (
        inv.where((F.col("avg_sales_3m") <= 0) & (F.col("stock_qty") > 0))
        .select("sku_id", "warehouse", "product_name", "brand", "stock_qty", "stock_value", "inventory_status")
        .orderBy(F.desc("stock_value"), F.asc("sku_id"), F.asc("warehouse"))
    )


def replenishment_list(inv: DataFrame) -> DataFrame:
    """Rows that need ordering, with the quantity to order and the lead time."""
    return (
        inv.where(F.col("qty_to_order") > 0)
        .select(
            "sku_id", "warehouse", "product_name", "brand", "stock_qty", "avg_sales_3m", "cover_months",
            "min_stock_level_month", "lead_time_days", "qty_to_order",
        )
        .orderBy(F.desc("qty_to_order"), F.asc("sku_id"), F.asc("warehouse"))
    )


def excess_stock_list(inv: DataFrame) -> DataFrame:
    """Rows above their maximum band, with the quantity to reduce and stock value."""
    return (
        inv.where(F.col("qty_to_reduce") > 0)
        .select(
            "sku_id", "warehouse", "product_name", "brand", "stock_qty", "avg_sales_3m", "cover_months",
            "max_stock_level_month", "qty_to_reduce", "stock_value",
        )
        .orderBy(F.desc("qty_to_reduce"), F.asc("sku_id"), F.asc("warehouse"))
    )


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def coverage_quantiles(inv: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of doi and cover_months (relative rank error about 1/accuracy)."""
    long = inv.select(
        F.explode(
            F.array(
                F.struct(F.lit("doi").alias("measure"), F.col("doi").alias("value")),
                F.struct(F.lit("cover_months").alias("measure"), F.col("cover_months").alias("value")),
            )
        ).alias("m")
    ).select("m.measure", "m.value")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_measure = long.groupBy("measure").agg(
        F.percentile_approx("value", qs, accuracy).alias("values")
    )
    return per_measure.select(
        "measure",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("values").alias("v"))).alias("pos", "pair"),
    ).select("measure", F.col("pair.q").alias("quantile"), F.col("pair.v").alias("value")).orderBy(
        "measure", "quantile"
    )


def inventory_value_by_brand(inv: DataFrame) -> DataFrame:
    """Rows, units and value per brand, with each brand's share of total value."""
    per = inv.groupBy("brand").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("stock_qty").alias("stock_qty"),
        F.sum("stock_value").alias("stock_value"),
    )
    # Share over the aggregated brand rows (one per brand), not over inventory rows.
    total = F.sum("stock_value").over(Window.partitionBy(F.lit(1)))
    return per.select(
        "brand", "rows", "stock_qty", "stock_value",
        F.when(total != 0, F.col("stock_value") * F.lit(100.0) / total).alias("value_share_pct"),
    )


def status_by_abc_class(inv: DataFrame) -> DataFrame:
    """Rows, units, value and action quantities per (ABC class, status)."""
    return inv.groupBy("abc_classification", "inventory_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("stock_qty").alias("stock_qty"),
        F.sum("stock_value").alias("stock_value"),
        F.sum("qty_to_order").alias("qty_to_order"),
        F.sum("qty_to_reduce").alias("qty_to_reduce"),
    )


def inventory_by_warehouse(inv: DataFrame) -> DataFrame:
    """Per site: rows, units and value on hand, rows per status, and units to order or reduce."""
    status = F.col("inventory_status")
    return inv.groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("stock_qty").alias("stock_qty"),
        F.sum("stock_value").alias("stock_value"),
        F.count_if(status == F.lit(NEED)).alias("replenish_rows"),
        F.count_if(status == F.lit(IDEAL)).alias("ideal_rows"),
        F.count_if(status == F.lit(HIGH)).alias("high_stock_rows"),
        F.count_if(status == F.lit(UNKNOWN)).alias("unknown_rows"),
        F.sum("qty_to_order").alias("units_to_order"),
        F.sum("qty_to_reduce").alias("units_to_reduce"),
    )
