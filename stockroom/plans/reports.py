"""One job per report: each takes ``(spark, source_dir)`` and returns a lazy DataFrame.

``source_dir`` is the folder (or catalog database, with ``fmt="table"``) holding
the six tabs.  Nothing is collected; the caller decides where the result goes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.headers import is_month_header
from stockroom.functions.text import clean_key, parse_number
from stockroom.model import POLICY, Model, load_model
from stockroom.operators import (
    baskets, classification, cleaning, corrections, costing, forecast, inventory, levels, planning, prediction, quality,
    reconciliation, replenishment, sales, scorecard,
)
from stockroom.operators.inventory import HIGH, NEED
from stockroom.operators.monthly import MonthlyTab, sales_tab
from stockroom.sources.tabs import TAB_NAMES, read_tab, read_tabs


def model_of(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Model:
    return load_model(spark, source_dir, fmt)


# -- scope and cleaning -------------------------------------------------------------


def active_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active SKU codes."""
    return cleaning.active_products(read_tab(spark, source_dir, "product_master"))


def clean_product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_of(spark, source_dir).product


def clean_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_of(spark, source_dir).po


def clean_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_of(spark, source_dir).stock


def sales_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_of(spark, source_dir).sales.long()


def forecast_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_of(spark, source_dir).forecast.long()


def _raw_headers(spark: SparkSession, source_dir: str, tabs: Sequence[str]) -> dict[str, list[str]]:
    # Reads only file metadata (the schema), not rows.
    return {tab: read_tab(spark, source_dir, tab, clean_headers=False).columns for tab in tabs}


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.normalize_headers(spark, _raw_headers(spark, source_dir, list(TAB_NAMES.values())))


def month_columns(spark: SparkSession, source_dir: str, default_year: int | None = None) -> DataFrame:
    return quality.month_columns(spark, _raw_headers(spark, source_dir, ("sales_wide", "rofo_wide")), default_year)


def raw_cell_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_cell_validation(read_tabs(spark, source_dir))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_key_report(read_tabs(spark, source_dir))


def unknown_sku_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unknown_sku_rows(read_tabs(spark, source_dir))


def sku_code_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that unknown SKU codes were probably meant to be."""
    return corrections.sku_code_corrections(read_tabs(spark, source_dir))


# -- inventory -----------------------------------------------------------------------


def recent_sales_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.recent_sales_months(model_of(spark, source_dir))


def sku_demand_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.demand_stats(model_of(spark, source_dir).sales)


def inventory_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: each active stock row with demand, cover, status, value and actions."""
    return inventory.inventory_metrics(model_of(spark, source_dir))


def _inv(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.inventory_metrics(model_of(spark, source_dir))


def inventory_metrics_default_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.inventory_metrics_default_band(model_of(spark, source_dir))


def category_inventory_metrics(spark: SparkSession, source_dir: str, category: str | None = None) -> DataFrame:
    """Inventory metrics of one category's model (default: the first category in sort order)."""
    model = model_of(spark, source_dir)
    if category is None:
        category = default_category(model)
    inv = inventory.inventory_metrics(model.for_category(category))
    return inv.select(
        "sku_id", "warehouse", "stock_qty", "category", "avg_sales_3m", "doi", "cover_months",
        "inventory_status", "stock_value", "qty_to_order", "qty_to_reduce",
    )


def default_category(model: Model) -> str:
    """The smallest non-empty category name (a one-value aggregate)."""
    row = (
        model.product.where(F.col("category").isNotNull() & (F.col("category") != ""))
        .agg(F.min("category").alias("c"))
        .first()
    )
    return row["c"] if row and row["c"] is not None else ""


def inventory_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.inventory_overview(_inv(spark, source_dir))


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.status_distribution(_inv(spark, source_dir))


def coverage_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.coverage_averages(_inv(spark, source_dir))


def action_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.action_totals(_inv(spark, source_dir))


def cover_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.histogram(_inv(spark, source_dir), "cover_months", POLICY.histogram_bins)


def doi_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.histogram(_inv(spark, source_dir), "doi", POLICY.histogram_bins)


def top_doi(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.top_doi(_inv(spark, source_dir), POLICY.top_k)


def inventory_detail(
    spark: SparkSession,
    source_dir: str,
    statuses: Sequence[str] = (NEED, HIGH),
    abc_classes: Sequence[str] = ("A", "B"),
    brands: Sequence[str] = (),
) -> DataFrame:
    return inventory.inventory_detail(_inv(spark, source_dir), statuses, abc_classes, brands)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    model = model_of(spark, source_dir)
    return inventory.filter_options(model, inventory.inventory_metrics(model))


def zero_demand_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.zero_demand_stock(_inv(spark, source_dir))


def replenishment_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.replenishment_list(_inv(spark, source_dir))


def excess_stock_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.excess_stock_list(_inv(spark, source_dir))


def coverage_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.coverage_quantiles(_inv(spark, source_dir))


def inventory_value_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.inventory_value_by_brand(_inv(spark, source_dir))


def inventory_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site-level view of inventory health, for balancing stock between warehouses."""
    return inventory.inventory_by_warehouse(_inv(spark, source_dir))


def status_by_abc_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.status_by_abc_class(_inv(spark, source_dir))


# -- forecast accuracy --------------------------------------------------------------


def po_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.model_po_monthly(model_of(spark, source_dir))


def forecast_error_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.error_detail(model_of(spark, source_dir))


def _detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.error_detail(model_of(spark, source_dir))


def forecast_mape(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_mape(_detail(spark, source_dir))


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_accuracy(_detail(spark, source_dir))


def tracking_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.tracking_signal(_detail(spark, source_dir))


def monthly_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.monthly_accuracy(_detail(spark, source_dir))


def monthly_forecast_vs_po(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.monthly_forecast_vs_po(_detail(spark, source_dir))


def unmatched_forecast_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    model = model_of(spark, source_dir)
    return forecast.unmatched_forecast_orders(model.forecast.long(), forecast.model_po_monthly(model))


def forecast_accuracy_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_accuracy_by_sku(_detail(spark, source_dir))


def forecast_accuracy_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    model = model_of(spark, source_dir)
    return forecast.forecast_accuracy_by_category(forecast.error_detail(model), model.product)


def forecast_accuracy_by_period(
    spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """MAPE and bias for the last 3, 6, 12 months, year to date and all time."""
    model = model_of(spark, source_dir)
    return forecast.forecast_accuracy_by_period(forecast.error_detail(model), sales.model_periods(model, as_of))


def monthly_accuracy_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.monthly_accuracy_trend(_detail(spark, source_dir))


# -- sales performance --------------------------------------------------------------


def sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_performance(model_of(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_sales(model_of(spark, source_dir))


def top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.top_sellers(model_of(spark, source_dir), POLICY.top_k, POLICY.recent_months)


def latest_month_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.latest_month_by_sku(model_of(spark, source_dir))


def monthly_plan_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_plan_vs_actual(model_of(spark, source_dir))


def sales_performance_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_performance_by_brand(model_of(spark, source_dir))


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_sales_trend(model_of(spark, source_dir))


def period_scope_totals(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return sales.period_scope_totals(model_of(spark, source_dir), as_of)


def monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_sales_by_category(model_of(spark, source_dir))


def sales_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales figures that the later edition of the sales tab adds, drops or restates."""
    old = read_tab(spark, source_dir, "sales_wide")
    return sales.sales_revisions(sales_tab(old, None), _later_sales(spark, source_dir))


def _later_sales(spark: SparkSession, source_dir: str) -> MonthlyTab:
    new = read_tab(spark, source_dir, "sales_wide_later")
    # The later edition has a column ``market``, which reads like a month.
    return sales_tab(new, None, month_cols=[c for c in new.columns if c != "market" and is_month_header(c)])


def sales_level_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs whose sales moved to a new level, and when."""
    return levels.sales_level_breaks(model_of(spark, source_dir))


def abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each SKU's ABC class by sales value, beside the typed one."""
    return classification.abc_classes(model_of(spark, source_dir))


# -- planning ------------------------------------------------------------------------


def reorder_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stock level at which to reorder each SKU, and what is missing to it."""
    return planning.reorder_points(model_of(spark, source_dir))


def stock_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock of each SKU in the coming months, and when it runs short."""
    return planning.stock_projection(model_of(spark, source_dir))


def warehouse_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which warehouses send how many units of a SKU to which others."""
    return replenishment.warehouse_transfers(model_of(spark, source_dir))


def budgeted_order_plan(spark: SparkSession, source_dir: str, budget: float | None = None) -> DataFrame:
    """What to order when the budget does not cover every shortfall."""
    return replenishment.budgeted_order_plan(model_of(spark, source_dir), budget)


def stock_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The workbook's later stock count against its earlier one, with receipts and the latest month's sales between them."""
    def tab(name: str) -> DataFrame:
        return read_tab(spark, source_dir, name)

    changes = tab("po_changes").select("change", clean_key("sku_id").alias("sku_id"), parse_number("received_qty").alias("received_qty"))
    sold = _later_sales(spark, source_dir)
    return reconciliation.stock_reconciliation(
        cleaning.active_sku_rows(tab("product_master_later")), cleaning.parse_stock(tab("stock_onhand")),
        cleaning.parse_stock(tab("stock_onhand_later")), changes, sold.only(sold.recent_months(1)))


def skus_ordered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of SKUs that share many purchase orders."""
    return baskets.skus_ordered_together(model_of(spark, source_dir))


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted sales of each SKU in the latest months, beside actual and planned units, and in the coming ones."""
    return prediction.sales_forecast(model_of(spark, source_dir))


# -- scorecard -----------------------------------------------------------------------


def scor_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard.scor_metrics(model_of(spark, source_dir))


def scor_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard.scor_by_category(model_of(spark, source_dir))


def cost_of_goods_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each SKU's sales cost at the prices paid, and its stock turnover at that cost."""
    return costing.cost_of_goods_sold(model_of(spark, source_dir))


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard.executive_summary(model_of(spark, source_dir))


def dashboard_by_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The executive summary for every reporting period and product category."""
    return scorecard.dashboard_by_selection(model_of(spark, source_dir))


def data_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard.data_status(model_of(spark, source_dir))


def po_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard.po_status_summary(model_of(spark, source_dir))


def perfect_order_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard.perfect_order_rate_by_month(model_of(spark, source_dir))


def supplier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier base by country and payment terms."""
    return scorecard.supplier_summary(model_of(spark, source_dir))


def category_scope_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard.category_scope_counts(model_of(spark, source_dir))



def on_time_complete_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard.on_time_complete_orders(model_of(spark, source_dir))
