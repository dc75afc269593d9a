"""The clean model: six lazy DataFrames restricted to active SKUs, and the policy constants."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.cleaning import (
    PO_OUTPUT_COLUMNS,
    active_sku_rows,
    clean_product_master,
    parse_purchase_orders,
    parse_stock,
    restrict_to_skus,
)
from stockroom.operators.monthly import MonthlyTab, forecast_tab, sales_tab
from stockroom.sources.tabs import RawTabs, TabReader, read_tabs


@dataclass(frozen=True)
class Policy:
    """Business constants of the inventory and scorecard formulas."""

    recent_months: int = 3  # months of sales that define recent demand
    days_per_month: float = 30.0  # converts monthly demand to daily demand
    no_demand_sentinel: float = 999.0  # days / months of cover when there is no demand
    default_band: tuple[float, float] = (1.0, 1.5)  # cover band when the product tab has none
    cogs_ratio: float = 0.7  # share of sales value taken as cost of goods sold
    top_k: int = 10  # rows in the top-k reports
    histogram_bins: int = 30


POLICY = Policy()


class Model:
    """Clean tables of one workbook snapshot, facts restricted to active SKUs.

    Every table is built on first use from the raw tabs, so a job touches only
    the tabs it needs.  ``active`` holds the trimmed key of every in-scope product
    row (repeats included) and is only used for semi joins.  ``po_lines`` and
    ``stock_rows`` are parsed but not yet restricted, so jobs can aggregate them
    by SKU first and restrict the (much smaller) aggregate; ``po`` and ``stock``
    are the restricted tables.
    """

    TABLES = ("product", "active", "sales", "forecast", "po_lines", "stock_rows", "suppliers")

    def __init__(self, raw: RawTabs | TabReader, default_year: int | None = None, **given) -> None:
        unknown = set(given) - set(self.TABLES)
        if unknown:
            raise TypeError(f"unknown model tables {sorted(unknown)}")
        self._raw = raw
        self._default_year = default_year
        self._given = dict(given)

    def _table(self, name: str, build):
        if name not in self._given:
            self._given[name] = build()
        return self._given[name]

    @property
    def product(self) -> DataFrame:
        return self._table("product", lambda: clean_product_master(self._raw.product))

    @property
    def active(self) -> DataFrame:
        return self._table("active", lambda: active_sku_rows(self._raw.product))

    @property
    def sales(self) -> MonthlyTab:
        return self._table("sales", lambda: sales_tab(self._raw.sales, self.active, self._default_year))

    @property
    def forecast(self) -> MonthlyTab:
        return self._table("forecast", lambda: forecast_tab(self._raw.forecast, self.active, self._default_year))

    @property
    def po_lines(self) -> DataFrame:
        return self._table("po_lines", lambda: parse_purchase_orders(self._raw.po))

    @property
    def stock_rows(self) -> DataFrame:
        return self._table("stock_rows", lambda: parse_stock(self._raw.stock))

    @property
    def suppliers(self) -> DataFrame:
        return self._table("suppliers", lambda: self._raw.suppliers)

    def replace(self, **changes) -> Model:
        """A model with some tables swapped; the others are rebuilt from the same tabs."""
        return Model(self._raw, self._default_year, **{**self._given, **changes})

    @property
    def po(self) -> DataFrame:
        """clean_purchase_orders: PO lines of in-scope SKUs."""
        cols = [c for c in PO_OUTPUT_COLUMNS if c in self.po_lines.columns]
        return restrict_to_skus(self.po_lines, self.active).select(*cols)

    @property
    def stock(self) -> DataFrame:
        """clean_stock: stock rows of in-scope SKUs."""
        return restrict_to_skus(self.stock_rows, self.active)

    def restrict(self, fact: DataFrame) -> DataFrame:
        """Restrict any SKU-keyed frame (raw or aggregated) to the model's SKUs."""
        return restrict_to_skus(fact, self.active)

    def sales_long(self) -> DataFrame:
        return self.sales.long()

    def forecast_long(self) -> DataFrame:
        return self.forecast.long()

    def restrict_products(self, products: DataFrame) -> Model:
        """The model of a product subset: those product rows, and facts of their SKUs only."""
        skus = products.select("sku_id")
        return self.replace(
            product=products,
            active=skus,
            sales=self.sales.restrict(skus),
            forecast=self.forecast.restrict(skus),
        )

    def for_category(self, category: str | None) -> Model:
        """The model of one product category (exact match on the category text; None: products without one)."""
        return self.restrict_products(self.product.where(F.col("category").eqNullSafe(F.lit(category))))


def build_model(raw: RawTabs | TabReader, default_year: int | None = None) -> Model:
    """The clean model of a set of raw tabs (nothing is read until a table is used)."""
    return Model(raw, default_year)


def load_model(spark: SparkSession, root: str, fmt: str = "parquet", default_year: int | None = None) -> Model:
    """Read the six tabs under ``root`` and build the clean model (lazily)."""
    return build_model(read_tabs(spark, root, fmt), default_year)
