"""Wide monthly tabs (one column per month) and their long form.

The months of a wide tab are known from its headers, before any data is read.
:class:`MonthlyTab` keeps the wide rows together with that header-to-month map, so
jobs that need only some months (the three recent ones, the latest one, a period)
melt and read just those columns -- the Parquet scan then reads only those columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.headers import header_month, is_month_header, typed_headers
from stockroom.functions.text import clean_key, number_from_text, parse_number, trimmed_text
from stockroom.operators.cleaning import first_present, require_columns, restrict_to_skus

SALES_ID_ALIASES = ("sku_id", "current_sku")
FORECAST_ID_ALIASES = ("sku_id", "old_material", "current_sku")


@dataclass(frozen=True)
class MonthColumn:
    column: str
    month: dt.date
    label: str  # the header as typed


def detect_month_columns(
    columns: Iterable[str], default_year: int | None = None, typed: Mapping[str, str] | None = None
) -> list[MonthColumn]:
    """Headers that name a month (any header containing jan..dec, any case), with their month.

    ``typed`` gives the headers as typed, where they were cleaned since.
    """
    found = []
    for name in columns:
        if is_month_header(name):
            month = header_month(name, default_year)
            if month is not None:
                found.append(MonthColumn(name, month, (typed or {}).get(name, name)))
    return found


@dataclass(frozen=True)
class MonthlyTab:
    """A wide monthly fact: ``sku_id`` plus one text column per month.

    ``wide`` holds the rows in scope (already restricted to active SKUs);
    ``columns`` maps each month column to its month; ``value_name`` names the
    measure in long form (``sales_qty``, ``forecast_qty``).
    """

    wide: DataFrame
    columns: tuple[MonthColumn, ...]
    value_name: str

    def months(self) -> list[dt.date]:
        return sorted({mc.month for mc in self.columns})

    def latest_month(self) -> dt.date | None:
        months = self.months()
        return months[-1] if months else None

    def recent_months(self, n: int) -> list[dt.date]:
        """The ``n`` latest distinct months (all of them if there are fewer)."""
        return self.months()[-n:] if n > 0 else []

    def only(self, months: Iterable[dt.date]) -> MonthlyTab:
        """The tab without the columns of other months."""
        wanted = set(months)
        return replace(self, columns=tuple(mc for mc in self.columns if mc.month in wanted))

    def restrict(self, skus: DataFrame) -> MonthlyTab:
        return replace(self, wide=restrict_to_skus(self.wide, skus))

    def row_count_expr(self) -> F.Column:
        """Rows the long form has, as an aggregate over the wide rows."""
        return F.count(F.lit(1)) * F.lit(len(self.columns))

    def cell(self, mc: MonthColumn) -> F.Column:
        """The parsed quantity of one month column (0 when blank or not a number)."""
        return F.coalesce(parse_number(F.col(f"`{mc.column}`")), F.lit(0.0))

    def row_total(self, months: Sequence[dt.date] | None = None) -> F.Column:
        """Per wide row: the sum of the given months' quantities (all months if None)."""
        wanted = set(months) if months is not None else None
        cells = [self.cell(mc) for mc in self.columns if wanted is None or mc.month in wanted]
        total = F.lit(0.0)
        for c in cells:
            total = total + c
        return total

    def monthly_totals(self) -> DataFrame:
        """``(month, qty, rows)``: per month, the summed quantity and the number of long rows.

        Aggregated partially before the shuffle, so at most one row per month
        and task crosses the network.
        """
        return self.long().groupBy("month").agg(
            F.sum(self.value_name).alias("qty"), F.count(F.lit(1)).alias("rows")
        )

    def long(self, months: Sequence[dt.date] | None = None) -> DataFrame:
        """Melt to ``(sku_id, month_label, month, <value_name>)``; blank or junk cells are 0.

        ``months`` limits the melt to those months' columns (column pruning).  The
        raw text is melted first and parsed once, as a single column, so the
        generated code does not grow with the number of months.
        """
        wanted = set(months) if months is not None else None
        cols = [mc for mc in self.columns if wanted is None or mc.month in wanted]
        value = self.value_name
        if not cols:
            return self.wide.where(F.lit(False)).select(
                F.col("sku_id"),
                F.lit(None).cast("string").alias("month_label"),
                F.lit(None).cast("date").alias("month"),
                F.lit(None).cast("double").alias(value),
            )
        cells = [
            F.struct(
                F.lit(mc.month).alias("month"), F.lit(mc.label).alias("label"),
                F.col(f"`{mc.column}`").cast("string").alias("text"),
            ).alias(mc.column)
            for mc in cols
        ]
        melted = self.wide.select("sku_id", *cells).unpivot(
            ["sku_id"], [mc.column for mc in cols], "column", "cell"
        )
        trimmed = melted.select(
            "sku_id", F.col("cell.label").alias("month_label"), F.col("cell.month").alias("month"),
            trimmed_text("cell.text").alias("t"),
        )
        return trimmed.select(
            "sku_id", "month_label", "month", F.coalesce(number_from_text(F.col("t")), F.lit(0.0)).alias(value)
        )


def monthly_tab(
    raw: DataFrame,
    active: DataFrame | None,
    value_name: str,
    id_aliases: Sequence[str],
    default_year: int | None = None,
    table: str = "monthly tab",
    month_cols: Sequence[str] | None = None,
) -> MonthlyTab:
    """Build a :class:`MonthlyTab` from a raw wide tab.

    The id column is the first alias present as a column; it is trimmed, then the
    rows are restricted to ``active`` SKUs *before* any melt.  ``month_cols`` names the
    month columns; by default every header that holds a month's name is one, even ``market``.
    """
    id_col = first_present(raw, id_aliases)
    if id_col is None:
        raise ValueError(f"{table} has none of the id columns {list(id_aliases)}; has {raw.columns}")
    if month_cols is not None:
        require_columns(raw, month_cols, table)
    named = month_cols if month_cols is not None else [c for c in raw.columns if c != id_col]
    months = detect_month_columns(named, default_year, typed_headers(raw))
    if month_cols is not None and len(months) < len(month_cols):
        raise ValueError(f"{table}: not every one of {list(month_cols)} names a month")
    wide = raw.select(clean_key(id_col).alias("sku_id"), *[F.col(f"`{mc.column}`") for mc in months])
    if active is not None:
        wide = restrict_to_skus(wide, active)
    return MonthlyTab(wide, tuple(months), value_name)


def sales_tab(
    raw: DataFrame, active: DataFrame | None, default_year: int | None = None, month_cols: Sequence[str] | None = None
) -> MonthlyTab:
    return monthly_tab(raw, active, "sales_qty", SALES_ID_ALIASES, default_year, "sales_wide", month_cols)


def forecast_tab(
    raw: DataFrame, active: DataFrame | None, default_year: int | None = None, month_cols: Sequence[str] | None = None
) -> MonthlyTab:
    return monthly_tab(raw, active, "forecast_qty", FORECAST_ID_ALIASES, default_year, "rofo_wide", month_cols)
