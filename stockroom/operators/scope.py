"""Scope operators: column coercion on whole frames, month scoping and period or category cuts.

These are the building blocks the report jobs use, exposed for frames that do not
come from the workbook tabs (for example, long-format sales kept elsewhere).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.headers import month_from_label
from stockroom.functions.text import month_start, parse_number, parse_timestamp
from stockroom.model import Model
from stockroom.operators.cleaning import first_present
from stockroom.operators.monthly import MonthlyTab

PERIOD_MONTHS = {"last_3_months": 3, "last_6_months": 6, "last_12_months": 12}


def coerce_numeric(df: DataFrame, columns: Sequence[str], fill: float | None = None) -> DataFrame:
    """Parse the listed columns that exist as numbers; junk becomes null, or ``fill`` if given."""
    out = {}
    for c in columns:
        if c in df.columns:
            value = parse_number(c)
            out[c] = F.coalesce(value, F.lit(float(fill))) if fill is not None else value
    return df.withColumns(out) if out else df


def coerce_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the listed columns that exist as ``timestamp_ntz``; other text becomes null."""
    out = {c: parse_timestamp(c) for c in columns if c in df.columns}
    return df.withColumns(out) if out else df


def parse_month_labels(
    df: DataFrame, label: str = "month_label", default_year: int | None = None, target: str = "month"
) -> DataFrame:
    """Add the first-of-month date named by a label column such as ``Jan_25``."""
    return df.withColumn(target, month_from_label(label, default_year))


def resolve_alias(df: DataFrame, target: str, candidates: Sequence[str]) -> DataFrame:
    """Rename the first candidate that exists as a column to ``target`` (first present, not first non-null)."""
    found = first_present(df, candidates)
    if found is None:
        raise ValueError(f"none of {list(candidates)} is a column; has {df.columns}")
    return df if found == target else df.withColumnRenamed(found, target)


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project the requested columns that exist, in the requested order."""
    return df.select(*[c for c in columns if c in df.columns])


def recent_months(long: DataFrame, n: int = 3, month: str = "month") -> DataFrame:
    """Rows of a long table in its ``n`` latest distinct months (all rows if it has fewer).

    The distinct months are a tiny aggregate (partial per task); their top ``n``
    is broadcast into a semi join, so the long table is filtered map-side.
    """
    latest = long.select(month).distinct().orderBy(F.desc(month)).limit(n)
    return long.join(F.broadcast(latest), month, "left_semi")


def latest_month(df: DataFrame, month_col: str, latest: DataFrame) -> DataFrame:
    """Rows of ``df`` whose month equals the one-row ``latest`` frame's ``month``."""
    return df.join(F.broadcast(latest.select(F.col("month").alias(month_col))), month_col, "left_semi")


def period_range(period: str, as_of: dt.date) -> tuple[dt.date | None, dt.date | None]:
    """Calendar-month bounds of a reporting period ending with the month of ``as_of``."""
    end = dt.date(as_of.year, as_of.month, 1)
    if period == "all":
        return None, None
    if period == "ytd":
        return dt.date(end.year, 1, 1), end
    months = PERIOD_MONTHS.get(period) or PERIOD_MONTHS.get(f"last_{period}_months")
    if months is None:
        raise ValueError(f"unknown period {period!r}")
    total = end.year * 12 + end.month - 1 - (months - 1)
    return dt.date(total // 12, total % 12 + 1, 1), end


def _months_within(tab: MonthlyTab, start: dt.date | None, end: dt.date | None) -> MonthlyTab:
    keep = tuple(
        mc for mc in tab.columns if (start is None or mc.month >= start) and (end is None or mc.month <= end)
    )
    return replace(tab, columns=keep)


def filter_period(model: Model, period: str = "all", as_of: dt.date | None = None) -> Model:
    """The model cut to a reporting period: sales and forecast months, and PO order months.

    ``period`` is ``all`` or ``all_time``, ``ytd`` or ``year_to_date``, ``3``/``6``/``12`` or ``last_N_months``; the period
    ends with the month of ``as_of`` (default: the latest sales month).  Month cuts
    on the wide tabs drop columns, so the scans read only the period's months.
    """
    period = {"all_time": "all", "year_to_date": "ytd"}.get(period, period)
    if period == "all":
        return model
    as_of = as_of or model.sales.latest_month()
    if as_of is None:
        return model
    key = period if period in ("ytd", "all") else (period if period.startswith("last_") else f"last_{period}_months")
    start, end = period_range(key, as_of)
    order_month = month_start("order_date")
    po_lines = model.po_lines.where((order_month >= F.lit(start)) & (order_month <= F.lit(end)))
    return model.replace(
        sales=_months_within(model.sales, start, end),
        forecast=_months_within(model.forecast, start, end),
        po_lines=po_lines,
    )


def filter_category(model: Model, category: str | None = None) -> Model:
    """The model of one product category (None: unchanged)."""
    return model if category is None else model.for_category(category)
