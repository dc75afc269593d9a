"""Cell parsing, trimming, rounding and header handling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom.functions import (
    clean_header_map,
    header_month,
    month_from_label,
    normalize_header,
    parse_number,
    parse_timestamp,
    positive_or_zero,
    round_half_even,
    strip_ws,
)


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_number(spark):
    cells = [" 12 ", "1e3", "1,200", "NaN", "12d", "", None, "-3.5", "+7", "12,00", "inf", "#REF!", "n/a", "-",
             " 8\t", "1,234,567.5", ".5"]
    assert one_column(spark, cells, parse_number) == [
        12, 1000, 1200, None, None, None, None, -3.5, 7, None, None, None, None, None, 8, 1234567.5, None
    ]


def test_parse_number_on_typed_doubles(spark):
    assert one_column(spark, [1.5, float("nan"), float("inf"), None], parse_number, "double") == [1.5, None, None, None]


def test_parse_timestamp(spark):
    cells = ["2025-01-05", " 2025-01-05 12:30:01 ", "2025-02-30", "05/01/2025", "TBD", "2025-1-5", "", None,
             "2025-01-05 24:00:00", "2024-02-29", "2025-01-05 10:59:60"]
    assert one_column(spark, cells, parse_timestamp) == [
        dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 5, 12, 30, 1), None, None, None, None, None, None, None,
        dt.datetime(2024, 2, 29), None,
    ]


def test_strip_ws_keeps_case_and_inner_space(spark):
    # Made-up keys with tabs, no-break and ideographic spaces around them.
    cells = ["\tFG001 ", "\u00a0fg002\u3000", "A B", "  "]
    assert one_column(spark, cells, strip_ws) == ["FG001", "fg002", "A B", ""]


def test_round_half_even_matches_scaled_rint(spark):
    df = spark.createDataFrame([(23.0, 40.0), (2.5, 1.0), (3.5, 1.0), (7.5, 1.0)], "a double, b double")
    rows = df.select(
        round_half_even(F.col("a") / F.col("b"), 2).alias("r2"), round_half_even(F.col("a") / F.col("b"), 0).alias("r0")
    ).collect()
    assert [r["r2"] for r in rows][0] == 0.57
    assert [r["r0"] for r in rows][1:] == [2.0, 4.0, 8.0]


def test_positive_or_zero_never_negative_zero(spark):
    vals = one_column(spark, [-0.2, 0.0, 3.0, None], lambda c: positive_or_zero(F.rint(c)), "double")
    assert vals == [0.0, 0.0, 3.0, 0.0]
    assert str(vals[0]) == "0.0"


def test_normalize_header():
    assert normalize_header(" Growth % (YoY) ") == "growth_percent_yoy"
    assert normalize_header("Sales Price (HET)") == "sales_price_het"
    assert normalize_header("Jan-25") == "jan-25"
    with pytest.raises(ValueError):
        clean_header_map(["SKU ID", "sku_id"])


LABELS = ["Jan_25", "March 2025", "Dec-Jan_25", "01-Jan-2025", "Sep", "junk", "Total", "nov_25", "Nov 25",
          "total_2025", "sku_id", "old_material", "Market", "2025-03-09", " 2025-12-01 00:00:00", "2025-13-01", "May 000"]


def test_header_month():
    got = [header_month(label, default_year=2024) for label in LABELS]
    assert got == [
        dt.date(2025, 1, 1), dt.date(2025, 3, 1), dt.date(2025, 1, 1), dt.date(2001, 1, 1), dt.date(2024, 9, 1),
        dt.date(2024, 6, 1), None, dt.date(2025, 11, 1), dt.date(2025, 11, 1), None, None, None,
        dt.date(2024, 3, 1), dt.date(2025, 3, 1), dt.date(2025, 12, 1), None, None,
    ]


def test_month_from_label_column_agrees_with_header_month(spark):
    got = one_column(spark, LABELS, lambda c: month_from_label(c, default_year=2024))
    assert got == [header_month(label, default_year=2024) for label in LABELS]
