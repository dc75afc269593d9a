"""Frame-level coercion, alias resolution, month scoping and period cuts."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import raw_tabs, text_frame

from stockroom.model import build_model
from stockroom.operators import scope
from stockroom.operators import sales as salesops


def test_coerce_numeric_and_dates(spark):
    df = text_frame(spark, ["a", "b", "d"], [(" 1,200 ", "x", "2025-01-05"), ("n/a", "2", "TBD")])
    out = scope.coerce_dates(scope.coerce_numeric(df, ["a", "b", "missing"], fill=0.0), ["d"]).collect()
    assert [(r["a"], r["b"]) for r in out] == [(1200.0, 0.0), (0.0, 2.0)]
    assert [r["d"] for r in out] == [dt.datetime(2025, 1, 5), None]


def test_resolve_alias_takes_first_present_column(spark):
    df = text_frame(spark, ["current_sku", "other"], [("K1", "x")])
    assert scope.resolve_alias(df, "sku_id", ["sku_id", "current_sku"]).columns == ["sku_id", "other"]
    with pytest.raises(ValueError):
        scope.resolve_alias(df, "sku_id", ["sku_id", "old_material"])
    assert scope.select_available(df, ["other", "nope", "current_sku"]).columns == ["other", "current_sku"]


def test_parse_month_labels(spark):
    df = text_frame(spark, ["month_label"], [("Jan_25",), ("Dec-Jan_25",), ("Total",)])
    got = [r["month"] for r in scope.parse_month_labels(df, default_year=2024).collect()]
    assert got == [dt.date(2025, 1, 1), dt.date(2025, 1, 1), None]


def test_recent_months_on_long_data_matches_header_months(spark):
    model = build_model(raw_tabs(spark))
    long = model.sales.long()
    got = {r["month"] for r in scope.recent_months(long, 3).select("month").distinct().collect()}
    assert got == set(model.sales.recent_months(3))
    assert scope.recent_months(long, 3).count() == 12


def test_filter_period_cuts_months_and_orders(spark):
    model = build_model(raw_tabs(spark))
    april = dt.date(2025, 4, 1)
    last3 = scope.filter_period(model, "3", as_of=april)
    assert last3.sales.months() == [dt.date(2025, 2, 1), dt.date(2025, 3, 1), april]
    assert salesops.monthly_sales(last3).count() == 3
    assert {r["order_date"].month for r in last3.po.collect()} == {3, 4}
    assert scope.filter_period(model, "all") is model
    ytd = scope.filter_period(model, "ytd", as_of=dt.date(2025, 3, 15))
    assert ytd.sales.months() == [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]


def test_filter_category(spark):
    model = build_model(raw_tabs(spark))
    skin = scope.filter_category(model, "Skin")
    assert {r["sku_id"] for r in skin.stock.collect()} == {"K2", "K3", "K4"}
    assert scope.filter_category(model, None) is model


def test_trend_per_group(spark):
    from stockroom.operators.forecast import with_month_trend

    rows = [("A", dt.date(2025, 1, 1), 10.0), ("A", dt.date(2025, 2, 1), 15.0), ("A", dt.date(2025, 4, 1), 5.0),
            ("B", dt.date(2025, 1, 1), 0.0), ("B", dt.date(2025, 2, 1), 4.0), ("B", dt.date(2025, 3, 1), 2.0)]
    df = spark.createDataFrame(rows, "g string, month date, v double")
    got = [(r["g"], r["month"].month, r["previous"], r["change_pct"], r["trend"])
           for r in with_month_trend(df, "v", "previous", by=["g"]).collect()]
    assert got == [
        ("A", 1, None, None, "neutral"), ("A", 2, 10.0, 50.0, "up"), ("A", 4, None, None, "neutral"),
        ("B", 1, None, None, "neutral"), ("B", 2, 0.0, None, "neutral"), ("B", 3, 4.0, -50.0, "down"),
    ]


def test_filter_period_takes_the_names_that_reports_use(spark):
    model = build_model(raw_tabs(spark))
    assert scope.filter_period(model, "all_time") is model
    months = [[c.month for c in scope.filter_period(model, p).sales.columns] for p in ("ytd", "year_to_date")]
    assert months[0] == months[1]
