"""Sales predictions: better than the recent mean on the latest months, and blind to what they predict."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from fixtures import raw_tabs
from pyspark.sql import functions as F

from stockroom.model import build_model, load_model
from stockroom.operators.prediction import sales_forecast


def test_latest_months_are_predicted_better_than_by_the_recent_mean(spark, data_root):
    model = load_model(spark, os.path.join(data_root, "sf0.01"))
    months = model.sales.months()
    rows = sales_forecast(model)
    recent = model.sales.long(months[-6:-3]).groupBy("sku_id").agg(F.avg("sales_qty").alias("mean"))
    errors = rows.where("actual_qty is not null").join(recent, "sku_id").agg(
        F.sum(F.abs(F.col("actual_qty") - F.col("predicted_qty"))).alias("ours"),
        F.sum(F.abs(F.col("actual_qty") - F.col("mean"))).alias("simple"), F.count("*").alias("n")).first()
    assert errors.n == 3 * model.sales.long().select("sku_id").distinct().count()
    assert errors.ours < 0.85 * errors.simple
    assert rows.where("predicted_qty is null or isnan(predicted_qty) or predicted_qty < 0").count() == 0


def test_months_and_repeated_rows(spark):
    sales = (["SKU ID", "Jan 25", "Feb 25", "Mar 25", "Apr 25"],
             [("K1", "10", "20", "30", "40"), ("K1", "10", "20", "30", "60"), ("K2", "", "", "", "8")])
    changed = (sales[0], [("K1", "10", "900", "0", "7"), ("K2", "", "5", "5", "5")])
    first, second = (
        {(r.sku_id, r.month.month): r for r in sales_forecast(build_model(raw_tabs(spark, sales=s))).collect()} for s in (sales, changed))
    assert set(first) == {(k, m) for k in ("K1", "K2") for m in range(2, 8)}
    april = first["K1", 4]
    assert (april.actual_qty, april.planned_qty, april.month) == (50, 100, dt.date(2025, 4, 1))
    assert first["K1", 5].actual_qty is None and first["K1", 5].planned_qty is None
    for key in first:
        if key[1] < 5:
            assert first[key].predicted_qty == pytest.approx(second[key].predicted_qty)


@pytest.mark.parametrize("header", [["SKU ID"], ["SKU ID", "Jan 25"]])
def test_short_history(spark, header):
    model = build_model(raw_tabs(spark, sales=(header, [("K1", "4")[: len(header)]])))
    assert sales_forecast(model).count() == (4 if len(header) > 1 else 0)
