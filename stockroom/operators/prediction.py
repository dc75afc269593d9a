"""Predict each SKU's monthly sales from its own level and a seasonal course shared by all SKUs.

The course is an index over the months of the history: it changes from one month to the
next as the total of all SKUs does that were on sale before both.  A coming month continues it
with the index of the same month a year earlier, times the growth over that year.  A SKU's
level is its sales of up to a year, since its first sale, over the index of those months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.rounding import guarded_ratio, positive_or_zero
from stockroom.model import Model
from stockroom.operators.monthly import MonthlyTab

TESTED, COMING = 3, 3  # months at the end of the history, and after it
LEVEL_MONTHS = 12  # the longest history that a SKU's level rests on


def later(month: dt.date, months: int) -> dt.date:
    n = month.year * 12 + month.month - 1 + months
    return dt.date(n // 12, n % 12 + 1, 1)


def monthly_means(tab: MonthlyTab, months: Sequence[dt.date], name: str) -> DataFrame:
    """Per SKU, an array of its mean quantity in each of the months; repeated rows are averaged."""
    cells = [F.avg(F.when(F.col("month") == F.lit(m), F.col(tab.value_name))) for m in months]
    return tab.long(months).groupBy("sku_id").agg(F.array(*cells).alias(name))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def first_sale(history: Column) -> Column:
    """One-based place of the first month with sales, null if there is none."""
    return F.nullif(F.array_position(F.transform(history, lambda x: x > 0), True), F.lit(0))


def seasonal_index(histories: DataFrame, months: Sequence[dt.date], coming: Sequence[dt.date]) -> DataFrame:
    """One row: ``course``, the index of each month of the history, and ``ahead``, that of each coming month."""
    start = first_sale(F.col("history"))
    sums = []
    for i in range(1, len(months)):
        on_sale = start <= max(i - 1, 1)
        sums += [F.sum(F.when(on_sale, F.col("history")[i + k])).alias(f"{name}_{i}") for k, name in ((-1, "from"), (0, "to"))]
    steps = [F.when((F.col(f"from_{i}") > 0) & (F.col(f"to_{i}") > 0), F.col(f"to_{i}") / F.col(f"from_{i}")).otherwise(F.lit(1.0))
             for i in range(1, len(months))]
    course = F.aggregate(F.array(*steps).cast("array<double>"), F.array(F.lit(1.0)),
                         lambda done, step: F.concat(done, F.array(F.element_at(done, -1) * step)))
    place = {m: i for i, m in enumerate(months)}
    index = F.col("course")
    recent = [(place[m], place[later(m, -12)]) for m in months[-3:] if later(m, -12) in place]
    growth = sum((index[a] for a, _ in recent), F.lit(0.0)) / sum((index[b] for _, b in recent), F.lit(0.0)) if recent else F.lit(1.0)
    ahead = [index[place[later(m, -12)]] * growth if later(m, -12) in place else index[len(months) - 1] for m in coming]
    return histories.agg(F.count(F.lit(1)).alias("skus"), *sums).select(course.alias("course")).select(
        "course", F.array(*ahead).alias("ahead"))


def predict_sales(histories: DataFrame, months: Sequence[dt.date], coming: Sequence[dt.date], name: str) -> DataFrame:
    """Add ``name``, the predicted sales of each coming month, from the first ``len(months)`` months of ``history``."""
    if not months or not coming:
        return histories.withColumn(name, F.array(*[F.lit(0.0) for _ in coming]).cast("array<double>"))
    start = F.greatest(first_sale(F.slice("history", 1, len(months))), F.lit(len(months) - LEVEL_MONTHS + 1)).cast("int")
    count = F.lit(len(months)) - start + 1
    level = guarded_ratio(total(F.slice("history", start, count)), total(F.slice("course", start, count)))
    known = histories.select(F.slice("history", 1, len(months)).alias("history"))
    # The index is a single row.
    return histories.crossJoin(F.broadcast(seasonal_index(known, months, coming))).withColumn(
        name, F.transform("ahead", lambda x: F.coalesce(positive_or_zero(x * level), F.lit(0.0)))).drop("course", "ahead")


def sales_forecast(model: Model) -> DataFrame:
    """Actual, planned and predicted units of each SKU in the three latest and the three coming months.

    The latest months are predicted from the sales before them alone, so they show how far
    predictions can be trusted.
    """
    months = model.sales.months()
    tested = months[-TESTED:]
    coming = [later(months[-1], i + 1) for i in range(COMING)] if months else []
    listed = [*tested, *coming]
    if not listed:
        return model.product.sparkSession.createDataFrame(
            [], "sku_id string, month date, actual_qty double, planned_qty double, predicted_qty double")
    histories = monthly_means(model.sales, months, "history")
    known = predict_sales(histories, months[:-TESTED], tested, "tested")
    known = predict_sales(known, months, coming, "coming")
    planned = monthly_means(model.forecast, listed, "planned")
    sold, predicted = F.col("history"), F.concat("tested", "coming")
    rows = F.array(*[
        F.struct(
            F.lit(m).alias("month"),
            (sold[len(months) - len(tested) + i] if i < len(tested) else F.lit(None).cast("double")).alias("actual_qty"),
            F.col("planned")[i].alias("planned_qty"),
            predicted[i].alias("predicted_qty"),
        )
        for i, m in enumerate(listed)
    ])
    return known.join(planned, "sku_id", "left").select("sku_id", F.inline(rows))
