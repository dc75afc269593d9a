"""Running totals over a whole table in a given order, without bringing it into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import checkpointed


def total_before(rows: DataFrame, order: Sequence[Column], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows that come before in ``order``, 0 for the first.

    ``order`` must leave no ties.  Rows are dealt to tasks in ranges of that order.  The
    ranges' totals, one row each, are summed up first; each task then adds the total of
    the ranges before its own.
    """
    ranged = checkpointed(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range").agg(F.sum(amount).alias("_total"))
    whole, own = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (Window.orderBy("_range"), Window.partitionBy("_range").orderBy(*order)))
    starts = totals.select("_range", F.coalesce(F.sum("_total").over(whole), F.lit(0.0)).alias("_start"))
    return ranged.join(F.broadcast(starts), "_range").withColumn(
        name, F.col("_start") + F.coalesce(F.sum(amount).over(own), F.lit(0.0))).drop("_range", "_start")
