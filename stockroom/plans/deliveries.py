"""Delivery times kept current from published summaries.

The summaries are a published table, ``delivery_counts``.  An update reads it and the edit log of
the order lines, never the lines of earlier updates, and publishes the sum; readers see the old
summaries until the new ones are complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.model import load_model
from stockroom.operators import deliveries
from stockroom.operators.cleaning import parse_purchase_orders
from stockroom.plans.publish import publish, read_published
from stockroom.session import shared_dir

TABLE = "delivery_counts"


def publish_delivery_counts(po_lines: DataFrame, root: str) -> DataFrame:
    """Summarise parsed order lines under ``root``; returns the manifest."""
    return publish(po_lines.sparkSession, root, [{TABLE: lambda: deliveries.delivery_counts(po_lines)}])


def update_delivery_counts(changes: DataFrame, root: str) -> DataFrame:
    """Apply an edit log of raw order lines (``change`` is ``add`` or ``remove``) to the summaries, once each.

    A log that is applied twice counts twice.
    """
    spark = changes.sparkSession
    copies = {"add": 1, "remove": -1}
    parts = [deliveries.delivery_counts(parse_purchase_orders(changes.where(F.col("change") == kind)), F.lit(n)) for kind, n in copies.items()]
    stored = read_published(spark, root, TABLE)
    merged = stored.unionByName(parts[0]).unionByName(parts[1])
    return publish(spark, root, [{TABLE: lambda: deliveries.combine_counts(merged)}])


def delivery_times(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """How long each SKU's deliveries take, answered from summaries.

    ``root`` names summaries that are kept; without it, those of the order tab are published first.
    """
    model = load_model(spark, source_dir)
    if root is None:
        root = shared_dir(spark, f"deliveries-{uuid.uuid4().hex}")
        publish_delivery_counts(model.po_lines, root)
    return deliveries.delivery_times(read_published(spark, root, TABLE), model.product)
