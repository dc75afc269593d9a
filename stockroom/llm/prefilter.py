"""Tell rows that have no match in a join apart beforehand, so that they need not be shuffled for it.

Every key of the other side sets one bit, chosen by its hash, in a table of ``BITS`` bits that
all tasks get.  A row whose bit is clear has no match.  One whose bit is set may owe it to
another key, so the join still decides.  The table's size does not depend on the number of
keys; with very many of them, more rows than needed go through the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB
BLOCK = 1 << 15  # bits that ``bitmap_construct_agg`` packs into a row


def _place(key: str) -> dict[str, Column]:
    """The block of a key's bit, and where in the block it is."""
    bit = F.pmod(F.xxhash64(key), F.lit(BITS))
    return {"_block": F.floor(bit / BLOCK), "_at": (bit % BLOCK).cast("int")}


def split_by_match(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may have their ``key`` in the column of that name in ``keys``, and those that do not.

    Both columns must be of the same type.  Nulls have no match.
    """
    # Dealt by block first: otherwise every task would send a table of its own.
    places = keys.filter(F.col(key).isNotNull()).select(*(c.alias(name) for name, c in _place(key).items())).repartition("_block")
    table = places.groupBy("_block").agg(F.bitmap_construct_agg("_at").alias("_bits"))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_at div 8 as int) + 1, 1)")), 16, 10).cast("int")
    hit = F.col(key).isNotNull() & F.coalesce(F.getbit(byte, F.col("_at") % 8) == 1, F.lit(False))
    marked = rows.withColumns(_place(key)).join(F.broadcast(table), "_block", "left").withColumn("_hit", hit)
    return marked.filter("_hit").select(rows.columns), marked.filter("not _hit").select(rows.columns)
