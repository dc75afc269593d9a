"""Hand whole groups of rows to Python tasks, with groups of any size split into bounded tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, key: str, member: str, count: str, size: int) -> DataFrame:
    """Add ``tile``, such that any two rows with the same ``key`` share a tile.

    ``count`` holds the number of rows with the row's key.  Up to ``size`` rows make one
    tile.  A larger group is cut into blocks by the hash of ``member``, and every pair of
    blocks makes a tile, so no task ever holds much more than ``2 * size`` rows of it.
    """
    blocks = F.ceil(F.col(count) / size).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    spread = rows.withColumns({"_own": own, "_other": other})
    pair = F.least("_own", "_other"), F.greatest("_own", "_other")
    return spread.withColumn("tile", F.xxhash64(key, *pair)).drop("_own", "_other")


def by_tile(rows: DataFrame) -> DataFrame:
    """Bring the rows of each tile together, in order, for ``whole_groups``."""
    return rows.repartition("tile").sortWithinPartitions("tile")


def whole_groups(batches: Iterator[pa.RecordBatch], column: str = "tile", rows: int = 4096) -> Iterator[pa.Table]:
    """Cut a sorted stream between groups: each table has at least ``rows`` rows, bar the last, and whole groups only."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        values = batch[column].to_numpy()
        # Everything before the last group of the newest batch is complete.
        first = int(np.searchsorted(values, values[-1]))
        if first or (len(held) > 1 and held[-2][column][-1] != batch[column][0]):
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, first)])
            held = [batch.slice(first)]
            count = held[0].num_rows
    if count:
        yield pa.Table.from_batches(held)


def group_slices(table: pa.Table, column: str = "tile") -> Iterator[tuple[int, int]]:
    """First and last-plus-one row of each group in a sorted table."""
    values = table[column].to_numpy()
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    edges = [0, *cuts.tolist(), len(values)]
    return zip(edges[:-1], edges[1:], strict=True)
