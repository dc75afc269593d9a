"""Run a numpy or bytes function over whole columns of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

BLOCK = 1 << 21  # bytes of text


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``mapInArrow`` with ``work`` returning ``{column: values}`` for each batch of rows."""
    return map_stream(df, lambda batches: (work(b) for b in batches if b.num_rows), schema)


def map_stream(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """As ``map_batches``, with ``work`` seeing all batches of one partition in turn."""
    struct = _parse_datatype_string(schema)
    assert isinstance(struct, StructType)
    arrow = to_arrow_schema(struct)

    def run(batches):
        for out in work(batches):
            columns = [x if isinstance(x := out[f.name], pa.Array) else pa.array(x, type=f.type) for f in arrow]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, struct)


def text_blocks(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have up to ``size`` bytes together; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, size: int = BLOCK) -> DataFrame:
    """As ``map_batches``, for runs of rows whose texts have up to ``size`` bytes together."""
    return map_stream(df, lambda batches: (work(part) for b in batches for part in text_blocks(b, size)), schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
