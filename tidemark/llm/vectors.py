"""Arrow columns of vectors as matrices, and rows meeting the block they need."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type = np.float64) -> np.ndarray:
    """An array column as rows of ``width`` numbers; shorter vectors are padded with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return out


def matched(held: DataFrame, passing: DataFrame, key: str, begin: Callable[[pa.Table], Callable[[pa.Table], pa.RecordBatch]], schema: str) -> DataFrame:
    """Rows of ``passing`` meet all rows of ``held`` with their ``key``.

    ``begin`` gets the held rows of one key as a table and returns a function,
    which then gets the passing rows batch by batch. Only the rows held for one
    key are in memory, however many rows pass. Keys on one side only are skipped.
    """
    both = held.select(key, F.lit(False).alias("passes"), F.struct(*held.columns).alias("held"), F.lit(None).cast(passing.select(F.struct("*")).schema[0].dataType).alias("passing"))
    both = both.unionByName(passing.select(key, F.lit(True).alias("passes"), F.lit(None).cast(both.schema["held"].dataType).alias("held"), F.struct(*passing.columns).alias("passing")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, parts, serve = None, [], None
        for batch in batches:
            keys, passes = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (passes[1:] != passes[:-1])) + 1
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
                if lo == hi:
                    continue
                if not passes[lo]:
                    if keys[lo] != held_key:
                        held_key, parts, serve = keys[lo], [], None
                    parts.append(_rows(batch.column(2).slice(lo, hi - lo)))
                elif keys[lo] == held_key:
                    serve = serve or begin(pa.Table.from_batches(parts).combine_chunks())
                    parts = []
                    yield serve(pa.Table.from_batches([_rows(batch.column(3).slice(lo, hi - lo))]))

    return both.repartition(key).sortWithinPartitions(key, "passes").mapInArrow(run, schema)


def _rows(structs: pa.StructArray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(structs.flatten(), names=[structs.type.field(i).name for i in range(structs.type.num_fields)])
