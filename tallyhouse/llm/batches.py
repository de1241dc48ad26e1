"""Plumbing for the operators that run Python on the executors, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[tuple]

_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 4096


def map_rows(
    table: DataFrame,
    transform: Callable[[Rows], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through `transform`, as tuples in column order, carried by Arrow.

    Only a few megabytes are Python objects at any time, however long the partition is.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), arrow_schema)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_read = 0

        def unpacked() -> Rows:
            nonlocal bytes_read
            for batch in batches:
                step = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
                for start in range(0, batch.num_rows, step):
                    part = batch.slice(start, step)
                    bytes_read += part.nbytes
                    yield from zip(*(column.to_pylist() for column in part.columns))

        pending = []
        for row in transform(unpacked()):
            pending.append(row)
            if len(pending) >= _BATCH_ROWS or bytes_read >= _BATCH_BYTES:
                yield packed(pending)
                pending, bytes_read = [], 0
        if pending:
            yield packed(pending)

    return table.mapInArrow(run, struct)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` symbols, built by doubling the runs' length."""
    hashes = symbols.astype(np.uint64) + np.uint64(1)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        left = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        hashes = (left ^ (left >> 32)) + hashes[step:]
        covered += step
    return mix64(hashes)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]
