"""Helpers shared by the operators: pinned intermediate tables and Arrow columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from judgeframe.session import new_work_dir
from judgeframe.store import write_snapshot


def pin(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared work folder and read it back, so
    later steps neither compute it again nor depend on one executor's disk."""
    return write_snapshot(df, new_work_dir(df.sparkSession, label))


def small_batches(batches: Iterable[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``size`` bytes, so a task's memory does not depend on how long the texts are."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def text_column(values: Sequence[bytes | None]) -> pa.Array:
    """A string column from UTF-8 bytes."""
    return pa.array(values, pa.binary()).cast(pa.string(), safe=False)


def list_column(values: np.ndarray, lengths: Sequence[int], kind: pa.DataType) -> pa.Array:
    """A list column from all its values in a row and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
