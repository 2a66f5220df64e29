"""Helpers for running NumPy and Arrow code over a table in bounded-size chunks, and for flattened list arrays.

A list column is stored as a flat values array plus ``offsets``: row ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, pa.Array | np.ndarray | list]

_CHUNK_SIZE = 1 << 20
_ROW_SIZE = 256


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _chunk_slices(column: pa.Array) -> list[slice]:
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    chunk_ids = (
        counts_to_offsets(lengths.fill_null(0).to_numpy() + _ROW_SIZE)[:-1]
        // _CHUNK_SIZE
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(column)]
        )
    ]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    sizing_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, about 1 MB each, to bound memory use and improve CPU cache locality."""
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_slices(batch[sizing_col]):
                yield pa.RecordBatch.from_pydict(func(batch[chunk]), schema)

    return df.mapInArrow(process_batches, schema_ddl)


def make_chunked_udf(
    func: Callable[..., pa.Array | np.ndarray | list], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF chunked like ``map_chunks`` and sized by its first argument. Other columns stay in the JVM."""
    arrow_type = arrow_schema(f"value {return_type}")[0].type

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            pa.array(func(*(column[chunk] for column in columns)), arrow_type)
            for chunk in _chunk_slices(columns[0])
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    return arrow_udf(run, return_type)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values, returning 0 for empty rows. Booleans and integers are summed as int64."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], axis=0, dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets, treating null lists as empty."""
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
