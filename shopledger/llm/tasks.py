"""Helpers for running NumPy code in Spark tasks on size-bounded slices of texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

# A slice is emitted once it reaches this size, so its arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Per-row overhead added to each text's size, which also bounds the row count of a slice.
ROW_BYTES = 64

Batches = Iterator[pa.RecordBatch]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    text: Column | str,
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of whole UTF-8 texts, producing a column with one value per text."""
    return map_arrays(
        to_utf8_bytes(text),
        lambda arrays: map(func, iter_slices(iter_values(arrays), slice_bytes)),
        result_type,
    )


def map_arrays(
    column: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Apply ``func`` to ``column`` as an iterator UDF over each task's Arrow arrays."""

    def evaluate(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(arrays)

    _make_library_importable()
    return F.arrow_udf(evaluate, result_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""
    _make_library_importable()
    return df.mapInArrow(func, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    _make_library_importable()
    return groups.applyInArrow(lambda table: func(table), schema)


def iter_values(arrays: Iterable[pa.Array]) -> Iterator:
    return (value.as_py() for array in arrays for value in array)


def iter_slices(
    texts: Iterable[bytes], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield the texts in order, in non-empty lists of about ``slice_bytes`` bytes."""
    buffer, buffered_bytes = [], 0
    for text in texts:
        buffer.append(text)
        buffered_bytes += len(text) + ROW_BYTES
        if buffered_bytes >= slice_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def to_struct_array(**fields: object) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _make_library_importable() -> None:
    """Add the source checkout to the workers' ``PYTHONPATH``. On a cluster, use ``--py-files``."""
    environment = SparkSession.active().sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
