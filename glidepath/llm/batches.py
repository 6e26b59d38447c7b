"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glidepath.session import shuffle_partitions
from glidepath.sources.scratch import ship_library

# Intermediate arrays use tens of bytes per byte of text. At this size they roughly fit in the CPU cache.
SLICE_BYTES = 1 << 18

Columns = list[pa.Array | np.ndarray | list]


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` with ``mapInArrow``. It must yield each output batch's columns in ``schema`` order."""
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(cols, schema=arrow_schema) for cols in work(batches)
        ),
        spark_schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[Iterator[pa.Table]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but pass one Arrow table per ``key`` value. The caller must bound the group size."""

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy(zero_copy_only=False)
            for start, end in pairwise([*run_starts(keys), len(keys)]):
                yield keys[start], batch[start:end]

    def iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield pa.Table.from_batches([batch for _, batch in group])

    # Set the partition count explicitly so that AQE does not coalesce small but compute-heavy partitions.
    partitioned_df = rows.repartition(
        shuffle_partitions(rows.sparkSession), key
    ).sortWithinPartitions(key)
    return map_batches(
        partitioned_df, lambda batches: work(iter_groups(batches)), schema
    )


def apply_arrow_udf(
    spark: SparkSession,
    work: Callable[..., Columns],
    schema: str,
    *columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``work`` to slices of ``columns`` and return a struct column. The first column must hold the texts."""
    ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_batch(
                pa.RecordBatch.from_struct_array(batch), 0, slice_bytes
            ):
                yield pa.record_batch(
                    work(*batch_slice.columns), schema=arrow_schema
                ).to_struct_array()

    return compute(F.struct(*columns))


def slice_batch(
    batch: pa.RecordBatch, text_col: str | int, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with at most ``slice_bytes`` in ``text_col``, excluding each slice's last row."""
    if len(batch):
        starts = lengths_to_offsets(
            pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise([*run_starts(starts // slice_bytes), len(batch)]):
            yield batch[start:end]


def text_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text_col, F.lit("")).cast("binary")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their n + 1 boundary offsets. Expects no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a matrix, right-padding rows with zeros to ``width``. Expects no nulls."""
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the values between each pair of adjacent offsets. The last offset must equal ``len(values)``."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums
