"""Distributed computation of the mean and covariance of a vector column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import Columns, map_batches, to_padded_matrix

MAX_WIDTH = 1024


@dataclass(frozen=True, eq=False)
class Moments:
    count: int
    mean: np.ndarray
    covariance: np.ndarray


def vector_moments(df: DataFrame, vector_column: str, width: int) -> Moments:
    """Compute the count, mean and covariance of the first ``width`` vector components.

    Shorter vectors are zero-padded, and empty input returns all zeros. Each task emits one matrix of
    partial sums, so the amount of data collected does not grow with the row count.
    """
    if width > MAX_WIDTH:
        raise ValueError(f"moments are summed for at most {MAX_WIDTH} components")

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), to_padded_matrix(batch.column(0), width)]
            )
            sums += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(sums)
        yield [nonzero_indices, sums.ravel()[nonzero_indices]]

    partial_sums = map_batches(
        df.select(F.slice(vector_column, 1, width)),
        sum_products,
        "cell bigint, sum double",
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    sums = np.zeros((width + 1, width + 1))
    sums.flat[totals["cell"].to_numpy()] = totals["sum"].to_numpy()
    means = sums / max(sums[0, 0], 1)
    return Moments(
        int(sums[0, 0]),
        means[0, 1:],
        means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]),
    )
