"""Lasso regression fitted in a single pass over the data.

Squared error depends on the data only through its second moments. Spark aggregates those, and the
resulting small problem is solved by coordinate descent. MLlib's ``LinearRegression`` uses the same
approach, but its solver stalls before the optimum when unscaled durations are mixed with one-hot features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from glidepath.models.corrections import NO_SLOT, LinearCorrection, as_matrix

MAX_SWEEPS = 100_000
# Coordinate descent stops when a sweep's improvement falls below this fraction of the response variance.
TOLERANCE = 1e-11


@dataclass(frozen=True)
class _Moments:
    """Sparse symmetric second-moment matrix of the constant 1, the terms and the response.

    ``cells`` holds the sorted flat indices of ``values``. Only pairs that co-occur in some row are stored.
    """

    size: int
    cells: np.ndarray
    values: np.ndarray

    def row(self, n: int) -> np.ndarray:
        row_slice = slice(
            *self.cells.searchsorted([n * self.size, (n + 1) * self.size])
        )
        return np.bincount(
            self.cells[row_slice] - n * self.size, self.values[row_slice], self.size
        )


def fit_lasso(df: DataFrame, terms: np.ndarray, alpha: float) -> LinearCorrection:
    """Regress the last column of ``df`` on the ``terms`` of the others. Unobserved categories are dropped.

    Uses cyclic coordinate descent, optimising one coefficient at a time with the others fixed.
    Raises ``ValueError`` if it does not converge within ``MAX_SWEEPS``.
    """
    moments = _second_moments(df, terms)
    means = moments.row(0)[1:]

    def get_covariances(i: int) -> np.ndarray:
        return moments.row(i + 1)[1:] - means[i] * means

    variances = np.array([get_covariances(i)[i] for i in range(len(means))])
    nonconstant_terms = np.flatnonzero(
        (variances > 1e-12 * (variances + means**2))[:-1]
    )
    coefs = np.zeros(len(terms))
    residual_cov = get_covariances(len(terms))
    for _ in range(MAX_SWEEPS):
        improvement = 0.0
        for i in nonconstant_terms:
            partial_residual_cov = residual_cov[i] + variances[i] * coefs[i]
            step = (
                partial_residual_cov - min(max(partial_residual_cov, -alpha), alpha)
            ) / variances[i] - coefs[i]
            if step:
                coefs[i] += step
                residual_cov -= step * get_covariances(i)
                improvement += variances[i] * step**2
        if improvement <= TOLERANCE * abs(variances[-1]):
            break
        # Correlated terms make coordinate steps tiny, so also update the active set jointly until a coefficient hits 0.
        active = np.flatnonzero(coefs)
        active_cov = np.reshape(
            [get_covariances(i) for i in active], (len(active), len(means))
        )
        direction = np.linalg.lstsq(
            active_cov[:, active], residual_cov[active] - alpha * np.sign(coefs[active])
        )[0]
        steps = direction / np.max(-direction / coefs[active], initial=1.0)
        coefs[active] += steps
        residual_cov -= steps @ active_cov
    else:
        raise ValueError(
            f"the lasso has not converged after {MAX_SWEEPS} sweeps; raise alpha"
        )

    residual_weights = np.append(-coefs, 1.0)
    objective = (
        max(residual_weights @ residual_cov, 0.0) / 2 + alpha * np.abs(coefs).sum()
    )
    observed = (terms[:, 1] == NO_SLOT) | (means[:-1] > 0)
    return LinearCorrection(
        terms[observed],
        coefs[observed],
        intercept=residual_weights @ means,
        objective=objective,
    )


def _second_moments(df: DataFrame, terms: np.ndarray) -> _Moments:
    size = len(terms) + 2
    _, first_terms = np.unique(terms[:, 0], return_index=True)
    # For the constant, each feature and the response: the offset of its first term, and whether it is categorical.
    offsets = np.array([0, *first_terms + 1, size - 1])
    is_categorical = np.array([False, *(terms[first_terms, 1] != NO_SLOT), False])
    column_indices = [*terms[first_terms, 0], -1]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.column_stack(
                [np.ones(len(batch)), as_matrix(batch.columns)[:, column_indices]]
            )
            filled = np.nan_to_num(columns)
            term_indices = (offsets + filled * is_categorical).astype(np.int64).T
            values = np.where(is_categorical, ~np.isnan(columns), filled).T
            partial_sums = []
            for i, j in combinations_with_replacement(range(len(offsets)), 2):
                cells, cell_idx = np.unique(
                    term_indices[i] * size + term_indices[j], return_inverse=True
                )
                partial_sums.append(
                    (cells, np.bincount(cell_idx, values[i] * values[j]))
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*partial_sums, strict=True))),
                ["cell", "total"],
            )

    totals_df = (
        df.mapInArrow(compute_partial_sums, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    upper, totals = (column.to_numpy() for column in totals_df.toArrow().columns)
    cells, source_idx = np.unique(
        np.append(upper, upper % size * size + upper // size), return_index=True
    )
    values = totals[source_idx % len(totals)]
    return _Moments(size, cells, values / values[0])
