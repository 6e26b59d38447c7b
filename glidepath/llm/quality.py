"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Good and poor documents are each modelled as a multivariate Gaussian over their text statistics.
Poor texts deviate in many directions, so the classes are separated by their difference in covariance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import (
    Columns,
    apply_arrow_udf,
    map_batches,
    matrix_to_list_array,
    to_padded_matrix,
    text_bytes,
)
from glidepath.llm.moments import Moments, vector_moments
from glidepath.llm.text_statistics import STATISTICS, text_statistics
from glidepath.operators.joins import lookup_join
from glidepath.sources.scratch import workspace

# Added to every variance to keep the covariance invertible when a feature is constant in the training data.
MIN_VARIANCE = 1e-4


@dataclass(frozen=True, eq=False)
class Gaussian:
    """The distribution of one class: its training row count, mean and covariance Cholesky factor."""

    count: int
    mean: np.ndarray
    cholesky: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.cholesky).T

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return log(count * density), up to an additive constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self._whitening).sum(
            axis=1
        )
        return (
            math.log(self.count)
            - np.log(self.cholesky.diagonal()).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class, or its smoothed prior if either class is empty."""
        if not self.poor.count or not self.good.count:
            return np.full(
                len(features),
                (self.good.count + 1) / (self.good.count + self.poor.count + 2),
            )
        log_odds = self.good.log_weight(features) - self.poor.log_weight(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics`` vector, the only columns needed for fitting and scoring.

    Null text is treated as empty and still yields finite statistics. Texts are never truncated.
    Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    result = apply_arrow_udf(
        docs.sparkSession, _compute_statistics, "statistics array<double>", text_bytes()
    )
    return docs.select("doc_id", result["statistics"].alias("statistics"))


def fit_quality(
    features: DataFrame, labels: DataFrame, pooling: float = 0.8, shrinkage: float = 0.1
) -> QualityModel:
    """Fit a model on all ``document_statistics`` rows that have a match in ``labels`` (``doc_id``, ``quality``).

    Each class covariance is blended with the pooled covariance by the weight ``pooling``, then shrunk
    towards its own diagonal by ``shrinkage``. Labels with a null id or a quality other than 0 or 1 are
    dropped. Labels are deduplicated, and a document with conflicting labels counts in both classes.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie in [0, 1]")
    doc_id = F.col("doc_id").cast(features.schema["doc_id"].dataType)
    valid_labels = (
        labels.filter("quality IN (0, 1)").select(doc_id, "quality").distinct()
    )
    with workspace(features.sparkSession, "quality") as store:
        labelled = store(
            lookup_join(
                features.select("doc_id", "statistics"), valid_labels, ["doc_id"]
            )
        )
        class_moments = [
            vector_moments(
                labelled.filter(f"quality = {n}"), "statistics", len(STATISTICS)
            )
            for n in (0, 1)
        ]
    pooled_cov = sum(m.count * m.covariance for m in class_moments) / max(
        sum(m.count for m in class_moments), 1
    )

    def fit_gaussian(moments: Moments) -> Gaussian:
        blended_cov = (1 - pooling) * moments.covariance + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * blended_cov.diagonal() + MIN_VARIANCE
        )
        return Gaussian(moments.count, moments.mean, np.linalg.cholesky(shrunk_cov))

    return QualityModel(*map(fit_gaussian, class_moments))


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 (poor) to 1 (good) for each ``document_statistics`` row.

    Identical texts get identical scores, and empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield [
                batch["doc_id"],
                model.scores(to_padded_matrix(batch["statistics"], len(STATISTICS))),
            ]

    schema = f"doc_id {features.schema['doc_id'].dataType.simpleString()}, score double"
    return map_batches(features.select("doc_id", "statistics"), score_batches, schema)


def _compute_statistics(texts: pa.Array) -> Columns:
    return [matrix_to_list_array(text_statistics(texts))]
