"""Model selection and hyperparameter tuning by cross-validation."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.draws import uniform_draw
from glidepath.models.corrections import Correction, as_matrix, broadcast
from glidepath.models.encoder import FeatureEncoder
from glidepath.models.regressors import Regressor
from glidepath.operators.evaluation import ACTUAL, PREDICTED, compute_error_metrics
from glidepath.operators.joins import lookup_join
from glidepath.operators.ordered import number_rows
from glidepath.session import map_concurrently
from glidepath.sources.filesystem import Folder
from glidepath.sources.scratch import get_shared_folder
from glidepath.spec import LABEL

FOLD_ASSIGNMENT_BUCKETS = 4096


@dataclass(frozen=True)
class Trial:
    """A candidate and its per-fold validation errors for each metric."""

    candidate: Regressor
    fold_errors: Mapping[str, tuple[float, ...]]

    def cv_error(self, metric: str) -> float:
        return fmean(self.fold_errors[metric])


def assign_folds(df: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add a ``fold`` column, assigning flights round-robin in random order.

    Rows from the same flight have correlated errors, so they must stay in the same fold.
    """
    rand = uniform_draw(seed, "fold", "gufi")
    flights_df = number_rows(
        df.select("gufi").distinct(),
        [],
        [rand, "gufi"],
        [F.floor(rand * FOLD_ASSIGNMENT_BUCKETS)],
        "fold",
    )
    return lookup_join(
        df,
        flights_df.withColumn("fold", F.pmod("fold", num_folds)),
        ["gufi"],
        spread_by="ts",
    )


def cross_validate(
    dfs_by_kind: Mapping[str, DataFrame],
    encoder: FeatureEncoder,
    grid: Sequence[Regressor],
    metrics: Sequence[str],
    num_folds: int,
    seed: int,
) -> list[Trial]:
    """Evaluate every candidate on the same folds, which must be non-empty. No predictions are rejected here.

    ``dfs_by_kind`` holds the output of ``assign_folds``, partitioned to suit each model type in the grid.
    Candidates that are submodels of the same model share a single fit and a single broadcast.
    """
    spark = dfs_by_kind[grid[0].kind].sparkSession
    groups: dict[Regressor, list[int]] = {}
    for index, candidate in enumerate(grid):
        same_kind = [other for other in grid if other.kind == candidate.kind]
        groups.setdefault(candidate.fitted_through(same_kind), []).append(index)

    with Folder(spark, get_shared_folder(spark)).passing_folder("held-out") as temp_dir:

        def fit_and_score_fold(task: tuple[int, Regressor]) -> str:
            fold, regressor = task
            df = dfs_by_kind[regressor.kind]
            indices = groups[regressor]
            path = f"{temp_dir}/{fold}-{groups[regressor][0]}"
            model = regressor.fit(df.filter(f"fold <> {fold}"), encoder, seed)
            with _candidate_corrections(
                spark, model, [grid[i] for i in indices], encoder.spec.features
            ) as corrections:
                validation_df = df.filter(f"fold = {fold}").withColumn(
                    "_seconds", corrections
                )
                validation_df.select(
                    "*", F.explode(F.map_from_arrays(F.lit(indices), "_seconds"))
                ).selectExpr(
                    "key AS candidate",
                    "fold",
                    f"{LABEL} AS {ACTUAL}",
                    f"{regressor.start} + value AS {PREDICTED}",
                ).write.parquet(
                    path
                )
            return path

        scored_df = spark.read.parquet(
            *map_concurrently(
                spark, fit_and_score_fold, product(range(num_folds), groups)
            )
        )
        errors = {
            row[:2]: row
            for row in compute_error_metrics(
                scored_df, ["candidate", "fold"], (), metrics
            ).collect()
        }
    return [
        Trial(
            candidate,
            {
                name: tuple(errors[index, fold][name] for fold in range(num_folds))
                for name in metrics
            },
        )
        for index, candidate in enumerate(grid)
    ]


@contextmanager
def _candidate_corrections(
    spark: SparkSession,
    whole: Correction | None,
    candidates: Sequence[Regressor],
    features: Sequence[str],
) -> Iterator[Column]:
    """Yield an array column with each candidate's correction.

    Tasks extract the submodels from a broadcast of the full model, ``whole``. The broadcast is destroyed on exit.
    """
    if whole is None:
        yield F.lit([0.0] * len(candidates))
        return
    model_bc = broadcast(spark, whole)

    @F.arrow_udf("array<double>")
    def predict_corrections(*columns: pa.Array) -> pa.Array:
        batch = as_matrix(columns)
        corrections = np.column_stack(
            [
                candidate.part_of(model_bc.value).predict(batch)
                for candidate in candidates
            ]
        )
        return pa.FixedSizeListArray.from_arrays(
            corrections.ravel(), len(candidates)
        ).cast(pa.list_(pa.float64()))

    try:
        yield predict_corrections(*features)
    finally:
        model_bc.destroy()
