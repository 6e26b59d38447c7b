"""Per-airport model training. Each fit is distributed, and airports are trained concurrently."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.categories import literal_category_index
from glidepath.models.corrections import TreeEnsemble
from glidepath.models.encoder import FeatureEncoder, add_features, fit_encoders
from glidepath.models.landing import LandingModel
from glidepath.models.regressors import Regressor
from glidepath.models.search import Trial, assign_folds, cross_validate
from glidepath.plans.guards import is_trainable, with_rejection_reason
from glidepath.plans.scope import AIRPORT, Scope
from glidepath.session import run_concurrently
from glidepath.settings import Parameters
from glidepath.sources.scratch import checkpoint_dataframe, materialize
from glidepath.spec import LABEL

log = logging.getLogger(__name__)

# Each task shuffles one histogram per node being split, regardless of its row count. Beyond SMALL_FIT_TASKS,
# tasks are only added to keep each task's rows and cached cells (rows * terms) within its memory.
SMALL_FIT_TASKS = 4
MAX_CELLS_PER_TASK = 30_000_000

# Reported by every grid search, regardless of the selection metric.
REPORTED_METRICS = ("mean_absolute_error",)


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training metadata. Only a grid search sets ``trials`` and the ``chosen_by`` metric."""

    model: LandingModel
    fitting_rows: int
    seconds: float
    trials: Sequence[Trial] = ()
    chosen_by: str | None = None


def get_fitted_models(fit_results: Mapping[str, FitResult]) -> dict[str, LandingModel]:
    return {icao: fit.model for icao, fit in fit_results.items()}


def fitting_rows(
    df: DataFrame, scope: Scope, parameters: Parameters, *, sampled_only: bool = True
) -> DataFrame:
    """Return the valid rows of the train split, restricted to the training sample if ``sampled_only`` is set."""
    spec = parameters.spec
    train_df = df.filter(
        "split = 'train' AND train_sample" if sampled_only else "split = 'train'"
    )
    validated_df = with_rejection_reason(
        scope.attach(train_df, "known_runways"), spec, "known_runways"
    )
    return validated_df.filter(is_trainable(spec)).select(
        *dict.fromkeys([AIRPORT, "gufi", "ts", *spec.names, LABEL])
    )


class Trainer:
    """Prepares features from the airports' ``fitting_rows`` once, for reuse across any number of models.

    Categories are learned from the same rows unless ``categories_df`` is given. The input is read
    several times and filtered by airport, so it should be materialised and partitioned by airport.
    """

    def __init__(
        self,
        df: DataFrame,
        scope: Scope,
        parameters: Parameters,
        class_lookup: DataFrame,
        categories_df: DataFrame | None = None,
    ):
        self.scope = scope
        self.parameters = parameters
        self.rows = df
        encoder_df = df if categories_df is None else categories_df
        self.encoders, counts = run_concurrently(
            scope.spark,
            lambda: fit_encoders(
                encoder_df,
                scope.airports,
                parameters.spec,
                class_lookup,
                parameters.max_categories,
            ),
            lambda: count_rows_per_airport(df),
        )
        self.row_counts = {icao: counts.get(icao, 0) for icao in self.encoders}
        indexed_df = df.withColumn(
            "_encoder", literal_category_index(list(self.encoders), AIRPORT)
        )
        encoded_df = add_features(
            indexed_df, parameters.spec, list(self.encoders.values()), F.col("_encoder")
        )
        self.features = encoded_df.select(
            AIRPORT, "gufi", "ts", *parameters.spec.features, LABEL
        )

    @classmethod
    def on_sample(
        cls,
        df: DataFrame,
        scope: Scope,
        parameters: Parameters,
        class_lookup: DataFrame,
    ) -> Trainer:
        """Create a trainer from the sampled rows of a training table, reading the table only once."""
        sample_df = materialize(
            fitting_rows(df, scope, parameters), "fitting-rows", [AIRPORT]
        )
        return cls(sample_df, scope, parameters, class_lookup)

    def can_search(self, icao: str) -> bool:
        """Return whether the airport has at least one flight per fold."""
        return self._flight_counts.get(icao, 0) >= self.parameters.folds

    def check_sizes(self, grid: Sequence[Regressor]) -> None:
        """Fail fast, before other fits run, if any airport's ``fit`` is certain to fail the model size check."""
        for icao, row_count in self.row_counts.items():
            if len(grid) > 1 and self.can_search(icao):
                for candidate in grid:
                    candidate.check_size(row_count - row_count // self.parameters.folds)
            elif row_count:
                grid[0].check_size(row_count)

    def fit(
        self,
        icao: str,
        grid: Sequence[Regressor],
        metrics: Sequence[str] = REPORTED_METRICS,
    ) -> FitResult:
        """Fit the candidate with the lowest cross-validated ``search_metric``, breaking ties by grid order.

        With too few flights to cross-validate, logs a warning and fits the first candidate without trials.
        With no training rows, the model rejects every input unless the regressor needs no training.
        """
        start_time = time.monotonic()
        encoder = self.encoders[icao]
        row_count = self.row_counts[icao]
        parameters = self.parameters
        num_folds = parameters.folds
        seed = parameters.seed
        metric = parameters.search_metric
        df = self.features.filter(F.col(AIRPORT) == icao)
        partition_counts = {
            c.kind: num_fit_partitions(row_count, len(encoder.terms), c.rows_per_task)
            for c in grid
        }
        best, trials, correction = grid[0], [], None
        if len(grid) > 1 and self.can_search(icao):
            folds_df = assign_folds(df, num_folds, seed)
            repartitioned_dfs = {
                n: _repartition_for_fit(folds_df, n, encoder)
                for n in set(partition_counts.values())
            }
            cv_dfs = {
                kind: repartitioned_dfs[n] for kind, n in partition_counts.items()
            }
            trials = cross_validate(
                cv_dfs,
                encoder,
                grid,
                list(dict.fromkeys([*metrics, metric])),
                num_folds,
                seed,
            )
            best = min(trials, key=lambda trial: trial.cv_error(metric)).candidate
        elif len(grid) > 1:
            log.warning(
                "%s has fewer flights than the %d folds: not searched, fitting %s",
                icao,
                num_folds,
                best,
            )
        if row_count and best.learns:
            train_df = (
                _repartition_for_fit(df, partition_counts[best.kind], encoder)
                if best.learns is TreeEnsemble
                else df
            )
            correction = best.fit(train_df, encoder, seed)
        elapsed = time.monotonic() - start_time
        log.info("%s: fitted %s on %d rows in %.1f s", icao, best, row_count, elapsed)
        return FitResult(
            LandingModel(encoder, best, correction),
            row_count,
            elapsed,
            trials,
            metric if trials else None,
        )

    @cached_property
    def _flight_counts(self) -> dict[str, int]:
        return count_rows_per_airport(self.rows.select(AIRPORT, "gufi").distinct())


def count_rows_per_airport(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(AIRPORT).count().collect())


def num_fit_partitions(
    row_count: int, num_terms: int, rows_per_task: tuple[int, int]
) -> int:
    """Return the number of partitions to train on.

    MLlib draws bootstrap samples per partition, so the count must depend on the data and never on the cluster.
    """
    min_rows, max_rows = rows_per_task
    parallelism = min(math.ceil(row_count / min_rows), SMALL_FIT_TASKS)
    return max(
        parallelism,
        math.ceil(row_count / max_rows),
        math.ceil(row_count * num_terms / MAX_CELLS_PER_TASK),
        2,
    )


def _repartition_for_fit(
    df: DataFrame, num_partitions: int, encoder: FeatureEncoder
) -> DataFrame:
    """Repartition evenly and sort deterministically, so a retried task draws the same bootstrap sample.

    The result is checkpointed with its feature vectors, which are expensive to build and read several times per fit.
    """
    return checkpoint_dataframe(
        encoder.with_vector(
            df.repartition(num_partitions, "gufi", "ts").sortWithinPartitions(
                "gufi", "ts"
            )
        )
    )
