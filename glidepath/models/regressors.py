"""Regressor types, each defining its hyperparameters and how to fit it on a DataFrame."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from itertools import product
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import quoted
from glidepath.models.corrections import Correction, LinearCorrection, TreeEnsemble
from glidepath.models.encoder import VECTOR_COLUMN, FeatureEncoder
from glidepath.models.ensembles import (
    GBTRegressor,
    RandomForestRegressor,
    estimate_max_nodes,
    room_to_grow,
    extract_trees,
)
from glidepath.models.lasso import fit_lasso
from glidepath.sources.scratch import checkpoint_dataframe
from glidepath.spec import ESTIMATE, LABEL


@dataclass(frozen=True)
class Regressor(ABC):
    """Base regressor. ``residual_of`` names the feature used as the base prediction; if empty, the base is 0."""

    kind: ClassVar[str]
    learns: ClassVar[type[Correction] | None] = None
    # For tree training: the minimum row count that justifies a task, and the maximum a task should hold.
    rows_per_task: ClassVar[tuple[int, int]] = (1_000, 50_000)

    residual_of: str = ESTIMATE

    @property
    def start(self) -> str:
        """SQL expression for the base prediction, in seconds, to which the learned correction is added."""
        return quoted(self.residual_of) if self.residual_of else "0D"

    @abstractmethod
    def fit(
        self, df: DataFrame, encoder: FeatureEncoder, seed: int
    ) -> Correction | None:
        """Fit on a non-empty DataFrame containing the encoder's features and the label."""

    def check_size(self, row_count: int) -> None:
        """Raise if ``fit`` would reject a training set of this size."""
        return None

    def fitted_through(self, grid: Sequence[Self]) -> Self:
        """Return the regressor to fit so that this candidate can be extracted as a submodel.

        It covers as many candidates in ``grid`` as possible. All of them must be of the same model type.
        """
        return self

    def part_of(self, correction: Correction) -> Correction:
        """Extract this candidate's submodel from the model trained by its ``fitted_through`` regressor."""
        return correction

    def _residuals(self, df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
        return encoder.with_vector(df).selectExpr(
            f"{VECTOR_COLUMN} AS features", f"{LABEL} - {self.start} AS label"
        )


@dataclass(frozen=True)
class Passthrough(Regressor):
    """Baseline model that returns the base prediction without a correction."""

    kind = "passthrough"

    def fit(self, df: DataFrame, encoder: FeatureEncoder, seed: int) -> None:
        return None


@dataclass(frozen=True)
class Forest(Regressor):
    """A random forest. ``max_features`` is per split: ``sqrt``, ``all`` or a fraction such as ``"0.3"``.

    Trees are independent and built top-down, so a large forest can be pruned to any smaller or shallower
    one. Pruning implements ``min_split_rows``, which MLlib lacks, and avoids most fits in a grid search.
    """

    kind = "forest"
    learns = TreeEnsemble

    trees: int = 300
    max_features: str = "sqrt"
    min_leaf_rows: int = 20
    min_split_rows: int = 2
    max_depth: int = 8

    def fit(self, df: DataFrame, encoder: FeatureEncoder, seed: int) -> TreeEnsemble:
        estimator = RandomForestRegressor(
            numTrees=self.trees,
            featureSubsetStrategy=self.max_features,
            minInstancesPerNode=self.min_leaf_rows,
            maxDepth=self.max_depth,
            cacheNodeIds=True,
            seed=seed,
        )
        with room_to_grow(df, self.trees, self.max_depth, self.min_leaf_rows):
            model = estimator.fit(self._residuals(df, encoder))
            return self.part_of(
                extract_trees(
                    df.sparkSession, model, [1 / self.trees] * self.trees, encoder.terms
                )
            )

    def check_size(self, row_count: int) -> None:
        estimate_max_nodes(row_count, self.trees, self.max_depth, self.min_leaf_rows)

    def fitted_through(self, grid: Sequence[Self]) -> Self:
        group_key = (self.residual_of, self.max_features, self.min_leaf_rows)
        group = [
            other
            for other in grid
            if (other.residual_of, other.max_features, other.min_leaf_rows) == group_key
        ]
        return replace(
            self,
            trees=max(other.trees for other in group),
            max_depth=max(other.max_depth for other in group),
            min_split_rows=min(other.min_split_rows for other in group),
        )

    def part_of(self, correction: TreeEnsemble) -> TreeEnsemble:
        return correction.cut(
            self.trees,
            self.max_depth,
            self.min_split_rows,
            len(correction.roots) / self.trees,
        )


@dataclass(frozen=True)
class BoostedTrees(Regressor):
    """Gradient-boosted trees. ``loss`` is either ``absolute`` (robust to outliers) or ``squared``."""

    kind = "boosted"
    learns = TreeEnsemble
    # Each level of each tree runs as a job with little work per row, so overhead dominates small tasks.
    rows_per_task = (50_000, 150_000)

    rounds: int = 300
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf_rows: int = 5
    min_gain: float = 0.0
    max_features: str = "all"
    loss: str = "absolute"

    def fit(self, df: DataFrame, encoder: FeatureEncoder, seed: int) -> TreeEnsemble:
        # With absolute loss, an MLlib tree changes a prediction by at most the learning rate, so
        # scale the residuals by half their interquartile range.
        residuals_df = self._residuals(df, encoder)
        q1, q3 = residuals_df.approxQuantile("label", [0.25, 0.75], 0.001)
        scale = max((q3 - q1) / 2, 1.0)
        estimator = GBTRegressor(
            lossType=self.loss,
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain,
            featureSubsetStrategy=self.max_features,
            seed=seed,
        )
        with room_to_grow(df, self.rounds, self.max_depth, self.min_leaf_rows):
            # Checkpoint to truncate the lineage, which is otherwise sent with every task at every tree level.
            model = estimator.fit(
                checkpoint_dataframe(
                    residuals_df.withColumn("label", F.col("label") / scale)
                )
            )
            return extract_trees(
                df.sparkSession,
                model,
                [weight * scale for weight in model.treeWeights],
                encoder.terms,
            )

    def check_size(self, row_count: int) -> None:
        estimate_max_nodes(row_count, self.rounds, self.max_depth, self.min_leaf_rows)

    def fitted_through(self, grid: Sequence[Self]) -> Self:
        """Return the otherwise identical candidate with the most rounds; shorter ensembles are prefixes of it."""
        return replace(
            self,
            rounds=max(
                other.rounds
                for other in grid
                if replace(other, rounds=self.rounds) == self
            ),
        )

    def part_of(self, correction: TreeEnsemble) -> TreeEnsemble:
        return correction.cut(self.rounds, self.max_depth)


@dataclass(frozen=True)
class Lasso(Regressor):
    """Minimises half the mean squared error plus ``alpha`` times the L1 norm of the unscaled coefficients."""

    kind = "lasso"
    learns = LinearCorrection

    alpha: float = 5.0

    def fit(
        self, df: DataFrame, encoder: FeatureEncoder, seed: int
    ) -> LinearCorrection:
        residuals_df = df.selectExpr(
            *map(quoted, encoder.spec.features), f"{LABEL} - {self.start} AS residual"
        )
        return fit_lasso(residuals_df, encoder.terms, self.alpha)


REGRESSORS: dict[str, type[Regressor]] = {
    cls.kind: cls for cls in (Passthrough, Forest, BoostedTrees, Lasso)
}


def expand_param_grid(name: str, settings: Mapping[str, Any]) -> list[Regressor]:
    """Return one regressor of the named type for each distinct combination of the list-valued settings."""
    if name not in REGRESSORS:
        raise ValueError(f"unknown model: {name}; choose from {', '.join(REGRESSORS)}")
    unknown_settings = sorted(
        set(settings) - {field.name for field in fields(REGRESSORS[name])}
    )
    if unknown_settings:
        raise ValueError(
            f"unknown setting of model {name}: {', '.join(unknown_settings)}"
        )
    choices = [
        value if isinstance(value, list | tuple) else [value]
        for value in settings.values()
    ]
    if not all(choices):
        raise ValueError(f"model {name} has a setting with no values")
    grid = (
        REGRESSORS[name](**dict(zip(settings, values, strict=True)))
        for values in product(*choices)
    )
    return list(dict.fromkeys(grid))
