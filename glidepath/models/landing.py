"""A landing-time model that combines validation, feature encoding and regression in one transformer."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence
from dataclasses import asdict

import numpy as np
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions.categories import lookup_constant, literal_category_index
from glidepath.functions.columns import quoted
from glidepath.models.corrections import Correction, correction_seconds
from glidepath.models.encoder import BatchEncoder, FeatureEncoder, add_features
from glidepath.models.regressors import REGRESSORS, Regressor
from glidepath.operators.columns import add_null_columns, require_columns
from glidepath.operators.evaluation import PREDICTED
from glidepath.plans.guards import (
    PREDICTED_TIME,
    REJECTION_REASON,
    with_validated_prediction,
    with_rejection_reason,
)
from glidepath.plans.scope import AIRPORT
from glidepath.sources.filesystem import Folder

OUTPUT_COLUMNS = (REJECTION_REASON, PREDICTED, PREDICTED_TIME)
NO_MODEL = "no_model"
DESCRIPTION_FILE = "model.json"
CORRECTION_FILE = "correction.npz"


class LandingModel(Model):
    """Predicts landing times for one airport from raw inputs, in batch or streaming mode.

    ``transform`` preserves every row and column, and adds ``predicted_seconds``,
    ``predicted_landing_time`` and ``refusal``, the rejection reason when those are null.
    """

    def __init__(
        self,
        encoder: FeatureEncoder,
        regressor: Regressor,
        correction: Correction | None,
    ):
        super().__init__()
        self.encoder = encoder
        self.regressor = regressor
        self.correction = correction

    @property
    def can_predict(self) -> bool:
        """False if the regressor requires training but had no training rows."""
        return self.correction is not None or self.regressor.learns is None

    @classmethod
    def load_from(cls, folder: Folder) -> LandingModel:
        metadata = folder.read_json(DESCRIPTION_FILE)
        regressor = REGRESSORS[metadata["kind"]](**metadata["settings"])
        correction = None
        if metadata["has_correction"]:
            correction = regressor.learns(
                **np.load(io.BytesIO(folder.read_bytes(CORRECTION_FILE)))
            )
        return cls(FeatureEncoder.from_dict(metadata["encoder"]), regressor, correction)

    def save_to(self, folder: Folder) -> None:
        if self.correction is not None:
            buffer = io.BytesIO()
            np.savez_compressed(buffer, **vars(self.correction))
            folder.write_bytes(CORRECTION_FILE, buffer.getvalue())
        metadata = {
            "kind": self.regressor.kind,
            "settings": asdict(self.regressor),
            "has_correction": self.correction is not None,
            "encoder": self.encoder.to_dict(),
        }
        folder.write_json(DESCRIPTION_FILE, metadata)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _score(dataset, [self] if self.can_predict else [], F.lit(0))


def score_by_airport(df: DataFrame, models: Mapping[str, LandingModel]) -> DataFrame:
    """Score each row with its airport's model, in one pass without a shuffle.

    Rows without a usable model are retained and marked as rejected.
    """
    usable_models = {icao: model for icao, model in models.items() if model.can_predict}
    return _score(
        df,
        list(usable_models.values()),
        literal_category_index(list(usable_models), AIRPORT),
    )


def predict_raw_seconds(
    features_df: DataFrame, models: Sequence[LandingModel], model_idx: Column
) -> Column:
    """Return unvalidated predictions for the output of ``add_features``. ``model_idx`` selects each row's model."""
    offsets = [model.regressor.start for model in models]
    offset = (
        F.expr(offsets[0])
        if len(set(offsets)) == 1
        else F.get(F.expr(f"array({', '.join(offsets)})"), model_idx)
    )
    spec = models[0].encoder.spec
    inputs = [
        F.col(quoted(item.name)).cast("string" if item in spec.encoded() else item.type)
        for item in spec.inputs
    ]
    corrections = [model.correction for model in models]
    encoder = BatchEncoder([model.encoder for model in models])
    return offset + correction_seconds(
        features_df.sparkSession, corrections, model_idx, inputs, encoder.matrix
    )


def _score(
    df: DataFrame, models: Sequence[LandingModel], index_expr: Column
) -> DataFrame:
    if not models:
        rejected_df = df.withColumn(REJECTION_REASON, F.lit(NO_MODEL))
        return add_null_columns(
            rejected_df, {PREDICTED: "double", PREDICTED_TIME: "timestamp_ntz"}
        )
    encoders = [model.encoder for model in models]
    spec = encoders[0].spec
    model_idx = F.col("_model")
    if any(encoder.spec != spec for encoder in encoders):
        raise ValueError(
            "these models were fitted on different input specs; score with them separately"
        )
    require_columns(df, spec.names, "model inputs")

    # Feature preparation fills missing inputs in place, so back up the caller's original columns.
    originals = [quoted(name) for name in df.columns if name not in OUTPUT_COLUMNS]
    inputs_df = df.selectExpr(
        "*", *(f"{name} AS _own{i}" for i, name in enumerate(originals))
    ).withColumn("_model", index_expr)
    runways = lookup_constant(
        [encoder.known_runways for encoder in encoders], "array<string>", model_idx
    )
    validated_df = with_rejection_reason(inputs_df, spec, runways).withColumn(
        REJECTION_REASON,
        F.expr(f"if(_model IS NULL, '{NO_MODEL}', {REJECTION_REASON})"),
    )
    features_df = add_features(validated_df, spec, encoders, model_idx)
    scored_df = with_validated_prediction(
        features_df, predict_raw_seconds(features_df, models, model_idx), spec
    )
    return scored_df.selectExpr(
        *(f"_own{i} AS {name}" for i, name in enumerate(originals)), *OUTPUT_COLUMNS
    )
