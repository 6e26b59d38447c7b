"""Feature engineering from the input spec: normalisation, imputation, derived columns and encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions.categories import category_index
from glidepath.functions.columns import as_column
from glidepath.functions.times import seconds_between
from glidepath.operators.columns import normalise_missing
from glidepath.operators.encoding import CategoryVocabulary
from glidepath.plans.aircraft import build_class_vocabulary, with_aircraft_class_index
from glidepath.spec import Encoding, InputSpec

IMPUTED_SUFFIX = "_imputed"


def fill_missing(
    df: DataFrame, spec: InputSpec, *, indicators: bool = False
) -> DataFrame:
    """Convert missing-value markers to null, then impute nulls using each input's fill rule.

    An input filled from another input also picks up that input's imputed values. With ``indicators``,
    an ``<input>_imputed`` column flags the values that were missing.
    """
    df = normalise_missing(df, spec.names)
    imputed_cols: dict[str, Column] = {}
    for field in spec.fill_order():
        fallbacks = (
            [imputed_cols.get(field.fill_from, field.fill_from)]
            if field.fill_from
            else []
        )
        if field.fill_value is not None:
            fallbacks.append(F.lit(field.fill_value))
        if fallbacks:
            imputed_cols[field.name] = F.coalesce(field.name, *fallbacks)
    indicator_cols = (
        {name + IMPUTED_SUFFIX: F.isnull(name) for name in imputed_cols}
        if indicators
        else {}
    )
    return df.withColumns(imputed_cols | indicator_cols)


def add_durations(df: DataFrame, spec: InputSpec) -> DataFrame:
    return df.withColumns(
        {
            duration.name: seconds_between(duration.start, duration.end)
            for duration in spec.durations
        }
    )


def build_feature_table(
    df: DataFrame,
    train_df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    spec: InputSpec,
    class_lookup: DataFrame,
) -> DataFrame:
    """Return the ``identity`` columns and the spec's features for all airports, identified by ``keys``.

    ``df`` must contain the raw inputs and each airport's ``known_runways``. Learned vocabularies are
    fitted on ``train_df`` only, so test data cannot leak into the encoding.
    """
    features = add_durations(fill_missing(df, spec), spec).withColumns(
        {
            field.slot: category_index(as_column("known_runways"), field.name)
            for field in spec.encoded(Encoding.KNOWN_RUNWAYS)
        }
    )
    learned_fields = spec.encoded(Encoding.LEARNED)
    if learned_fields:
        vocabulary = CategoryVocabulary(
            fill_missing(train_df, spec), keys, [field.name for field in learned_fields]
        )
        for field in learned_fields:
            features = vocabulary.add_slot(features, field.name, field.slot)
    for field in spec.encoded(Encoding.AIRCRAFT_CLASS):
        features = with_aircraft_class_index(
            features,
            field.name,
            class_lookup,
            build_class_vocabulary(class_lookup),
            field.slot,
        )
        features = features.drop("category")
    return features.select(*identity, *spec.features)
