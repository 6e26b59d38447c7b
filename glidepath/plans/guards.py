"""Validation rules for rejecting predictions. Input rules apply to raw values, before imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import (
    ColumnOrName,
    all_not_null,
    any_of,
    as_column,
    quoted,
)
from glidepath.functions.times import add_seconds
from glidepath.operators.columns import require_columns
from glidepath.operators.evaluation import PREDICTED
from glidepath.spec import LABEL, NUMBER, Encoding, Input, InputSpec

REJECTION_REASON = "refusal"
PREDICTED_TIME = "predicted_landing_time"


def is_missing(field: Input) -> Column:
    name = quoted(field.name)
    return F.expr(
        f"{name} IS NULL OR isnan({name})"
        if field.type == NUMBER
        else f"{name} IS NULL"
    )


def is_out_of_range(value: ColumnOrName, limits: tuple[float, float]) -> Column:
    """Check whether a number is outside the inclusive ``limits``. Null and NaN evaluate to false."""
    return F.coalesce(
        ~F.isnan(value) & ~as_column(value).between(*limits), F.lit(False)
    )


def is_unknown_runway(runway_col: str, known_runways: ColumnOrName) -> Column:
    return all_not_null(runway_col) & ~F.array_contains(
        known_runways, as_column(runway_col)
    )


def build_value_rules(field: Input) -> dict[str, Column]:
    """Build an input's range and allowed-value rules. Each is true when a non-missing value violates it."""
    constraints = {}
    if field.limits:
        constraints["out_of_range"] = as_column(field.name).between(*field.limits)
    if field.allowed:
        constraints["not_allowed"] = as_column(field.name).isin(*field.allowed)
    return {
        f"{field.short_name}_{name}": ~is_missing(field) & ~is_valid
        for name, is_valid in constraints.items()
    }


def build_input_rules(
    spec: InputSpec, known_runways: ColumnOrName
) -> dict[str, dict[str, Column]]:
    """Build the spec's rules, keyed by rejection reason and then by rule name. Each is true when violated."""
    runway_fields = spec.encoded(Encoding.KNOWN_RUNWAYS)
    return {
        "missing_core": {
            "missing_core": any_of(
                is_missing(field) for field in spec.inputs if field.core
            )
        },
        "unknown_runway": {
            f"unknown_{field.short_name}": is_unknown_runway(field.name, known_runways)
            for field in runway_fields
        },
        "invalid_input": {
            name: rule
            for field in spec.inputs
            for name, rule in build_value_rules(field).items()
        },
    }


def with_rejection_reason(
    df: DataFrame, spec: InputSpec, known_runways: ColumnOrName
) -> DataFrame:
    """Add the first rejection reason that applies to each row, or null if its inputs are valid."""
    require_columns(df, spec.core_names, "core inputs")
    reasons = [
        F.when(any_of(rules.values()), reason)
        for reason, rules in build_input_rules(spec, known_runways).items()
        if rules
    ]
    return df.withColumn(REJECTION_REASON, F.coalesce(*reasons))


def is_trainable(spec: InputSpec) -> Column:
    """Check that both the inputs and the label are valid. Expects labelled rows from ``with_rejection_reason``."""
    return F.isnull(REJECTION_REASON) & F.col(LABEL).between(*spec.label_limits)


def with_validated_prediction(
    df: DataFrame, predicted_seconds: Column, spec: InputSpec
) -> DataFrame:
    """Add the prediction, in seconds and as a timestamp, to rows from ``with_rejection_reason``.

    Predictions outside the label limits are also rejected. Rejected rows are kept with a null prediction.
    """
    out_of_range = F.when(is_out_of_range(PREDICTED, spec.label_limits), "out_of_range")
    return (
        df.withColumn(PREDICTED, predicted_seconds)
        .withColumn(REJECTION_REASON, F.coalesce(REJECTION_REASON, out_of_range))
        .withColumn(
            PREDICTED,
            F.expr(f"CASE WHEN {REJECTION_REASON} IS NULL THEN {PREDICTED} END"),
        )
        .withColumn(PREDICTED_TIME, add_seconds("ts", as_column(PREDICTED)))
    )


def has_core_inputs(df: DataFrame, spec: InputSpec) -> Column:
    """Return a predicate for rows with no missing core inputs. Raises if ``df`` lacks a core column."""
    require_columns(df, spec.core_names, "core inputs")
    return ~any_of(is_missing(field) for field in spec.inputs if field.core)


def with_failed_fields(df: DataFrame, spec: InputSpec) -> DataFrame:
    """Add ``is_valid`` and ``failed_fields``, which lists missing core inputs and inputs that violate a rule."""
    failures = []
    for field in spec.inputs:
        checks = [is_missing(field)] if field.core else []
        failures.append(
            F.when(
                any_of([*checks, *build_value_rules(field).values()]), field.short_name
            )
        )
    validated = df.withColumn("failed_fields", F.concat_ws(",", *failures))
    return validated.withColumn("is_valid", F.expr("failed_fields = ''"))
