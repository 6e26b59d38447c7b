"""The baseline that every model must beat: the best estimate, with input and prediction validation applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.times import seconds_between
from glidepath.operators.audits import condition_counts
from glidepath.operators.evaluation import ACTUAL, PREDICTED
from glidepath.plans.guards import (
    PREDICTED_TIME,
    REJECTION_REASON,
    build_input_rules,
    is_trainable,
    is_out_of_range,
    with_validated_prediction,
    with_rejection_reason,
)
from glidepath.plans.scope import Scope
from glidepath.spec import BEST_TIME, ESTIMATE, LABEL, InputSpec

ESTIMATED = "estimate_seconds"


def with_actual_and_estimate(df: DataFrame) -> DataFrame:
    """Add the reference columns for evaluation: the label (null if not yet known) and the best estimate."""
    actual = F.expr(LABEL if LABEL in df.columns else "double(NULL)")
    estimate = (
        F.col(ESTIMATE) if ESTIMATE in df.columns else seconds_between("ts", BEST_TIME)
    )
    return df.withColumns({ACTUAL: actual, ESTIMATED: estimate})


def build_baseline_predictions(
    training_df: DataFrame, scope: Scope, spec: InputSpec
) -> DataFrame:
    """Return each training row's best estimate or its rejection reason. No model fitting is required."""
    checked = with_rejection_reason(
        scope.attach(training_df, "known_runways"), spec, "known_runways"
    )
    scored = with_validated_prediction(
        checked.withColumnRenamed(LABEL, ACTUAL), seconds_between("ts", BEST_TIME), spec
    )
    return scored.select(
        *scope.flight_keys,
        "ts",
        "split",
        ACTUAL,
        REJECTION_REASON,
        PREDICTED,
        PREDICTED_TIME,
    )


def count_by_split(training_df: DataFrame, scope: Scope, spec: InputSpec) -> DataFrame:
    """Count total and usable rows and flights per split. A row is usable if its inputs and label are valid."""
    checked = with_rejection_reason(
        scope.attach(training_df, "known_runways"), spec, "known_runways"
    )
    per_flight_counts = checked.groupBy(*scope.flight_keys, "split").agg(
        F.expr("count(*) AS instants"), F.count_if(is_trainable(spec)).alias("usable")
    )
    return per_flight_counts.groupBy(*scope.keys, "split").agg(
        F.expr("sum(instants) AS row_count"),
        F.expr("count(*) AS flight_count"),
        F.expr("sum(usable) AS usable_rows"),
        F.expr("count_if(usable > 0) AS usable_flights"),
    )


def count_rule_violations(
    training_df: DataFrame, scope: Scope, spec: InputSpec
) -> DataFrame:
    """Count the training rows and flights that violate each rule, evaluating the rules independently."""
    rules = {
        name: rule
        for group in build_input_rules(spec, "known_runways").values()
        for name, rule in group.items()
    }
    rules["label_out_of_range"] = is_out_of_range(LABEL, spec.label_limits)
    rules["estimate_out_of_range"] = is_out_of_range("estimate", spec.label_limits)
    df = scope.attach(training_df, "known_runways").withColumn(
        "estimate", seconds_between("ts", BEST_TIME)
    )
    return condition_counts(df, scope.keys, "gufi", rules).withColumnsRenamed(
        {
            "condition": "rule_name",
            "matching_rows": "failing_rows",
            "matching_entities": "failing_flights",
        }
    )
