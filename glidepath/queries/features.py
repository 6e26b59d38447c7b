"""Feature engineering queries: the individual transformations and the full feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.categories import category_index
from glidepath.functions.missing import blank_to_null
from glidepath.functions.times import seconds_between
from glidepath.operators.audits import column_profile, condition_counts
from glidepath.operators.drift import log2_bin, compute_drift_by_period
from glidepath.operators.encoding import CategoryVocabulary, add_group_mean
from glidepath.operators.joins import lookup_join
from glidepath.plans.aircraft import (
    class_lookup,
    build_class_vocabulary,
    with_aircraft_class_index,
)
from glidepath.plans.extracts import DESTINATION
from glidepath.plans.features import (
    IMPUTED_SUFFIX,
    add_durations,
    build_feature_table,
    fill_missing,
)
from glidepath.plans.flights import (
    SUMMARY_TIME,
    filter_before_cutoff,
    get_first_landing_reports,
    split_at_cutoff,
)
from glidepath.plans.run import Run
from glidepath.plans.scope import AIRPORT, INSTANT
from glidepath.sources.scratch import materialize
from glidepath.sources.tables import Sources
from glidepath.spec import LANDING_SPEC, LANDING_TIME, UNKNOWN, Encoding

DEPARTURE_TIMES = (
    "departure_runway_actual_time",
    "departure_stand_actual_time",
    "departure_stand_initial_time",
    "departure_runway_scheduled_time",
)


def impute_departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each summary's missing departure times from related timestamps using the spec's rules."""
    run = Run.open(spark, data_dir)
    summaries = lookup_join(
        run.extract("flight_summary"),
        run.extract("first_tracked"),
        run.scope.flight_keys,
        "left",
    )
    times_df = summaries.select(
        AIRPORT, "record_id", "gufi", "time_first_tracked", *DEPARTURE_TIMES
    )
    return fill_missing(times_df, run.parameters.spec.restricted_to(times_df.columns))


def imputed_input_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows and flights with imputed values for each input. A spike indicates a feed outage."""
    run = Run.open(spark, data_dir)
    imputed_df = fill_missing(
        run.training_table(), run.parameters.spec, indicators=True
    )
    flags = {
        name.removesuffix(IMPUTED_SUFFIX): F.col(name)
        for name in imputed_df.columns
        if name.endswith(IMPUTED_SUFFIX)
    }
    return condition_counts(imputed_df, [AIRPORT], "gufi", flags).selectExpr(
        AIRPORT,
        "condition AS input_name",
        "row_count",
        "matching_rows AS imputed_rows",
        "100 * matching_rows / row_count AS percent_imputed",
        "matching_entities AS imputed_flights",
    )


def onehot_learned_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each summary's carrier using the carriers seen at its airport before the cutoff."""
    run = Run.open(spark, data_dir)
    summaries = run.scope.locate(run.sources.table("flight_summaries"), DESTINATION)
    df = summaries.withColumn("category", _fill_unknown("major_carrier"))
    vocabulary = CategoryVocabulary(
        filter_before_cutoff(df, run.scope, SUMMARY_TIME), [AIRPORT], ["category"]
    )
    encoded_df = vocabulary.add_width(
        vocabulary.add_slot(df, "category", "slot"), "category", "width"
    )
    return encoded_df.select(AIRPORT, "record_id", "gufi", "category", "slot", "width")


def onehot_known_runways(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each metered runway using its airport's fixed list of runways."""
    run = Run.open(spark, data_dir)
    metering_df = run.extract("metering_feed").withColumn(
        "category", _fill_unknown("arrival_runway")
    )
    df = run.scope.attach(metering_df, "known_runways")
    index = category_index("known_runways", "category")
    width = F.size("known_runways")
    return df.select(
        AIRPORT,
        "record_id",
        "gufi",
        "ts",
        "category",
        index.alias("slot"),
        width.alias("width"),
    )


def onehot_aircraft_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each summary's aircraft class using all classes in the lookup table."""
    sources = Sources(spark, data_dir)
    lookup = class_lookup(sources.table("aircraft_classes"))
    vocabulary = build_class_vocabulary(lookup)
    df = sources.table("flight_summaries").withColumn(
        "aircraft_type", _fill_unknown("aircraft_type")
    )
    encoded_df = vocabulary.add_width(
        with_aircraft_class_index(df, "aircraft_type", lookup, vocabulary, "slot"),
        "category",
        "width",
    )
    return encoded_df.select(
        "record_id", "gufi", "aircraft_type", "category", "slot", "width"
    )


def duration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spec's duration features for each training row after imputing missing timestamps."""
    run = Run.open(spark, data_dir)
    spec = run.parameters.spec
    return add_durations(fill_missing(run.training_table(), spec), spec).select(
        *INSTANT, *spec.numeric_features
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each duration feature per airport: counts, missing values, range and mean."""
    return column_profile(
        duration_features(spark, data_dir), [AIRPORT], LANDING_SPEC.numeric_features
    )


def input_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure input drift per UTC landing day against the data before the test cutoff, to help decide when to retrain.

    Covers the learned categories and the durations, which are binned by minutes on a log2 scale.
    """
    run = Run.open(spark, data_dir)
    spec = run.parameters.spec
    category_columns = [field.name for field in spec.encoded(Encoding.LEARNED)]
    features_df = add_durations(
        fill_missing(split_at_cutoff(run.training_table(), run.scope), spec), spec
    )
    binned_df = features_df.select(
        AIRPORT,
        F.col(LANDING_TIME).cast("date").alias("landing_date"),
        F.expr("split = 'train' AS known"),
        *(log2_bin(name, 60).alias(name) for name in spec.numeric_features),
        *(_fill_unknown(name).alias(name) for name in category_columns),
    )
    return compute_drift_by_period(
        binned_df,
        [AIRPORT],
        "landing_date",
        "known",
        [*spec.numeric_features, *category_columns],
    )


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the keys and features of each training row, with categories learned before the test cutoff."""
    run = Run.open(spark, data_dir)
    spec, scope = run.parameters.spec, run.scope
    inputs_df = materialize(
        run.training_table().select(AIRPORT, "gufi", *spec.names, LANDING_TIME),
        "inputs",
    )
    enriched_df = scope.attach(inputs_df, "known_runways")
    return build_feature_table(
        enriched_df,
        filter_before_cutoff(inputs_df, scope),
        scope.keys,
        INSTANT,
        spec,
        run.class_lookup(),
    )


def ramp_taxi_mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-encode each flight's (runway, stand) pair using ramp taxi times from before the test cutoff."""
    run = Run.open(spark, data_dir)
    group_columns = ["arrival_runway_actual", "arrival_stand_actual"]
    taxi_seconds = seconds_between(
        "arrival_movement_area_actual_time", "arrival_stand_actual_time"
    ).alias("ramp_taxi_seconds")
    flights = get_first_landing_reports(
        run.extract("flight_summary"), run.scope
    ).select(AIRPORT, "gufi", *group_columns, taxi_seconds, SUMMARY_TIME)
    training_df = filter_before_cutoff(flights, run.scope, SUMMARY_TIME)
    encoded_df = add_group_mean(
        flights,
        training_df,
        [AIRPORT],
        group_columns,
        "ramp_taxi_seconds",
        "avg_ramp_taxi_time",
    )
    return encoded_df.drop(SUMMARY_TIME)


def _fill_unknown(column: str) -> Column:
    return F.coalesce(blank_to_null(column), F.lit(UNKNOWN))
