"""Compare each deterministic query with its reference SQL implementation."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from glidepath.jobs import (
    engineer,
    engineer_sql,
    extract,
    extract_sql,
    incremental,
    incremental_sql,
)
from glidepath.operators.evaluation import ERROR_QUANTILES
from glidepath.queries import (
    cleaning,
    cleaning_sql,
    days,
    days_sql,
    errors,
    errors_sql,
    extracts,
    extracts_sql,
    features,
    features_sql,
    runways,
    runways_sql,
    streams,
    streams_sql,
    timelines,
    timelines_sql,
)
from tests.support import assert_same_rows, physical_plan, run_sql

REFERENCE_SQL = {
    engineer.aircraft_class_lookup: engineer_sql.CLASS_LOOKUP,
    engineer.build_flight_table: engineer_sql.FLIGHT_TABLE,
    extract.extract_and_save_all: extract_sql.INVENTORY,
    extract.extract_in_batches: extract_sql.BATCH_INVENTORY,
    extract.load_typed_csv: extract_sql.ALL_FLIGHT_MESSAGES,
    incremental.versioned_extract_store: incremental_sql.LOADED_VERSIONS,
    incremental.backfill_operational_days: incremental_sql.BACKFILLED_DAYS,
    cleaning.source_table_profile: cleaning_sql.TABLE_PROFILES,
    cleaning.sort_messages_by_flight: cleaning_sql.NUMBERED_MESSAGES,
    cleaning.drop_repeated_summaries: cleaning_sql.DISTINCT_SUMMARIES,
    cleaning.one_summary_per_flight: cleaning_sql.SUMMARIES_BY_POLICY,
    cleaning.column_minima_per_flight: cleaning_sql.TRACK_MINIMA,
    cleaning.first_valid_schedule: cleaning_sql.FIRST_GATE_TIMES,
    cleaning.join_summaries_to_landings: cleaning_sql.SUMMARIES_WITH_LANDINGS,
    cleaning.flight_filter_attrition: cleaning_sql.FLIGHT_ATTRITION,
    cleaning.drop_missing_core_inputs: cleaning_sql.ROWS_WITH_CORE_INPUTS,
    cleaning.validate_track_ranges: cleaning_sql.TRACK_VALIDITY,
    cleaning.normalise_missing_values: cleaning_sql.NORMALISED_POSITIONS,
    days.operational_landing_date: days_sql.LANDING_DATES,
    days.split_days_at_random: days_sql.RANDOM_DAY_SPLIT,
    days.split_by_cutoff: days_sql.CUTOFF_SPLIT,
    days.departure_compliance_by_day: days_sql.DAILY_DELAYS,
    errors.baseline_predictions: errors_sql.BASELINE_PREDICTIONS,
    errors.prediction_guard_report: errors_sql.BROKEN_RULES,
    errors.training_split_counts: errors_sql.SPLIT_COUNTS,
    errors.baseline_metrics_by_split: errors_sql.BASELINE_METRICS,
    errors.baseline_lookahead_report: errors_sql.BASELINE_ERROR_BY_LOOKAHEAD,
    errors.feed_error_metrics: errors_sql.FEED_METRICS,
    errors.feed_error_by_lookahead: errors_sql.FEED_ERROR_BY_LOOKAHEAD,
    errors.percent_within_by_lookahead: errors_sql.WITHIN_BY_LOOKAHEAD,
    errors.actual_vs_predicted_density: errors_sql.MINUTE_DENSITY,
    extracts.extract_metering_feed: extracts_sql.METERING_FEED,
    extracts.extract_track_feed: extracts_sql.TRACK_FEED,
    extracts.extract_flow_estimates: extracts_sql.FLOW_ESTIMATES,
    extracts.extract_flight_summary: extracts_sql.FLIGHT_SUMMARY,
    extracts.extract_first_tracked: extracts_sql.FIRST_TRACKED,
    extracts.extract_surveillance_landings: extracts_sql.SURVEILLANCE_LANDINGS,
    extracts.extract_landing_position: extracts_sql.LANDING_POSITION,
    extracts.extract_first_schedule: extracts_sql.FIRST_SCHEDULE,
    extracts.extract_route_history: extracts_sql.ROUTE_HISTORY,
    extracts.extract_airport_configs: extracts_sql.AIRPORT_CONFIGS,
    extracts.extract_with_stored_query: extracts_sql.METERING_FEED,
    extracts.extract_in_day_chunks: extracts_sql.FIRST_TRACKED_BY_DAY,
    extracts.assign_batch_windows: extracts_sql.MESSAGES_BY_BATCH,
    features.impute_departure_times: features_sql.FILLED_DEPARTURE_TIMES,
    features.imputed_input_rates: features_sql.IMPUTED_INPUTS,
    features.onehot_learned_categories: features_sql.CARRIER_SLOTS,
    features.onehot_known_runways: features_sql.RUNWAY_SLOTS,
    features.onehot_aircraft_class: features_sql.AIRCRAFT_CLASS_SLOTS,
    features.duration_features: features_sql.DURATIONS,
    features.feature_profile: features_sql.DURATION_PROFILE,
    features.input_drift_by_day: features_sql.INPUT_DRIFT,
    features.model_feature_table: features_sql.FEATURE_TABLE,
    features.ramp_taxi_mean_encoding: features_sql.RAMP_TAXI_MEANS,
    runways.score_runway_model: engineer_sql.SCORED_RUNWAY_FEATURES,
    runways.runway_disagreement_rate: runways_sql.RUNWAY_DISAGREEMENT,
    runways.runway_neighbour_counts: runways_sql.NEIGHBOUR_COUNTS,
    runways.metering_runway_probabilities: runways_sql.RUNWAY_PROBABILITIES,
    runways.runway_touchdown_medians: runways_sql.TOUCHDOWN_MEDIANS,
    runways.distance_to_runway: runways_sql.RUNWAY_DISTANCES,
    streams.stream_flow_estimate_ingest: streams_sql.DISTINCT_FLOW_ESTIMATES,
    streams.stream_first_tracked: extracts_sql.FIRST_TRACKED,
    streams.stream_current_best_estimate: streams_sql.CURRENT_ESTIMATES,
    streams.stream_landing_position: extracts_sql.LANDING_POSITION,
    streams.stream_hourly_estimate_error: streams_sql.HOURLY_ERRORS,
    timelines.flight_time_grid: timelines_sql.TIME_GRID,
    timelines.best_estimate_timeline: timelines_sql.ESTIMATE_TIMELINE,
    timelines.asof_latest_metering: timelines_sql.LATEST_METERING,
    timelines.asof_next_metering: timelines_sql.NEXT_METERING,
    timelines.asof_nearest_track: timelines_sql.NEAREST_TRACK,
    timelines.asof_lookahead_features: timelines_sql.FEATURES_BY_LOOKAHEAD,
    timelines.grid_track_positions: timelines_sql.POSITIONS_ON_GRID,
    timelines.snapshots_without_runway_model: timelines_sql.SNAPSHOTS_WITH_METERED_RUNWAY,
    timelines.snapshot_coverage: timelines_sql.SNAPSHOT_COVERAGE,
    timelines.configuration_at_landing: timelines_sql.BULLETIN_AT_LANDING,
}

SAMPLED_QUERY_REFERENCE_SQL = {
    engineer.build_snapshot_table: engineer_sql.SNAPSHOTS,
    engineer.build_training_table: engineer_sql.TRAINING_TABLE,
    engineer.build_training_table_in_batches: engineer_sql.MERGED_BATCHES,
}


@pytest.fixture(scope="module")
def outcomes(spark, data_dir, request):
    """Collect each selected query's rows and physical plan concurrently, since planning dominates on small tables."""

    def run_query(query):
        df = query(spark, data_dir)
        return df.toArrow(), physical_plan(df)

    tests = [item for item in request.session.items if "outcomes" in item.fixturenames]
    queries = dict.fromkeys(item.callspec.params["query"] for item in tests)
    pool = ThreadPoolExecutor(5)
    yield {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_without_cross_joins_or_python_udfs(
    data_dir, outcomes, query
):
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    actual, plan = outcomes[query].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "query", SAMPLED_QUERY_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_engineered_table_matches_reference_sql_and_samples_two_percent(
    data_dir, outcomes, query
):
    actual, _ = outcomes[query].result()
    assert_same_rows(
        actual.drop_columns("train_sample"),
        run_sql(data_dir, SAMPLED_QUERY_REFERENCE_SQL[query]),
    )
    sampled_count = sum(actual["train_sample"].to_pylist())
    assert abs(sampled_count - 0.02 * actual.num_rows) <= 5 * math.sqrt(
        0.0196 * actual.num_rows
    )


def test_approx_daily_flight_counts_are_within_tolerance(spark, data_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_sql(data_dir, cleaning_sql.EXACT_DAILY_FLIGHT_COUNTS).to_pylist()
    )
    estimated = sorted(cleaning.approx_daily_flight_counts(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=3
    )


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = f"SELECT bin_lower, list_sort(list(signed_error)) AS errors FROM ({errors_sql.ESTIMATE_ERRORS}) GROUP BY ALL"
    bin_errors = {
        row["bin_lower"]: row["errors"] for row in run_sql(data_dir, sql).to_pylist()
    }
    bins = errors.approx_error_quantiles(spark, data_dir).collect()
    assert {row.bin_lower: row.num_samples for row in bins} == {
        lower: len(errs) for lower, errs in bin_errors.items()
    }
    for row in bins:
        for name, probability in ERROR_QUANTILES.items():
            min_rank = max(math.floor((probability - 0.01) * row.num_samples), 1)
            max_rank = min(
                math.ceil((probability + 0.01) * row.num_samples + 1), row.num_samples
            )
            assert (
                bin_errors[row.bin_lower][min_rank - 1]
                <= row[name]
                <= bin_errors[row.bin_lower][max_rank - 1]
            )
