"""Queries for operational days and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.columns import all_not_null
from glidepath.functions.draws import cutoff_split
from glidepath.functions.times import local_time, operational_date
from glidepath.operators.quantiles import aggregate_with_quantiles
from glidepath.plans.extracts import (
    DEPARTURE_DELAY_PREFIX,
    PLANNED_TAKE_OFF_COLUMNS,
    join_landings_to_airports,
)
from glidepath.plans.flights import day_split, get_first_landing_reports
from glidepath.plans.run import Run
from glidepath.plans.scope import AIRPORT
from glidepath.sources.scratch import materialize

LANDED = "arrival_runway_actual_time"
LANDING_COLUMNS = (AIRPORT, "record_id", "gufi", LANDED)


def operational_landing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing's local time and operational day, which starts at 04:00 airport local time."""
    run = Run.open(spark, data_dir)
    landings = _with_landing_date(run, _load_landings(run)).withColumn(
        "local_time", local_time(LANDED, "tz_name")
    )
    return landings.select(*LANDING_COLUMNS, "local_time", "operational_date")


def split_days_at_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landings into train and test using a deterministic hash of airport and operational day."""
    run = Run.open(spark, data_dir)
    landings = _with_landing_date(run, _load_landings(run).filter(all_not_null(LANDED)))
    return landings.select(
        *LANDING_COLUMNS,
        "operational_date",
        day_split(LANDED, run.parameters).alias("split"),
    )


def split_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landings into train and test at each airport's cutoff time."""
    landings = _load_landings(Run.open(spark, data_dir))
    return landings.select(
        *LANDING_COLUMNS, cutoff_split(LANDED, "test_set_start_time").alias("split")
    )


def departure_compliance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inbound flights' mean and median take-off delay against each planned time, per operational day."""
    run = Run.open(spark, data_dir)
    flights = run.scope.attach(
        get_first_landing_reports(run.extract("flight_summary"), run.scope), "tz_name"
    )
    keys = [AIRPORT, "operational_date"]
    delays = (
        _with_landing_date(run, flights)
        .withColumnsRenamed(
            {DEPARTURE_DELAY_PREFIX + kind: kind for kind in PLANNED_TAKE_OFF_COLUMNS}
        )
        .unpivot(keys, list(PLANNED_TAKE_OFF_COLUMNS), "delay_kind", "seconds")
        .filter(all_not_null("seconds"))
    )
    return aggregate_with_quantiles(
        materialize(delays, "delays"),
        [*keys, "delay_kind"],
        [F.expr("count(*) AS flight_count"), F.expr("avg(seconds) AS mean_seconds")],
        {"median_seconds": ("seconds", 0.5)},
    )


def _load_landings(run: Run) -> DataFrame:
    return join_landings_to_airports(
        run.sources.table("runway_landings"),
        run.scope,
        "tz_name",
        "test_set_start_time",
    )


def _with_landing_date(run: Run, df: DataFrame) -> DataFrame:
    return df.withColumn(
        "operational_date",
        operational_date(LANDED, "tz_name", run.parameters.day_start_hour),
    )
