"""Extract job: save the seven raw extracts as CSV for the feature engineering job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.jobs.batching import BATCHES_PER_PASS, batch_run, pending_passes
from glidepath.jobs.outputs import Outputs
from glidepath.operators.columns import union_by_name
from glidepath.operators.ordered import range_partition
from glidepath.plans.run import Run
from glidepath.plans.scope import AIRPORT, WINDOW, Scope
from glidepath.session import map_concurrently
from glidepath.settings import DEFAULTS, Parameters
from glidepath.sources.csv_files import csv_reader, csv_writer
from glidepath.sources.database import ONE_DAY, Database, load_query
from glidepath.sources.filesystem import make_timestamped_name
from glidepath.sources.schemas import EXTRACT_SCHEMAS, SOURCE_SCHEMAS
from glidepath.sources.tables import Sources

SAVED_IN_LANDING_ORDER = ("flight_summary", "surveillance_landings")


def extract_and_save_all(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str | None = None,
    airports: Sequence[str] | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Save each airport's extracts for its full window and return row and flight counts per extract."""
    run = Run.open(spark, data, airports, parameters)
    outputs = Outputs(spark, output_dir)
    save_extracts(run, outputs)
    return _build_inventory(outputs, run.scope.windows()).selectExpr(
        AIRPORT,
        "dataset",
        "window_start AS start_time",
        "window_end AS end_time",
        "row_count",
        "flight_count",
    )


def extract_in_batches(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str | None = None,
    airports: Sequence[str] | None = None,
    parameters: Parameters = DEFAULTS,
    *,
    resume: bool = False,
    batches_per_pass: int = BATCHES_PER_PASS,
) -> DataFrame:
    """Save the extracts for each overlapping batch window and return row and flight counts per extract.

    With ``resume``, skip the batches completed by an interrupted run with the same settings.
    Batches from any other run are treated as missing until they are overwritten.
    """
    run = Run.open(spark, data, airports, parameters)
    outputs = Outputs(spark, output_dir)
    datasets = [outputs.extract(name) for name in EXTRACT_SCHEMAS]
    with batch_run(run, outputs, "extract", resume) as run_id:
        done = set.intersection(
            *(dataset.complete_parts(run_id) for dataset in datasets)
        )
        for dataset in datasets:
            dataset.withdraw(set(run.scope.batches().parts) - done)
        for pass_run in pending_passes(run, done, batches_per_pass):
            save_extracts(pass_run, outputs, run_id)
    return _build_inventory(outputs, run.scope.batches()).selectExpr(
        AIRPORT,
        "window_start AS batch_start",
        "dataset",
        "window_end AS batch_end",
        "row_count",
        "flight_count",
    )


def load_typed_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: str = "flight_messages",
) -> DataFrame:
    """Export a full feed as CSV for systems without Parquet support, then read it back with the source schema."""
    path = Outputs(spark, output_dir).path_of("feeds", feed, make_timestamped_name())
    csv_writer(Sources(spark, data_dir).table(feed)).save(path)
    return csv_reader(spark).schema(SOURCE_SCHEMAS[feed]).load(path)


def save_database_extract(
    run: Run,
    database: Database,
    name: str,
    outputs: Outputs,
    chunk: timedelta = ONE_DAY,
) -> DataFrame:
    """Run an extract's stored query against the source database, one time chunk per task, and save the result.

    The feature engineering job reads the result like any other saved extract.
    """
    windows = run.scope.windows()
    df = database.extract(
        load_query(name),
        windows.airports,
        lookback=run.parameters.lookback,
        chunk=chunk,
    )
    outputs.extract(name).replace(run.scope.attach(df, WINDOW), windows.parts)
    return outputs.load_extract(name, run.scope)


def save_extracts(run: Run, outputs: Outputs, tag: str | None = None) -> None:
    """Write one CSV dataset per extract, airport and window, overwriting any with the same name."""
    run = run.over(run.scope.windows())

    def save_extract(name: str) -> None:
        df, sort_columns = run.extract(name), []
        if name in SAVED_IN_LANDING_ORDER:
            sort_columns = ["arrival_runway_actual_time", "record_id"]
            df = range_partition(df, [*run.scope.keys, *sort_columns])
        outputs.extract(name).replace(df, run.scope.parts, order=sort_columns, tag=tag)

    map_concurrently(run.spark, save_extract, EXTRACT_SCHEMAS)


def _build_inventory(outputs: Outputs, windows: Scope) -> DataFrame:
    """Count the rows and distinct flights in each saved extract, reporting zeros for empty datasets."""
    saved = [
        outputs.load_extract(name, windows).selectExpr(
            *windows.flight_keys, f"'{name}' AS dataset", "1 AS saved"
        )
        for name in EXTRACT_SCHEMAS
    ]
    expected = windows.settings().withColumn(
        "dataset", F.explode(F.lit(list(EXTRACT_SCHEMAS)))
    )
    grouped = union_by_name(*saved, expected).groupBy(*windows.keys, "dataset")
    counts = grouped.agg(
        F.expr("count(saved) AS row_count"),
        F.expr("count(DISTINCT gufi) AS flight_count"),
    )
    return windows.attach(counts, "window_start", "window_end")
