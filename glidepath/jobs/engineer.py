"""Feature engineering job: build and save a table of labelled flight snapshots from the feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.jobs.batching import BATCHES_PER_PASS, batch_run, pending_passes
from glidepath.jobs.extract import save_extracts
from glidepath.jobs.outputs import Outputs, log, log_report
from glidepath.operators.audits import (
    compute_filter_attrition,
    compute_column_coverage,
    compute_mismatch_rate,
)
from glidepath.operators.columns import union_by_name
from glidepath.plans.aircraft import class_lookup
from glidepath.plans.batches import merge_batches
from glidepath.plans.run import Run
from glidepath.plans.runways import MATCHED_LOOKAHEAD
from glidepath.plans.snapshots import with_instant_counts
from glidepath.session import map_concurrently, run_concurrently
from glidepath.settings import DEFAULTS, Parameters
from glidepath.sources.scratch import frees_scratch
from glidepath.sources.tables import Sources
from glidepath.spec import METERED_RUNWAY, PREDICTED_RUNWAY

FLIGHTS = "flights"
SNAPSHOTS = "snapshots"
TRAINING = "training"


def aircraft_class_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the lookup table that maps aircraft type to class."""
    outputs = Outputs(spark, output_dir)
    _save_class_lookup(Sources(spark, data_dir), outputs)
    return outputs.load_class_lookup()


@frees_scratch
def build_flight_table(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str | None = None,
    airports: Sequence[str] | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Save and return one validated row per landed flight, with its actual landing time and train/test split."""
    run = Run.open(spark, data, airports, parameters)
    outputs = Outputs(spark, output_dir)
    attrition = run.flight_attrition()
    flights, _ = run_concurrently(
        spark,
        lambda: _store(run, outputs, FLIGHTS, run.flights),
        lambda: log_report("flight filters", attrition),
    )
    return flights


@frees_scratch
def build_snapshot_table(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str | None = None,
    airports: Sequence[str] | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Save and return point-in-time snapshots of each flight, including its predicted runway."""
    run = Run.open(spark, data, airports, parameters)
    snapshots = _store(
        run,
        Outputs(spark, output_dir),
        SNAPSHOTS,
        run.snapshot_table(MATCHED_LOOKAHEAD),
    )
    _report_runways(run, snapshots)
    return snapshots.drop(MATCHED_LOOKAHEAD)


@frees_scratch
def build_training_table(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str | None = None,
    airports: Sequence[str] | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Save and return snapshots of tracked flights, labelled with the seconds remaining until landing."""
    return store_training_table(
        Run.open(spark, data, airports, parameters), Outputs(spark, output_dir)
    )


@frees_scratch
def build_sampled_training_table(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str | None = None,
    airports: Sequence[str] | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Build the training table from the extracts saved in ``output_dir``, keeping only sampled snapshots.

    If ``output_dir`` is None there are no saved extracts, so the extract job runs first.
    """
    run = Run.open(spark, data, airports, replace(parameters, keep_unsampled=False))
    outputs = Outputs(spark, output_dir)
    if output_dir is None:
        save_extracts(run, outputs)
    return store_training_table(
        replace(run, saved_extract=outputs.load_extract), outputs
    )


@frees_scratch
def build_training_table_in_batches(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str | None = None,
    airports: Sequence[str] | None = None,
    parameters: Parameters = DEFAULTS,
    *,
    resume: bool = False,
    from_extracts: bool = False,
    batches_per_pass: int = BATCHES_PER_PASS,
) -> DataFrame:
    """Build the training table per batch window and merge the results, keeping the later batch on overlap.

    Batches that other runs wrote for these airports are invalidated up front, then overwritten as their
    windows are processed. ``resume`` reuses the completed batches of an interrupted run with the same
    settings; a finished run is never resumed. ``from_extracts`` reads from the saved batch extracts.
    """
    outputs = Outputs(spark, output_dir)
    run = Run.open(spark, data, airports, parameters)
    if from_extracts:
        run = replace(run, saved_extract=outputs.load_extract)
    batch_table = outputs.training_batches()
    with batch_run(
        run, outputs, "training_from_extracts" if from_extracts else "training", resume
    ) as run_id:
        done = batch_table.complete_parts(run_id)
        batch_table.withdraw(
            partition
            for partition in batch_table.complete_parts() - done
            if partition.rpartition("/")[0] in run.scope.codes
        )
        for pass_run in pending_passes(run, done, batches_per_pass):
            batch_table.replace(
                pass_run.training_table(), pass_run.scope.parts, tag=run_id
            )

        # Invalidate any flight table from an earlier unbatched run, as it would not match the merged table.
        outputs.table(FLIGHTS).withdraw(run.scope.parts)
        merged = merge_batches(
            batch_table.read(run.scope.batches().parts), run.scope, parameters
        )
        training_df, _ = run_concurrently(
            spark,
            lambda: _store(run, outputs, TRAINING, merged),
            lambda: _save_class_lookup(run.sources, outputs),
        )
    return training_df


def store_training_table(
    run: Run, outputs: Outputs, extract_versions: Mapping[str, str] | None = None
) -> DataFrame:
    """Save the modelling job's inputs, log the rows dropped by each filter and return the training table.

    The table's tag records its lineage: the runway classifiers and any ``extract_versions`` used.
    """
    attrition = run.flight_attrition()

    def store_tables() -> DataFrame:
        training_df = run.training_table()
        return run_concurrently(
            run.spark,
            lambda: _store(run, outputs, TRAINING, training_df, extract_versions),
            lambda: _store(run, outputs, FLIGHTS, run.flights),
        )[0]

    training_df, *_ = run_concurrently(
        run.spark,
        store_tables,
        lambda: _save_class_lookup(run.sources, outputs),
        lambda: log_report("flight filters", attrition),
    )
    log_report("instant filters", _compute_snapshot_attrition(run, training_df))
    return training_df


def _store(
    run: Run,
    outputs: Outputs,
    name: str,
    df: DataFrame,
    extract_versions: Mapping[str, str] | None = None,
) -> DataFrame:
    table = outputs.table(name)
    lineage = {
        "runway_models": run.runway_models(),
        "extract_versions": extract_versions,
    }
    table.replace(df, run.scope.parts, tag=lineage)
    saved_df = table.read(run.scope.parts)
    log.info(
        "size of the %s table: rows=%d columns=%d",
        name,
        saved_df.count(),
        len(saved_df.columns),
    )
    return saved_df


def _save_class_lookup(sources: Sources, outputs: Outputs) -> None:
    outputs.save_class_lookup(class_lookup(sources.table("aircraft_classes")))


def _report_runways(run: Run, snapshots: DataFrame) -> None:
    keys = run.scope.keys
    columns = set(snapshots.columns)
    reports = {}
    if MATCHED_LOOKAHEAD in columns:
        reports["runway coverage"] = compute_column_coverage(
            snapshots, keys, "gufi", [MATCHED_LOOKAHEAD, PREDICTED_RUNWAY]
        )
    if {PREDICTED_RUNWAY, METERED_RUNWAY} <= columns:
        reports["predicted against metered runway"] = compute_mismatch_rate(
            snapshots, keys, PREDICTED_RUNWAY, METERED_RUNWAY
        )
    map_concurrently(
        run.spark, lambda title: log_report(title, reports[title]), reports
    )


def _compute_snapshot_attrition(run: Run, training_df: DataFrame) -> DataFrame:
    """Count the snapshots dropped by each filter, using flight time spans to avoid regenerating them."""
    keys = run.scope.keys
    flight_counts = with_instant_counts(
        run.flights, run.parameters.step_seconds
    ).select(*keys, "instants", "tracked_instants")
    if run.parameters.keep_unsampled:
        counts = flight_counts.withColumn("kept", F.col("tracked_instants"))
    else:
        counts = union_by_name(
            flight_counts, training_df.selectExpr(*keys, "1L AS kept")
        )
    steps = {
        "before_first_tracked": ("instants", "tracked_instants"),
        "sampling": ("tracked_instants", "kept"),
    }
    return compute_filter_attrition(counts, keys, steps)
