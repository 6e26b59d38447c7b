"""Run the full pipeline, restart it from any stage, or run a single job by name."""

from __future__ import annotations

import inspect
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.jobs import engineer, extract, modelling, pinned, scoring
from glidepath.jobs.outputs import Outputs
from glidepath.models.regressors import Passthrough
from glidepath.operators.columns import union_by_name
from glidepath.operators.evaluation import with_errors
from glidepath.plans.run import Run
from glidepath.plans.scope import AIRPORT
from glidepath.plans.snapshots import with_instant_counts
from glidepath.settings import DEFAULTS, SINGLE_FOREST_PARAMETERS, Parameters
from glidepath.sources.scratch import frees_scratch
from glidepath.sources.tables import Sources

STAGES = ("extract", "engineering", "modelling")


@frees_scratch
def run_all_stages(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str | None = None,
    airports: Sequence[str] | None = None,
    parameters: Parameters = SINGLE_FOREST_PARAMETERS,
    *,
    from_stage: str = STAGES[0],
) -> DataFrame:
    """Run extraction, feature engineering and modelling; return row counts and each model's MAE per airport.

    Each stage reads only the previous stage's output in ``output_dir`` and raises if it is missing
    or incomplete, so ``from_stage`` can restart a run without repeating the earlier stages.
    """
    if from_stage not in STAGES:
        raise ValueError(
            f"unknown stage: {from_stage}; choose from {', '.join(STAGES)}"
        )
    stages = STAGES[STAGES.index(from_stage) :]
    grids = modelling.configured_grids(parameters)
    run = Run.open(spark, data, airports, parameters)
    outputs = Outputs(spark, output_dir)
    if "extract" in stages:
        extract.save_extracts(run, outputs)
    if "engineering" in stages:
        engineer.store_training_table(
            replace(run, saved_extract=outputs.load_extract), outputs
        )
    flights_df = outputs.table(engineer.FLIGHTS).read(run.scope.parts)
    modelling.model_stored_table(outputs, run.scope, parameters, grids)
    return _summarize_by_airport(run, flights_df, outputs)


JOBS = {
    job.__name__: job
    for job in (
        extract.extract_and_save_all,
        extract.extract_in_batches,
        engineer.build_flight_table,
        engineer.build_snapshot_table,
        engineer.build_training_table,
        engineer.build_sampled_training_table,
        engineer.build_training_table_in_batches,
        pinned.pin_inputs,
        pinned.build_from_pinned_inputs,
        modelling.train_and_evaluate_models,
        modelling.model_lookahead_report,
        modelling.select_model_per_airport,
        scoring.score_window,
        scoring.serve_inbound_flights,
        run_all_stages,
    )
}


def run_job(
    spark: SparkSession,
    name: str,
    data: str | Sources,
    output_dir: str,
    airports: Sequence[str] | None = None,
    overrides: Mapping[str, Any] | None = None,
    **options: Any,
) -> DataFrame:
    """Run the named job with ``overrides`` applied to ``DEFAULTS``.

    By default, modelling searches the full forest grid. ``options`` are passed to the job as keyword arguments.
    """
    if name not in JOBS:
        raise ValueError(f"unknown job: {name}; choose from {', '.join(JOBS)}")
    unsupported = sorted(
        options.keys() - inspect.signature(JOBS[name]).parameters.keys()
    )
    if unsupported:
        raise ValueError(f"{name} has no option {', '.join(unsupported)}")
    return JOBS[name](
        spark,
        data,
        output_dir,
        airports,
        DEFAULTS.with_overrides(overrides or {}),
        **options,
    )


def _summarize_by_airport(
    run: Run, flights_df: DataFrame, outputs: Outputs
) -> DataFrame:
    table_names = (engineer.TRAINING, modelling.PREDICTIONS)
    training_df, predictions_df = (
        outputs.table(name).read(run.scope.parts) for name in table_names
    )
    combined_df = union_by_name(
        run.scope.settings(),
        with_instant_counts(flights_df, run.parameters.step_seconds).select(
            AIRPORT, "instants"
        ),
        training_df.selectExpr(AIRPORT, "1 AS training_row"),
        with_errors(predictions_df).select(AIRPORT, "model", "absolute_error"),
    )
    mae_exprs = [
        f"avg(absolute_error) FILTER (WHERE model = '{name}') AS {'baseline' if name == Passthrough.kind else name}_mae"
        for name in run.parameters.models
    ]
    count_exprs = [
        "count(instants) AS flight_count",
        "zeroifnull(sum(instants)) AS snapshot_rows",
        "count(training_row) AS training_rows",
    ]
    return combined_df.groupBy(AIRPORT).agg(*map(F.expr, [*count_exprs, *mae_exprs]))
