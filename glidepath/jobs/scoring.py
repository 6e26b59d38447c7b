"""Jobs that apply saved models: scoring inbound flights and evaluating the models on a new window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.jobs.outputs import Outputs
from glidepath.models.landing import score_by_airport
from glidepath.models.regressors import Forest
from glidepath.operators.columns import select_existing_columns, union_by_name
from glidepath.operators.evaluation import ACTUAL, PREDICTED, compute_error_metrics
from glidepath.plans.baseline import ESTIMATED, with_actual_and_estimate
from glidepath.plans.guards import PREDICTED_TIME, REJECTION_REASON
from glidepath.plans.inbound import InboundPipelineRun
from glidepath.plans.run import Run
from glidepath.plans.scope import AIRPORT, INSTANT, WINDOW
from glidepath.session import map_concurrently
from glidepath.settings import DEFAULTS, Parameters
from glidepath.sources.scratch import frees_scratch, materialize
from glidepath.sources.tables import Sources, create_local_dataframe
from glidepath.spec import BEST_TIME, LABEL, METERED_RUNWAY, PREDICTED_RUNWAY


@frees_scratch
def serve_inbound_flights(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str,
    airports: Sequence[str] | None = None,
    parameters: Parameters = DEFAULTS,
    *,
    model: str = Forest.kind,
    model_version: str | None = None,
) -> DataFrame:
    """Save and return a predicted landing time for each inbound flight, every ``step_seconds`` of the window.

    Models are loaded from ``output_dir`` at ``model_version`` (default: latest). Inputs are built and
    validated using the feature spec saved with the models. Nothing is refitted.
    """
    run = InboundPipelineRun.open(spark, data, airports, parameters)
    outputs = Outputs(spark, output_dir)
    models = outputs.models().load_all(run.scope.codes, model, model_version)
    spec = next(
        (saved_model.encoder.spec for saved_model in models.values()), parameters.spec
    )
    inputs_df = replace(
        run, parameters=replace(parameters, spec=spec, keep_unsampled=True)
    ).scoring_inputs()
    scored_df = score_by_airport(with_actual_and_estimate(inputs_df), models)
    columns = [
        *INSTANT,
        BEST_TIME,
        METERED_RUNWAY,
        PREDICTED_RUNWAY,
        ESTIMATED,
        PREDICTED,
        PREDICTED_TIME,
        REJECTION_REASON,
    ]
    predictions_table = outputs.table("inbound_predictions")
    predictions_table.replace(
        select_existing_columns(scored_df, columns), run.scope.parts
    )
    return predictions_table.read(run.scope.parts)


@frees_scratch
def score_window(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str,
    airports: Sequence[str] | None = None,
    parameters: Parameters = DEFAULTS,
    *,
    model_version: str | None = None,
) -> DataFrame:
    """Run ``evaluate_saved_models`` on the window in ``parameters``, defaulting to each airport's own window."""
    return evaluate_saved_models(
        Run.open(spark, data, airports, parameters),
        Outputs(spark, output_dir),
        model_version,
    )


def evaluate_saved_models(
    run: Run, outputs: Outputs, model_version: str | None = None
) -> DataFrame:
    """Score the run's full training table with each configured saved model and return the metrics.

    Predictions and metrics are saved partitioned by airport and window. The metrics have one row per
    airport and model, including the version used (default: latest). Raises if a model lacks that version.
    """
    spark = run.spark
    parameters = run.parameters
    windows = run.scope.windows()
    registry = outputs.models()
    version_rows = [
        {
            AIRPORT: code,
            "model": name,
            "model_version": registry.versions(code, name).resolve(model_version),
        }
        for name in parameters.models
        for code in run.scope.codes
    ]
    loaded_models = map_concurrently(
        spark, lambda row: (row, registry.load(*row.values())), version_rows
    )
    eval_df = materialize(
        select_existing_columns(
            run.training_table(), [*INSTANT, *parameters.spec.names, LABEL]
        ),
        "window",
    )
    scored_dfs = [
        score_by_airport(
            eval_df,
            {
                row[AIRPORT]: model
                for row, model in loaded_models
                if row["model"] == name
            },
        ).select(
            *INSTANT,
            F.lit(name).alias("model"),
            F.col(LABEL).alias(ACTUAL),
            PREDICTED,
            PREDICTED_TIME,
        )
        for name in parameters.models
    ]
    predictions_table = outputs.table("window_predictions", windows.keys)
    predictions_table.replace(
        run.scope.attach(union_by_name(*scored_dfs), WINDOW), windows.parts
    )

    predictions_df = predictions_table.read(windows.parts)
    keys = [AIRPORT, "model"]
    versions_df = create_local_dataframe(
        spark, version_rows, f"{AIRPORT} string, model string, model_version string"
    )
    metrics_df = (
        run.scope.attach(versions_df, WINDOW, "window_start", "window_end")
        .join(
            predictions_df.groupBy(*keys).agg(
                F.expr("count(DISTINCT gufi) AS flight_count")
            ),
            keys,
            "left",
        )
        .join(
            compute_error_metrics(
                predictions_df, keys, parameters.within_seconds, parameters.metrics
            ),
            keys,
            "left",
        )
        .fillna(0, ["flight_count", "row_count", "predicted_rows"])
    )
    report = outputs.report("window_metrics", windows.keys)
    report.replace(metrics_df, windows.parts)
    return report.read(windows.parts)
