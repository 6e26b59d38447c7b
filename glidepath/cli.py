"""Command-line interface for batch jobs, queries, streaming jobs and prediction with saved models."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from glidepath.jobs.outputs import Outputs
from glidepath.jobs.stages import JOBS, STAGES, run_job
from glidepath.models.landing import LandingModel, score_by_airport
from glidepath.models.registry import SELECTED
from glidepath.models.regressors import REGRESSORS, Forest
from glidepath.plans.run import Run
from glidepath.queries import (
    cleaning,
    days,
    errors,
    extracts,
    features,
    models,
    runways,
    streams,
    timelines,
)
from glidepath.session import build_session
from glidepath.settings import DEFAULTS
from glidepath.sources.database import Database, DatabaseSources
from glidepath.sources.stored import MissingOutputError
from glidepath.sources.tables import Sources
from glidepath.streaming import jobs as streaming
from glidepath.streaming.feeds import read_live_feeds, read_live_snapshots

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        cleaning,
        days,
        errors,
        extracts,
        features,
        models,
        runways,
        streams,
        timelines,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
JOB_OPTIONS = (
    "from_stage",
    "resume",
    "from_extracts",
    "input_version",
    "model",
    "model_version",
)
STREAMS = {
    job.__name__: job
    for job in (
        streaming.flow_estimate_ingest,
        streaming.first_tracked,
        streaming.current_best_estimate,
        streaming.landing_position,
        streaming.hourly_estimate_error,
        streaming.score_snapshots,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("glidepath").setLevel(logging.INFO)
    try:
        arguments.action(SparkSession.getActiveSession() or build_session(), arguments)
    except (ValueError, MissingOutputError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def read_settings(
    config_path: Path | None, assignments: Sequence[str]
) -> dict[str, Any]:
    """Load a TOML config file and apply overrides such as ``seed=7`` or ``models.forest.trees=500``."""
    settings = (
        tomllib.loads(config_path.read_text(encoding="utf-8")) if config_path else {}
    )
    for assignment in assignments:
        try:
            _deep_merge(settings, tomllib.loads(assignment))
        except tomllib.TOMLDecodeError as error:
            raise ValueError(
                f"{assignment} is not NAME=VALUE in TOML, where text needs quotes"
            ) from error
    return settings


def _deep_merge(settings: dict[str, Any], overrides: dict[str, Any]) -> None:
    for name, value in overrides.items():
        if isinstance(value, dict) and isinstance(settings.get(name), dict):
            _deep_merge(settings[name], value)
        else:
            settings[name] = value


def _resolve_sources_and_overrides(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[Sources, dict[str, Any]]:
    overrides = read_settings(arguments.config, arguments.set)
    tables = {}
    for connection in overrides.pop("database", ()):
        table_names = connection.pop("tables", {})
        tables |= {
            name: (Database(spark, **connection), db_table)
            for name, db_table in table_names.items()
        }
    return DatabaseSources(spark, arguments.data, tables), overrides


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    sources, overrides = _resolve_sources_and_overrides(spark, arguments)
    options = {
        name: value for name in JOB_OPTIONS if (value := getattr(arguments, name))
    }
    result = run_job(
        spark,
        arguments.job,
        sources,
        arguments.output,
        arguments.airport,
        overrides,
        **options,
    )
    result.show(truncate=False)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(QUERIES[arguments.name](spark, arguments.data), arguments.to)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    sources, overrides = _resolve_sources_and_overrides(spark, arguments)
    run = Run.open(
        spark, sources, arguments.airport, DEFAULTS.with_overrides(overrides)
    )
    path = Outputs(spark, arguments.output).path_of("streams", arguments.name)
    if STREAMS[arguments.name] is streaming.score_snapshots:
        snapshots = read_live_snapshots(spark, arguments.inbox, run.parameters.spec)
        job = streaming.score_snapshots(
            snapshots, _load_saved_models(spark, arguments), path
        )
    else:
        job = STREAMS[arguments.name](
            run, read_live_feeds(spark, arguments.inbox), path
        )
    if arguments.every:
        job.start(processingTime=f"{arguments.every} seconds").awaitTermination()
    else:
        job.catch_up().show()


def _predict(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        score_by_airport(
            spark.read.parquet(arguments.snapshots),
            _load_saved_models(spark, arguments),
        ),
        arguments.to,
    )


def _load_saved_models(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, LandingModel]:
    registry = Outputs(spark, arguments.output).models()
    name = arguments.model or Forest.kind
    return registry.load_all(
        arguments.airport or registry.airports(name), name, arguments.model_version
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    data, output, settings, model, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument("--data", required=True, help="folder of source tables")
    output.add_argument(
        "--output", required=True, help="folder in which the jobs keep their outputs"
    )
    output.add_argument(
        "--airport",
        action="append",
        metavar="ICAO",
        help="may be repeated; all airports if absent",
    )
    settings.add_argument("--config", type=Path, help="TOML file of parameters")
    settings.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a parameter",
    )
    model.add_argument(
        "--model",
        choices=[*REGRESSORS, SELECTED],
        help="the saved models to use; forest if absent",
    )
    model.add_argument("--model-version", help="the latest if absent")
    result.add_argument(
        "--to",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    parser = argparse.ArgumentParser(prog="glidepath", description=__doc__)
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", parents=[data, output, settings, model], help="run a batch job"
    )
    run.add_argument("job", choices=JOBS)
    run.add_argument(
        "--from-stage", choices=STAGES, help="reuse what the earlier stages stored"
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep the batches that a stopped run finished",
    )
    run.add_argument(
        "--from-extracts",
        action="store_true",
        help="build batches from their saved extracts",
    )
    run.add_argument(
        "--input-version", help="the pinned inputs to build from; the latest if absent"
    )
    run.set_defaults(action=_run)

    query = commands.add_parser(
        "query", parents=[data, result], help="compute a ready-made table"
    )
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.set_defaults(action=_query)

    stream = commands.add_parser(
        "stream",
        parents=[data, output, settings, model],
        help="keep a table up to date",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of arriving Parquet files per feed",
    )
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; without it, catch up and stop",
    )
    stream.set_defaults(action=_stream)

    predict = commands.add_parser(
        "predict", parents=[output, model, result], help="score rows with saved models"
    )
    predict.add_argument(
        "snapshots", help="Parquet rows with airport_icao and the model inputs"
    )
    predict.set_defaults(action=_predict)
    return parser
