"""End-to-end CLI tests, from raw feeds to predictions with saved models."""

from pathlib import Path

import pytest

from glidepath import cli
from glidepath.jobs import engineer_sql
from glidepath.jobs.outputs import Outputs
from glidepath.jobs.stages import run_job
from glidepath.queries import errors_sql, extracts_sql
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

PREDICTION_COLUMNS = ["airport_icao", "gufi", "ts", "predicted_seconds"]
SMALL_MODEL_ARGS = ["--set", "models.passthrough={}", "--set", "models.forest.trees=10"]


@pytest.fixture(scope="module")
def output(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("output")
    cli.main(
        [
            "run",
            "run_all_stages",
            "--data",
            sample_dir,
            "--output",
            str(output_dir),
            *SMALL_MODEL_ARGS,
        ]
    )
    return output_dir


def test_full_run_writes_models_metadata_and_all_reports(spark, output):
    outputs = Outputs(spark, str(output))
    metadata = outputs.models().versions("XQVA", "forest").record()
    assert metadata["settings"]["trees"] == 10
    assert metadata["runway_model"].startswith("models:/")
    assert (
        metadata["test_rows"]
        == outputs.table("training").read(["XQVA"]).filter("split = 'test'").count()
        > 0
    )
    assert len(metadata["example_inputs"]) == len(metadata["example_labels"]) == 10
    for report in ("metrics", "error_by_lookahead", "actual_against_predicted"):
        assert (
            outputs.report(report)
            .read()
            .select("airport_icao", "model", "split")
            .distinct()
            .count()
            == 24
        )
    assert to_sorted_tuples(
        outputs.report("profiles").read().select("stage").distinct()
    ) == [("features",), ("raw_inputs",)]


def test_passthrough_model_metrics_match_baseline(spark, sample_dir, output):
    airports_with_cutoff_sql = (
        "SELECT airport_icao FROM airports WHERE test_set_start_time IS NOT NULL"
    )
    expected = run_sql(
        sample_dir,
        f"FROM ({errors_sql.BASELINE_METRICS}) WHERE airport_icao IN ({airports_with_cutoff_sql})",
    )
    metrics_df = (
        Outputs(spark, str(output))
        .report("metrics")
        .read()
        .filter("model = 'passthrough'")
    )
    actual_df = metrics_df.filter(
        metrics_df.airport_icao.isin(expected["airport_icao"].to_pylist())
    )
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_restart_from_modelling_reuses_stored_training_table(spark, sample_dir, output):
    table_files = set((output / "tables" / "training").rglob("*"))
    overrides = cli.read_settings(None, SMALL_MODEL_ARGS[1::2])
    summary_df = run_job(
        spark,
        "run_all_stages",
        sample_dir,
        str(output),
        ["XQVA"],
        overrides,
        from_stage="modelling",
    )
    ((_, *row_counts, baseline_mae, forest_mae),) = summary_df.collect()
    table_queries = (
        engineer_sql.FLIGHT_TABLE,
        engineer_sql.SNAPSHOTS,
        engineer_sql.TRAINING_TABLE,
    )
    assert row_counts == [
        run_sql(sample_dir, f"FROM ({sql}) WHERE airport_icao = 'XQVA'").num_rows
        for sql in table_queries
    ]
    assert forest_mae < baseline_mae
    assert table_files == set((output / "tables" / "training").rglob("*"))


def test_predict_command_matches_stored_predictions(spark, output, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "predict",
            str(output / "tables" / "training"),
            "--output",
            str(output),
            "--to",
            result_path,
        ]
    )
    stored_df = (
        Outputs(spark, str(output))
        .table("predictions")
        .read()
        .filter("model = 'forest'")
    )
    assert_same_rows(
        spark.read.parquet(result_path).select(*PREDICTION_COLUMNS),
        stored_df.select(*PREDICTION_COLUMNS),
    )


def test_stream_scores_snapshots_exactly_once_across_restarts(
    spark, sample_dir, output, tmp_path
):
    outputs = Outputs(spark, str(output))
    for split in ("train", "test"):
        incoming_df = outputs.table("training").read().filter(f"split = '{split}'")
        incoming_df.write.parquet(str(tmp_path / "snapshots" / split))
        cli.main(
            [
                "stream",
                "score_snapshots",
                "--data",
                sample_dir,
                "--inbox",
                str(tmp_path),
                "--output",
                str(output),
            ]
        )
    streamed_df = spark.read.parquet(
        outputs.path_of("streams", "score_snapshots", "rows")
    )
    stored_df = outputs.table("predictions").read().filter("model = 'forest'")
    assert_same_rows(
        streamed_df.select(*PREDICTION_COLUMNS), stored_df.select(*PREDICTION_COLUMNS)
    )


def test_query_command_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "extract_first_tracked",
            "--data",
            awkward_dir,
            "--to",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(awkward_dir, extracts_sql.FIRST_TRACKED),
    )


def test_stream_processes_inbox_backlog(spark, awkward_dir, tmp_path, capsys):
    feed_dir = tmp_path / "inbox" / "flight_messages"
    feed_dir.mkdir(parents=True)
    (feed_dir / "first.parquet").write_bytes(
        Path(awkward_dir, "flight_messages.parquet").read_bytes()
    )
    cli.main(
        [
            "stream",
            "first_tracked",
            "--data",
            awkward_dir,
            "--inbox",
            str(feed_dir.parent),
            "--output",
            str(tmp_path),
        ]
    )
    assert "XAAA" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["build_everything"], "invalid choice"),
        (["run_all_stages", "--airport", "XXXX"], "unknown airport: XXXX"),
        (["run_all_stages", "--set", "models.network={}"], "unknown model: network"),
        (
            ["run_all_stages", "--set", "models.forest.leaves=3"],
            "unknown setting of model forest: leaves",
        ),
        (["run_all_stages", "--set", "runway_source=metered"], "text needs quotes"),
        (["run_all_stages", "--from-stage", "modelling"], "not completely stored"),
        (["score_window", "--model-version", "never"], "has no version never"),
        (["serve_inbound_flights", "--model-version", "never"], "has no version never"),
        (
            ["build_from_pinned_inputs", "--input-version", "never"],
            "has no version never",
        ),
        (["build_flight_table", "--resume"], "has no option resume"),
    ],
)
def test_invalid_arguments_exit_before_writing_output(
    spark, awkward_dir, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data", awkward_dir, "--output", str(tmp_path)])
    assert message in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
