"""Tests for job outputs: reruns, single-airport builds, resumed runs and reporting."""

import csv
import logging
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.ml.feature import SQLTransformer

from glidepath.jobs import (
    engineer,
    engineer_sql,
    extract,
    extract_sql,
    incremental,
    stages,
)
from glidepath.jobs.outputs import Outputs
from glidepath.plans import runways
from glidepath.plans.run import Run
from glidepath.queries import extracts_sql, runways_sql, timelines, timelines_sql
from glidepath.settings import DEFAULTS
from glidepath.sources.csv_files import csv_reader
from glidepath.sources.filesystem import Folder
from glidepath.sources.schemas import EXTRACT_SCHEMAS
from glidepath.sources.scratch import get_shared_folder
from glidepath.sources.stored import MissingOutputError, StoredTable
from glidepath.spec import LANDING_SPEC, NUMBER, TRACK_SPEC, Input
from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_same_rows, run_sql, to_sorted_tuples, write_tables


class SimulatedInterruption(Exception):
    pass


def list_data_files(folder: Path, pattern: str = "part-*") -> set[Path]:
    return set(folder.rglob(pattern))


def interrupt_after_first_pass(pending_passes):
    def interrupted_passes(*args):
        yield next(pending_passes(*args))
        raise SimulatedInterruption

    return interrupted_passes


@pytest.fixture(scope="module")
def extracted(spark, awkward_dir, tmp_path_factory):
    """Run the extract job twice into the same output folder and return the folder."""
    output_dir = tmp_path_factory.mktemp("extracted")
    for _ in range(2):
        extract.extract_and_save_all(spark, awkward_dir, str(output_dir))
    return output_dir


@pytest.mark.parametrize("name", EXTRACT_SCHEMAS)
def test_saved_extract_round_trips_after_rerun(spark, awkward_dir, extracted, name):
    saved_df = Outputs(spark, str(extracted)).load_extract(
        name, Run.open(spark, awkward_dir).scope
    )
    assert_same_rows(
        saved_df, run_sql(awkward_dir, getattr(extracts_sql, name.upper()))
    )


@pytest.mark.parametrize("name", extract.SAVED_IN_LANDING_ORDER)
def test_extracts_are_partitioned_by_airport_and_window_and_sorted_by_landing_time(
    extracted, name
):
    partition_dir = (
        extracted
        / "extracts"
        / name
        / "airport_icao=XAAA"
        / "time_window=20240308T000000_20240313T000000"
    )
    readers = [
        csv.DictReader(path.read_text().splitlines())
        for path in sorted(list_data_files(partition_dir))
    ]
    landing_times = [
        row["arrival_runway_actual_time"] for reader in readers for row in reader
    ]
    assert landing_times and landing_times == sorted(landing_times)


def test_sampled_table_from_csv_matches_flagged_rows_of_full_table(
    spark, awkward_dir, extracted
):
    sampled_df = engineer.build_sampled_training_table(
        spark, awkward_dir, str(extracted)
    )
    assert not sampled_df.isEmpty()
    assert_same_rows(
        sampled_df, Run.open(spark, awkward_dir).training_table().filter("train_sample")
    )


@pytest.mark.parametrize(
    "kept", [["airports"], []], ids=["no traffic", "no airports either"]
)
def test_all_stages_run_on_empty_feeds(spark, tmp_path, kept):
    tables = {name: make_edge_case_tables()[name] for name in kept}
    summary_df = stages.run_all_stages(
        spark, write_tables(tmp_path / "feeds", tables), str(tmp_path / "output")
    )
    assert to_sorted_tuples(summary_df) == [
        (row["airport_icao"], 0, 0, 0, None, None) for row in tables.get("airports", [])
    ]


def test_feature_engineering_fails_when_extracts_are_missing(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(MissingOutputError):
        engineer.build_sampled_training_table(spark, awkward_dir, str(tmp_path))


def test_single_airport_rebuild_preserves_other_partitions_and_logs_filter_counts(
    spark, awkward_dir, tmp_path, caplog
):
    count_before = (
        engineer.build_training_table(spark, awkward_dir, str(tmp_path))
        .filter("airport_icao = 'XAAA'")
        .count()
    )
    other_files = list_data_files(
        tmp_path / "tables" / "training" / "airport_icao=XBBB"
    )
    with caplog.at_level(logging.INFO, "glidepath"):
        coarse_params = replace(DEFAULTS, step_seconds=60)
        count_after = engineer.build_training_table(
            spark, awkward_dir, str(tmp_path), ["XAAA"], coarse_params
        ).count()
    assert count_after == pytest.approx(count_before / 2, rel=0.05)
    assert other_files and other_files == list_data_files(
        tmp_path / "tables" / "training" / "airport_icao=XBBB"
    )
    assert "step_name=no_surveillance" in caplog.text
    assert f"step_name=sampling rows_before={count_after} rows_removed=0" in caplog.text
    assert f"size of the training table: rows={count_after} " in caplog.text


@pytest.mark.parametrize(
    ("module", "job", "sql"),
    [
        (extract, extract.extract_in_batches, extract_sql.BATCH_INVENTORY),
        (
            engineer,
            engineer.build_training_table_in_batches,
            engineer_sql.MERGED_BATCHES,
        ),
    ],
    ids=["extract", "engineering"],
)
def test_interrupted_run_resumes_after_completed_batches(
    spark, awkward_dir, tmp_path, monkeypatch, module, job, sql
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(
            module, "pending_passes", interrupt_after_first_pass(module.pending_passes)
        )
        job(spark, awkward_dir, str(tmp_path), batches_per_pass=3)
    completed_files = list_data_files(tmp_path)
    result_df = job(spark, awkward_dir, str(tmp_path), batches_per_pass=3, resume=True)
    assert completed_files and completed_files < list_data_files(tmp_path)
    assert_same_rows(result_df.drop("train_sample"), run_sql(awkward_dir, sql))


def filter_source_flights(data_dir, predicate):
    """Overwrite the source tables with the edge-case flights whose GUFI satisfies ``predicate``."""
    tables = {
        name: [row for row in rows if predicate(row.get("gufi", "ZZ1"))]
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(
        Path(data_dir), {**tables, "airports": make_edge_case_tables()["airports"]}
    )


def read_plain_csv(spark, folder):
    return csv_reader(spark).load(str(folder))


def test_resumed_run_ignores_stale_batches_from_earlier_run(
    spark, tmp_path, monkeypatch
):
    feeds_dir = write_tables(tmp_path / "feeds", make_edge_case_tables())
    output_dir = tmp_path / "output"
    extract.extract_in_batches(spark, feeds_dir, str(output_dir))
    filter_source_flights(feeds_dir, lambda gufi: gufi and gufi.endswith("1"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(
            extract,
            "pending_passes",
            interrupt_after_first_pass(extract.pending_passes),
        )
        extract.extract_in_batches(
            spark, feeds_dir, str(output_dir), batches_per_pass=2
        )
    with pytest.raises(MissingOutputError):
        engineer.build_training_table_in_batches(
            spark, feeds_dir, str(output_dir), from_extracts=True
        )
    expected = run_sql(feeds_dir, extract_sql.BATCH_INVENTORY)
    assert_same_rows(
        extract.extract_in_batches(spark, feeds_dir, str(output_dir), resume=True),
        expected,
    )
    track_count = sum(
        row["row_count"]
        for row in expected.to_pylist()
        if row["dataset"] == "track_feed"
    )
    assert (
        read_plain_csv(spark, output_dir / "extracts" / "track_feed").count()
        == track_count
        > 0
    )


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (
            partial(engineer.build_training_table_in_batches, resume=True),
            ["training", "training_batches"],
        ),
        (engineer.build_training_table, ["training", "flights"]),
        (extract.extract_and_save_all, ["track_feed", "flight_summary"]),
    ],
    ids=["resuming a finished run", "engineering", "extract"],
)
def test_rerun_on_empty_feeds_removes_stale_rows_from_storage(
    spark, tmp_path, job, names
):
    def count_stored_rows():
        if job is extract.extract_and_save_all:
            return [
                read_plain_csv(spark, tmp_path / "output" / "extracts" / name).count()
                for name in names
            ]
        return [
            spark.read.parquet(str(tmp_path / "output" / "tables" / name)).count()
            for name in names
        ]

    feeds_dir = write_tables(tmp_path / "feeds", make_edge_case_tables())
    job(spark, feeds_dir, str(tmp_path / "output"))
    assert all(count_stored_rows())
    job(
        spark,
        filter_source_flights(feeds_dir, lambda gufi: False),
        str(tmp_path / "output"),
    )
    assert count_stored_rows() == [0, 0]


def test_job_cleans_up_intermediate_tables(spark, awkward_dir, tmp_path):
    shared_folder = Folder(spark, get_shared_folder(spark))
    names_before = shared_folder.names()
    assert not engineer.build_flight_table(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert shared_folder.names() == names_before


def test_batches_can_be_built_from_saved_extracts(spark, awkward_dir, tmp_path):
    extract.extract_in_batches(spark, awkward_dir, str(tmp_path))
    result_df = engineer.build_training_table_in_batches(
        spark, awkward_dir, str(tmp_path), from_extracts=True
    )
    assert_same_rows(
        result_df.drop("train_sample"),
        run_sql(awkward_dir, engineer_sql.MERGED_BATCHES),
    )


def test_resume_rebuilds_batches_when_settings_change(spark, awkward_dir, tmp_path):
    job = engineer.build_training_table_in_batches
    job(spark, awkward_dir, str(tmp_path), parameters=replace(DEFAULTS, step_seconds=7))
    result_df = job(spark, awkward_dir, str(tmp_path), resume=True)
    assert_same_rows(
        result_df.drop("train_sample"),
        run_sql(awkward_dir, engineer_sql.MERGED_BATCHES),
    )


def test_backfill_is_idempotent_and_overwrites_only_affected_partitions(
    spark, awkward_dir, tmp_path
):
    run = Run.open(spark, awkward_dir)
    daily_table = StoredTable(
        spark, str(tmp_path), ["airport_icao", incremental.DATE_COLUMN]
    )
    estimates_df = run.extract("flow_estimates")
    incremental.overwrite_days_since(
        run, daily_table, estimates_df, "window_start - INTERVAL 1 DAY"
    )
    early_files, late_files = (
        list_data_files(tmp_path, f"*=2024-03-{day}/part-*") for day in ("08", "12")
    )
    incremental.overwrite_days_since(
        run, daily_table, estimates_df, incremental.FIRST_BATCH_END
    )
    assert early_files and early_files <= list_data_files(tmp_path)
    assert late_files and not late_files & list_data_files(tmp_path)
    assert_same_rows(daily_table.read().drop(incremental.DATE_COLUMN), estimates_df)


def test_snapshots_include_track_inputs_listed_in_spec(spark, awkward_dir):
    spec = replace(LANDING_SPEC, inputs=LANDING_SPEC.inputs + TRACK_SPEC.inputs)
    snapshots_df = Run.open(
        spark, awkward_dir, parameters=replace(DEFAULTS, spec=spec)
    ).snapshot_table()
    expected = run_sql(awkward_dir, timelines_sql.POSITIONS_ON_GRID).drop_columns(
        "position_age_seconds"
    )
    assert_same_rows(snapshots_df.select(*expected.column_names), expected)


def test_neighbour_count_in_spec_is_joined_on_time_bucket_start(spark, awkward_dir):
    name = "num_arrival_runway_best_time_m2_p2"
    spec = replace(
        LANDING_SPEC, inputs=(*LANDING_SPEC.inputs, Input(name, NUMBER, fill_value=0.0))
    )
    snapshots_df = Run.open(
        spark, awkward_dir, parameters=replace(DEFAULTS, spec=spec)
    ).snapshot_table()
    sql = f"""
    SELECT g.airport_icao, g.gufi, g.ts, n.{name}::DOUBLE AS {name}
    FROM ({timelines_sql.TIME_GRID}) g LEFT JOIN ({runways_sql.NEIGHBOUR_COUNTS}) n
        ON n.airport_icao = g.airport_icao AND n.gufi = g.gufi AND n.ts = time_bucket(INTERVAL 30 SECONDS, g.ts)
    """
    assert_same_rows(
        snapshots_df.select("airport_icao", "gufi", "ts", name),
        run_sql(awkward_dir, sql),
    )


def test_runways_are_unchanged_when_features_exceed_pack_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        runways, "PackedAsof", partial(runways.PackedAsof, max_rows_per_pack=8)
    )
    snapshots_df = Run.open(spark, awkward_dir).snapshot_table().drop("train_sample")
    assert_same_rows(snapshots_df, run_sql(awkward_dir, engineer_sql.SNAPSHOTS))


def test_any_transformer_can_be_the_runway_classifier(spark, awkward_dir):
    classifier = SQLTransformer(
        statement="SELECT *, '20' AS predicted_arrival_runway FROM __THIS__"
    )
    snapshots_df = replace(
        Run.open(spark, awkward_dir), runway_classifier=classifier
    ).snapshot_table()
    assert to_sorted_tuples(
        snapshots_df.select("predicted_arrival_runway").distinct()
    ) == [(None,), ("20",)]


@pytest.mark.parametrize(
    ("stand_in", "endings"),
    [("null", [""]), ("null_probabilities", ["_20", "_02", "_5"])],
)
def test_snapshots_without_runway_model_have_null_predictions(
    spark, awkward_dir, stand_in, endings
):
    snapshots_df = timelines.snapshots_without_runway_model(
        spark, awkward_dir, stand_in
    )
    prediction_columns = [
        name for name in snapshots_df.columns if name.startswith("predicted")
    ]
    assert prediction_columns == [
        f"predicted_arrival_runway{suffix}" for suffix in endings
    ]
    assert snapshots_df.dropna(how="all", subset=prediction_columns).isEmpty()
