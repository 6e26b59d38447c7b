"""Tests for CSV I/O, stored tables, versioning, scratch storage and database query generation."""

from datetime import datetime, timedelta
from types import SimpleNamespace

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from glidepath.sources.csv_files import csv_reader, csv_writer
from glidepath.sources.database import bind_parameters, build_chunk_predicates
from glidepath.sources.filesystem import Folder
from glidepath.sources.scratch import materialize, get_shared_folder, workspace
from glidepath.sources.stored import MissingOutputError, StoredTable
from glidepath.sources.tables import Sources, collect_bounded
from glidepath.sources.versions import VersionedCsv
from tests.support import assert_same_rows, table, to_sorted_tuples

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic strings that cover CSV parsing edge cases.
    texts = [None, "", " ", '"', '""', "a,b", "\\", '\\"', "x\ny", "x\r\ny", "\r"]
    texts += ["#1", "02", "2E3", "NaN", "null", "迂"]
    numbers = [None, float("nan"), float("-inf"), 0.1 + 0.2, 1e-300]
    times = [None, 3600.000001, datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    schema = "text string, number double, time timestamp_ntz, last string"
    df = table(
        spark,
        schema,
        [
            (text, number, time, text)
            for text in texts
            for number in numbers
            for time in times
        ],
    )
    csv_writer(df).save(str(tmp_path / "rows"))
    assert_same_rows(csv_reader(spark).schema(schema).load(str(tmp_path / "rows")), df)


@pytest.mark.parametrize(
    "content", ["n\nseven\n", "other\n7\n"], ids=["malformed value", "wrong header"]
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(SPARK_EXCEPTIONS):
        csv_reader(spark).schema("n int").load(str(tmp_path)).collect()


@pytest.mark.parametrize("csv", [False, True], ids=["parquet", "csv"])
def test_replace_overwrites_only_target_partitions_even_with_empty_input(
    spark, tmp_path, csv
):
    stored_table = StoredTable(spark, str(tmp_path), ["k"], csv=csv)
    stored_table.replace(
        table(spark, "k string, v int", [("01", 1), ("b", 2), ("c", 3)]),
        ["01", "b", "c"],
    )
    stored_table.replace(table(spark, "k string, v int", [("b", 4)]), ["b", "c"])
    assert to_sorted_tuples(stored_table.read()) == [("01", 1), ("b", 4)]
    assert to_sorted_tuples(stored_table.read(["c"])) == []
    stored_table.replace(table(spark, "k string, v int", []), ["b"], order=["v"])
    assert to_sorted_tuples(stored_table.read()) == [("01", 1)]
    direct_reader = csv_reader(spark) if csv else spark.read.format("parquet")
    assert to_sorted_tuples(
        direct_reader.schema("v int, k string").load(str(tmp_path))
    ) == [(1, "01")]


def test_partition_values_may_contain_path_unsafe_characters(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), ["k"])
    rows = [("../a b:c=%*[x]{y}", 1), ("b", 2)]
    stored_table.replace(
        table(spark, "k string, v int", rows), [key for key, _ in rows]
    )
    assert to_sorted_tuples(stored_table.read([rows[0][0]])) == rows[:1]


def test_source_table_can_be_read_from_csv(spark, tmp_path):
    (tmp_path / "aircraft_classes.csv").write_text(
        'record_id,aircraft_type,category\n1,0640,""\n2,2E3,\n'
    )
    assert to_sorted_tuples(
        Sources(spark, str(tmp_path)).table("aircraft_classes")
    ) == [(1, "0640", ""), (2, "2E3", None)]


def test_partition_is_unreadable_after_failed_write(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), ["k"])
    stored_table.replace(
        table(spark, "k string, v bigint", [("a", 1), ("b", 2)]), ["a", "b"]
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        stored_table.replace(
            spark.range(1).selectExpr("'a' AS k", "1 div id AS v"), ["a"]
        )
    with pytest.raises(MissingOutputError, match="not completely stored for: a"):
        stored_table.read(["a", "b"])
    assert to_sorted_tuples(stored_table.read(["b"])) == [("b", 2)]


def test_versions_are_isolated_and_incomplete_versions_are_ignored(spark, tmp_path):
    store = VersionedCsv(spark, str(tmp_path))
    first, second = (store.save(table(spark, "v bigint", [(n,)])) for n in (1, 2))
    with pytest.raises(SPARK_EXCEPTIONS):
        store.save(spark.range(1).selectExpr("1 div id AS v"))
    assert store.names() == [first, second]
    assert (to_sorted_tuples(store.load(first)), to_sorted_tuples(store.load())) == (
        [(1,)],
        [(2,)],
    )
    with pytest.raises(MissingOutputError, match="no version yesterday"):
        store.load("yesterday")


def test_control_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("note.json", {"n": 1})
    with pytest.raises(FileExistsError):
        folder.write_json("note.json", {"n": 2})
    assert (folder.names(), folder.read_json("note.json")) == (["note.json"], {"n": 1})


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_workspace_is_deleted_on_context_exit(spark):
    with workspace(spark, "numbers") as store:
        first_file, *_ = store(spark.range(3)).inputFiles()
        assert Folder(spark, first_file).has("")
    assert not Folder(spark, first_file).has("")


def test_cluster_requires_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")


def test_bind_parameters_quotes_values_and_ignores_casts_and_string_literals():
    bound_sql = bind_parameters(
        "SELECT x::int, ':airport' WHERE a = :airport", {"airport": "O'HARE"}
    )
    assert bound_sql == "SELECT x::int, ':airport' WHERE a = 'O''HARE'"
    with pytest.raises(ValueError, match="unknown parameter :other"):
        bind_parameters("SELECT :other", {})


@pytest.mark.parametrize("days", [0.5, 1, 2, 3.5])
def test_every_row_falls_in_exactly_one_chunk(days):
    start = datetime(2024, 3, 1)
    predicates = build_chunk_predicates(
        "ts", start, start + timedelta(days=days), timedelta(days=1)
    )
    times = [None, *(start + timedelta(hours=12 * n) for n in range(-2, 10))]
    match_count_expr = " + ".join(
        f"coalesce({predicate}, false)::int" for predicate in predicates
    )
    match_counts = duckdb.execute(
        f"SELECT {match_count_expr} FROM (SELECT unnest(?) AS ts)", [times]
    ).fetchall()
    assert match_counts == [(1,)] * len(times)
