"""Check that streaming jobs match batch results after crashes, restarts and late-arriving data."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from glidepath.plans.run import Run
from glidepath.queries import extracts_sql, streams_sql
from glidepath.sources.schemas import MESSAGE_FEEDS
from glidepath.streaming import jobs
from glidepath.streaming.feeds import read_live_feeds
from glidepath.streaming.sinks import DAY, DailyLog, UpsertTable, day_of
from tests.support import assert_same_rows, run_sql, table, to_sorted_tuples

BATCH_REFERENCE_SQL = {
    jobs.flow_estimate_ingest: streams_sql.DISTINCT_FLOW_ESTIMATES,
    jobs.first_tracked: extracts_sql.FIRST_TRACKED,
    jobs.current_best_estimate: streams_sql.CURRENT_ESTIMATES,
    jobs.landing_position: extracts_sql.LANDING_POSITION,
    jobs.hourly_estimate_error: streams_sql.HOURLY_ERRORS,
}


def write_input_batch(data_dir, input_dir, batch_index):
    """Write every other row of each feed to `input_dir`. The tables are shuffled, so many rows arrive days late."""
    for name in MESSAGE_FEEDS:
        feed = pq.read_table(f"{data_dir}/{name}.parquet")
        (input_dir / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            feed.take(list(range(batch_index, feed.num_rows, 2))),
            input_dir / name / f"{batch_index}.parquet",
        )


def crash_after_write(write_fn):
    def write_and_crash(*args, **kwargs):
        write_fn(*args, **kwargs)
        raise RuntimeError("stopped between writing a batch and recording it as done")

    return write_and_crash


@pytest.mark.parametrize("job", BATCH_REFERENCE_SQL, ids=lambda job: job.__name__)
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    input_dir = tmp_path / "inbox"
    start_job = partial(
        job,
        Run.open(spark, awkward_dir),
        read_live_feeds(spark, str(input_dir)),
        str(tmp_path / "table"),
    )
    write_input_batch(awkward_dir, input_dir, 0)
    start_job().catch_up()

    write_input_batch(awkward_dir, input_dir, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped between"
    ):
        patch.setattr(UpsertTable, "upsert", crash_after_write(UpsertTable.upsert))
        patch.setattr(
            DailyLog, "append_unseen", crash_after_write(DailyLog.append_unseen)
        )
        start_job().catch_up()

    assert_same_rows(
        start_job().catch_up(), run_sql(awkward_dir, BATCH_REFERENCE_SQL[job])
    )


def test_micro_batch_reads_only_affected_day_partitions(spark, tmp_path):
    def make_events(*days):
        return table(
            spark, "ts timestamp_ntz", [(86_400 * day,) for day in days]
        ).withColumn(DAY, day_of("ts"))

    sink = DailyLog(spark, str(tmp_path), make_events().schema)
    sink.append(make_events(1, 2, 3, 4), 0)
    assert {
        path.split("/")[-3] for path in sink.days_of(make_events(2, 9)).inputFiles()
    } == {"day=2024-03-12"}


def test_upsert_is_idempotent_and_compacts_batches(spark, tmp_path):
    def make_updates(batch_id):
        return table(spark, "k string, total bigint", [("a", 2**batch_id)])

    def merge_totals(df):
        return df.groupBy("k").agg(F.sum("total").alias("total"))

    sink = UpsertTable(
        spark, str(tmp_path), make_updates(0).schema, merge_totals, fan_in=2
    )
    assert to_sorted_tuples(sink.read()) == []
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7]:
        sink.upsert(make_updates(batch_id), batch_id)
        assert to_sorted_tuples(sink.read()) == [("a", 2 ** (batch_id + 1) - 1)]
    assert all("micro_batch-7" in path for path in sink.read().inputFiles())
