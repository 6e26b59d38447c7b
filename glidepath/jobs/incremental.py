"""Incremental loads of a saved extract, using either versioning or partition overwrite."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.times import operational_date
from glidepath.jobs.outputs import Outputs
from glidepath.operators.columns import union_by_name
from glidepath.operators.ordered import range_partition
from glidepath.plans.run import Run
from glidepath.plans.scope import AIRPORT
from glidepath.session import shuffle_partitions
from glidepath.sources.stored import StoredTable

DATE_COLUMN = "operational_date"
FIRST_BATCH_END = "window_start + make_dt_interval(batch_days)"


def versioned_extract_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save two versions of the flow estimates: each airport's first batch, then its full window.

    Returns the union of the first version, loaded by name, and the second, loaded as the latest.
    """
    run = Run.open(spark, data_dir)
    store = Outputs(spark, output_dir).extract_versions("flow_estimates")
    estimates = run.extract("flow_estimates")
    first_version = store.save(_filter_messages_before(run, estimates, FIRST_BATCH_END))
    store.save(estimates)
    return union_by_name(
        store.load(first_version).selectExpr(
            "'named' AS loaded_as", "1 AS version_no", "*"
        ),
        store.load().selectExpr("'latest' AS loaded_as", "2 AS version_no", "*"),
    )


def backfill_operational_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each airport's first batch of flow estimates partitioned by day, then backfill the full window.

    The first run ends partway through an operational day, so the second overwrites that partition.
    Returns the run number, row count and flight count for each daily partition.
    """
    run = Run.open(spark, data_dir)
    table = Outputs(spark, output_dir).table(
        "flow_estimates_by_day", [AIRPORT, DATE_COLUMN]
    )
    estimates = run.extract("flow_estimates")
    lookback_start = f"window_start - INTERVAL {run.parameters.lookback_hours} HOURS"
    first_batch = _filter_messages_before(run, estimates, FIRST_BATCH_END)
    overwrite_days_since(
        run, table, first_batch.withColumn("run_no", F.lit(1)), lookback_start
    )
    overwrite_days_since(
        run, table, estimates.withColumn("run_no", F.lit(2)), FIRST_BATCH_END
    )
    grouped = table.read().groupBy(AIRPORT, DATE_COLUMN, "run_no")
    return grouped.agg(
        F.expr("count(*) AS row_count"), F.expr("count(DISTINCT gufi) AS flight_count")
    )


def overwrite_days_since(
    run: Run, table: StoredTable, messages: DataFrame, since: str
) -> None:
    """Overwrite each airport's daily partitions from the operational date of ``since`` through its window end.

    ``since`` is a SQL timestamp expression that may reference airport settings. Earlier partitions are unchanged.
    """
    start_hour = run.parameters.day_start_hour
    bounds = run.scope.settings("tz_name", "window_end", f"{since} AS since").select(
        AIRPORT,
        "tz_name",
        operational_date("since", "tz_name", start_hour).alias("first_day"),
        operational_date("window_end", "tz_name", start_hour).alias("last_day"),
    )
    partitions = [
        f"{airport_code}/{first_day + timedelta(days=offset)}"
        for airport_code, _, first_day, last_day in bounds.collect()
        for offset in range((last_day - first_day).days + 1)
    ]
    df = (
        messages.join(F.broadcast(bounds), AIRPORT)
        .withColumn(DATE_COLUMN, operational_date("ts", "tz_name", start_hour))
        .filter(f"{DATE_COLUMN} BETWEEN first_day AND last_day")
        .select(*messages.columns, DATE_COLUMN)
    )
    # Range partition by time so each task writes few daily partitions and skewed days are split across tasks.
    table.replace(
        range_partition(
            df, [AIRPORT, "ts", "record_id"], shuffle_partitions(run.spark)
        ),
        partitions,
    )


def _filter_messages_before(run: Run, messages: DataFrame, end: str) -> DataFrame:
    return run.scope.attach(messages, f"{end} AS _end").filter("ts < _end").drop("_end")
