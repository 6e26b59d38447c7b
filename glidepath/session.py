"""Spark session setup for the CLI, and helpers for running jobs concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These defaults do not affect results. Cluster and caller settings take precedence.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
FILE_WRITERS_PER_TASK = 16


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    conf = SparkConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return (
        SparkSession.builder.appName("glidepath")
        .config(conf=conf)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


def enable_concurrent_writers(spark: SparkSession) -> int:
    """Enable concurrent output file writers unless already configured, and return the per-task limit.

    Without them, a partitioned write first sorts each task's rows, which are far larger in memory than in Parquet.
    A task that reaches the limit falls back to sorting its remaining rows. The setting is never restored,
    because that would break a write that another thread has already planned without the sort.
    """
    if spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None:
        spark.conf.set(MAX_FILE_WRITERS_KEY, FILE_WRITERS_PER_TASK)
    return int(spark.conf.get(MAX_FILE_WRITERS_KEY))


def choose_task_count(
    spark: SparkSession, row_count: int, rows_per_task: tuple[int, int]
) -> int:
    """Choose one task per core, adjusted to the (min, max) ``rows_per_task`` bounds, with at least two tasks."""
    min_rows, max_rows = rows_per_task
    return max(
        min(math.ceil(row_count / min_rows), spark.sparkContext.defaultParallelism),
        math.ceil(row_count / max_rows),
        2,
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items, submitting their Spark jobs concurrently. Return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    return map_concurrently(spark, lambda step: step(), steps)
