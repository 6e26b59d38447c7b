"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import io
import logging
import posixpath
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from glidepath.session import enable_concurrent_writers
from glidepath.sources.filesystem import Folder, make_timestamped_name

log = logging.getLogger(__name__)

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
JOB_SCRATCH_KEY = "glidepath.scratch"
LIBRARY_ARCHIVE = "glidepath-modules.zip"

# Computes a table once and returns its stored copy.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach. Only a local session may go without naming one."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if named:
        return named
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="glidepath-"))
    return context.getCheckpointDir()


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder in the shared space. It lasts as long as the application, or as a job that ``frees_scratch``."""
    parent = spark.sparkContext.getLocalProperty(JOB_SCRATCH_KEY) or get_shared_folder(
        spark
    )
    return Folder(spark, parent).temporary_folder(purpose)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a job whose result reads only its outputs: remove its temporary folders as soon as it returns."""

    @wraps(job)
    def run(spark: SparkSession, *arguments: Any, **options: Any) -> DataFrame:
        context = spark.sparkContext
        outer = context.getLocalProperty(JOB_SCRATCH_KEY)
        with Folder(spark, get_shared_folder(spark)).passing_folder(
            job.__name__
        ) as folder:
            # Unlike a session setting, a local property reaches this job's threads and no others.
            context.setLocalProperty(JOB_SCRATCH_KEY, folder)
            try:
                return job(spark, *arguments, **options)
            finally:
                context.setLocalProperty(JOB_SCRATCH_KEY, outer)

    return run


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Where a job stores its outputs: the caller's choice, or else a new folder in the shared space."""
    if chosen:
        return chosen
    path = posixpath.join(
        get_shared_folder(spark), f"glidepath-{make_timestamped_name()}"
    )
    log.info("no output folder given; writing to %s", path)
    return path


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once, for a plan that reads them several times.

    Unlike a cache, the written copy outlives the loss of executors. It also lets each reader
    prune columns, and gives the optimizer a measured size to choose joins by.
    """
    return _write_and_reload(
        rows, temporary_folder(rows.sparkSession, purpose), partition_by
    )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """A ``materialize`` for inner steps, whose copies are removed when the block ends.

    Within the block, a step's shuffle files are freed as soon as it has finished. Whatever is
    read afterwards must not depend on the copies: ``materialize`` it before leaving.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        with Folder(spark, get_shared_folder(spark)).passing_folder(purpose) as folder:
            yield lambda rows: _write_and_reload(
                rows, posixpath.join(folder, uuid.uuid4().hex)
            )
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, for readers that need the very same partitions, in the same order, every time."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Let Python tasks import this library, whether or not it is installed on the executors."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    if not package.is_dir() or any(
        name.endswith(LIBRARY_ARCHIVE) for name in context.listFiles
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    folder = Folder(spark, temporary_folder(spark, "library"))
    folder.write_bytes(LIBRARY_ARCHIVE, content.getvalue())
    context.addPyFile(folder.path_of(LIBRARY_ARCHIVE))


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    if partition_by:
        enable_concurrent_writers(rows.sparkSession)
    rows.write.parquet(path, mode="append", partitionBy=list(partition_by))
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.select(*rows.columns) if partition_by else stored
