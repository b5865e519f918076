"""Shared storage for intermediate results, so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from firstlight.files import ManagedDirectories

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="firstlight-"))
    return context.getCheckpointDir()


def resolve_job_folder(
    spark: SparkSession, name: str, folder_override: str | None = None
) -> str:
    """Return ``folder_override`` if given, otherwise a unique path under the shared folder."""
    if folder_override:
        return folder_override.rstrip("/")
    return f"{get_shared_folder(spark)}/firstlight/{name}-{uuid4().hex}"


def new_run_folder(job_folder: str) -> str:
    """Return a unique, timestamped path under ``job_folder``, so runs never overwrite each other."""
    return f"{job_folder}/run-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid4().hex[:8]}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back to truncate their lineage.

    The result uses the ``reader`` session if given, otherwise the session of ``rows``.
    """
    return _materialize_to_parquet(
        rows, _scratch_folder.get(), reader or rows.sparkSession
    )


def _materialize_to_parquet(
    rows: DataFrame, folder: str | None, spark: SparkSession
) -> DataFrame:
    path = f"{folder}/{uuid4().hex}" if folder else resolve_job_folder(spark, "scratch")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that ``materialize`` created inside this context.

    Yields a function like ``materialize`` for results that must outlive the context.
    """
    managed_dirs = ManagedDirectories(spark)
    outer_folder = _scratch_folder.get()
    folder = (
        f"{get_shared_folder(spark)}/firstlight/{managed_dirs.new_name('scratch-')}"
    )
    token = _scratch_folder.set(folder)
    try:
        yield lambda rows: _materialize_to_parquet(rows, outer_folder, spark)
    finally:
        _scratch_folder.reset(token)
        managed_dirs.discard(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk until the context exits; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; wait for all and raise if any failed."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
