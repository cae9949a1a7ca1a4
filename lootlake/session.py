"""Spark session setup, shared scratch storage and job execution utilities."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lootlake.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 has no min/max statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ADAPTIVE_CACHING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("lootlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="lootlake-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so the DataFrame is broadcast only if it is small. The files are deleted when
    the enclosing `temporary_scratch` block exits, or at application exit if there is none.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.partitionBy(*partition_by).parquet(path)
    if (scratch_paths := _materialized_paths.get(None)) is None:
        Folder(spark, path).remove_on_exit()
    else:
        scratch_paths.append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


@contextmanager
def temporary_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the directories that `materialize` created within the block.

    Yields a function for materializing results that must outlive the block.
    """
    scratch_paths: list[str] = []
    outer_context = copy_context()
    token = _materialized_paths.set(scratch_paths)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _materialized_paths.reset(token)
        for path in scratch_paths:
            Folder(spark, path).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in executor memory and on disk for the duration of the block.

    Enables adaptive sizing of cached partitions unless the session configures it explicitly.
    Without it, a small table would be written as one tiny file per shuffle partition.
    """
    if rows.sparkSession.conf.get(_ADAPTIVE_CACHING, None) is None:
        rows.sparkSession.conf.set(_ADAPTIVE_CACHING, True)
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, records: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata records without starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Sequence[Item],
    workers: int = 8,
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""
    if workers == 1:
        return [job(item) for item in items]
    pool = ThreadPoolExecutor(workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def make_portable(func: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func


def summarize_error(error: Exception) -> str:
    """Return the error message without the JVM stack trace."""
    return str(error).partition("\n\tat ")[0]
