"""Spark runtime utilities: shared scratch storage, size estimates and concurrent writes."""

from __future__ import annotations

import atexit
import pickle
import re
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from typing import Any

from pyspark import Broadcast, StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A row group cannot be split across tasks, and highly compressible data would put too many rows in one.
SCRATCH_ROW_GROUP_ROWS = 250_000

# Minimum input size that justifies the overhead of a separate task.
MIN_BYTES_PER_TASK = 64 * 1024

_temp_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "disposable_scratch", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary folder, which
    is deleted on process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{_get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _get_application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/tillhouse-{spark.sparkContext.applicationId}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so its rows, partitioning and order stay stable."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def new_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Like :func:`new_scratch_folder`, but deleted when the enclosing :func:`tidy_scratch`, if any, exits."""
    tracked_folders = _temp_folders.get()
    if tracked_folders is None:
        return new_scratch_folder(spark, purpose)
    folder = ManagedFolder(spark, _get_application_folder(spark), purpose)
    tracked_folders.append(folder)
    return f"{folder.path}/rows"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` once as a scratch Parquet table that later steps can read with column pruning."""
    spark = df.sparkSession
    path = new_temp_folder(spark, purpose)
    df.write.option("parquet.block.row.count.limit", SCRATCH_ROW_GROUP_ROWS).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def tidy_scratch() -> Iterator[None]:
    """On exit, delete the tables that :func:`written` created in this block or decorated function.

    Use it only around work whose results are all persisted elsewhere.
    """
    tracked_folders: list[ManagedFolder] = []
    token = _temp_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value for actions run inside the block, then restore it."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing to one task per core, instead of one per path, for readers created in the block."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the plan's size estimate is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split across all cores. Larger inputs are unchanged.

    Useful before expensive parsing, since a few megabytes of Parquet can hold a lot of text.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    is_small = size_bytes < num_cores * _get_sql_conf(df).filesOpenCostInBytes()
    return df.repartition(num_partitions) if is_small and num_partitions > 1 else df


def materialize_for_stats(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to get reliable size statistics, unless it already fits the broadcast threshold.

    Spark estimates a filter or aggregation of a large table to be about as large as the table.
    Writing it out gives the actual size, which can avoid shuffling the other side of a join.
    """
    return df if fits_broadcast(df) else written(df, purpose)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's code by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size, including its classes registered via :func:`register_pickle_by_value`."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_run_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a path-safe run name that sorts chronologically."""
    return timestamp.strftime("%Y%m%d_%H%M%S_%f")
