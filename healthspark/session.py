"""SparkSession utilities for scratch space, caching, configuration and concurrent jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from healthspark.errors import InvalidArgumentError
from healthspark.sources.filesystem import Folder

Result = TypeVar("Result")

_COALESCE_CACHED_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_CONF_LOCK = threading.RLock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder that all executors can access until the application ends.

    The folder is created under ``spark.checkpoint.dir`` or the SparkContext's checkpoint
    directory. One of them must be set unless Spark is running in local mode.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise InvalidArgumentError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    parent = Folder(spark, checkpoint_dir or tempfile.gettempdir())
    return parent.make_temporary(f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back.

    This truncates the lineage in a way that tolerates executor loss.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    spark = rows.sparkSession
    with settings(spark, get_unset_defaults(spark, _COALESCE_CACHED_PARTITIONS_CONF)):
        rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, for calls that take a snapshot of it."""
    with _CONF_LOCK:
        previous_conf = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not already set in the session configuration."""
    with _CONF_LOCK:
        return {
            key: defaults[key] for key in defaults if spark.conf.get(key, None) is None
        }


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently. Wait for all before raising the first error."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
