"""Helpers for creating a Spark session and working with its configuration."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
PYTHON_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_BATCH_BYTES = "12m"
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The feature job alone generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for the jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core in local mode."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if configured_partitions := initial_partitions or spark.conf.get(
        SHUFFLE_SETTING, None
    ):
        return int(configured_partitions)
    return (
        spark.sparkContext.defaultParallelism
        if is_single_process(spark)
        else int(spark.conf.get(SHUFFLE_SETTING))
    )


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` ahead of expensive per-key work, if there is a core for every shuffle partition.

    Adaptive query execution (AQE) coalesces small shuffle partitions by byte size. When every partition has its own
    core, coalescing only leaves cores idle, so the partition count is set explicitly.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get(SHUFFLE_SETTING))
    return (
        df.repartition(num_partitions, key)
        if num_partitions <= spark.sparkContext.defaultParallelism
        else df
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the user has already configured it.

    Spark reads this setting at execution time, so it is left set on the session.
    """
    if spark.conf.get(PYTHON_BATCH_SETTING, None) is None:
        spark.conf.set(PYTHON_BATCH_SETTING, PYTHON_BATCH_BYTES)


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that the user has already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
