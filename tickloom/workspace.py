"""Utilities for scratch and output directories on storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.text import quoted
from tickloom.session import default_settings, is_single_process

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A single row can be several megabytes, so check the page size more often than the default of every 100 rows.
_LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "8"}
# Clean up shuffle files after the write; otherwise they use disk space until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PUBLISHED_MARKER = "_PUBLISHED"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, fully qualified path under the checkpoint directory."""
    return qualify_path(spark, f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}")


def create_mounted_scratch_dir(spark: SparkSession) -> str | None:
    """Create a shared scratch directory that is deleted on application exit and return its local path.

    Return None if the storage does not use the `file` scheme (e.g. HDFS or S3).
    """
    fs, path = _get_fs_and_path(spark, new_scratch_path(spark, "scratch"))
    if path.toUri().getScheme() != "file":
        return None
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return path.toUri().getPath()


def materialize_to_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to `folder` as Parquet using `publishing`, then read it back."""
    with publishing(df.sparkSession, folder) as staging_dir:
        _write_parquet(df, staging_dir, partition_by)
    return _read_parquet(df, folder, partition_by)


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that is renamed to `folder` only if the block succeeds.

    This makes it safe to rerun an interrupted or completed job. Any previous output is moved to a sibling `_replaced`
    directory for manual cleanup. Raises FileExistsError if `folder` is non-empty and is not a published output.
    """
    target_dir = qualify_path(spark, folder)
    parent_dir, _, dir_name = target_dir.rpartition("/")
    if glob_paths(spark, target_dir, "*") and not is_published(spark, target_dir):
        raise FileExistsError(f"{folder} holds files that are not an earlier output.")
    staging_dir = f"{parent_dir}/_staging-{uuid.uuid4().hex}"
    yield staging_dir
    fs, marker_path = _get_fs_and_path(spark, f"{staging_dir}/{_PUBLISHED_MARKER}")
    fs.createNewFile(marker_path)
    if fs.exists(_get_fs_and_path(spark, target_dir)[1]):
        move_dir(
            spark, target_dir, f"{parent_dir}/_replaced/{dir_name}-{uuid.uuid4().hex}"
        )
    move_dir(spark, staging_dir, target_dir)


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains the success marker written by `publishing`."""
    return bool(glob_paths(spark, folder, _PUBLISHED_MARKER))


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back to avoid recomputation.

    The data survives executor loss and is deleted on application exit.
    """
    scratch_dir = new_scratch_path(df.sparkSession, "scratch")
    _write_parquet(df, scratch_dir, partition_by)
    fs, path = _get_fs_and_path(df.sparkSession, scratch_dir)
    fs.deleteOnExit(path)
    return _read_parquet(df, scratch_dir, partition_by)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch directory when the block exits. Use this in long-running jobs."""
    scratch_dir = new_scratch_path(df.sparkSession, "scratch")
    try:
        _write_parquet(df, scratch_dir)
        yield _read_parquet(df, scratch_dir)
    finally:
        delete_owned_dir(df.sparkSession, scratch_dir)


def delete_owned_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created during this run."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.makeQualified(path).toString()


def escaped(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat a path such as `out[1]` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths of files and directories under `folder` that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, f"{escaped(folder)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def move_dir(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"{source} could not be renamed to {target}.")


def _write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_LARGE_ROW_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
            folder
        )


def _read_parquet(
    source_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    stored_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
        escaped(folder)
    )
    return (
        stored_df.select(*map(quoted, source_df.columns)) if partition_by else stored_df
    )


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
