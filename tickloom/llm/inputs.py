"""Read corpus tables and locate tokenizer files.

Each table is a Parquet file or directory named `<name>.parquet`. The tables and their required columns are `documents`
(doc_id, text), `labels` (doc_id, quality), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import estimate_size_in_bytes
from tickloom.sources.inputs import input_path

TOKENIZER_VARIABLE = "TOKENIZER_DIR"
BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "12m"

# Spark's default minimum file split size. A quarter of this is already enough text to justify a task.
_SMALLEST_SPLIT_BYTES = 4 << 20
_TASK_BYTES = _SMALLEST_SPLIT_BYTES // 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its full stored schema."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning by id if the table is too small for Spark to create a split per core."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_in_bytes(docs)
    num_tasks = min(size_bytes // _TASK_BYTES, num_cores)
    return (
        docs.repartition(num_tasks, "doc_id")
        if num_tasks > 1 and size_bytes < num_cores * _SMALLEST_SPLIT_BYTES
        else docs
    )


def fingerprint_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> str:
    """Fingerprint tables by their file paths, sizes and modification times, without reading file contents."""
    paths = [input_path(data_dir, table) for table in tables]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "format_string('%016x', bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python, unless the session already configures it.

    Joins fill the executor heap, and at Spark's default of 64 MB the buffers and Python workers need another gigabyte
    of overhead. Jobs return lazily evaluated DataFrames, so the setting is left on the session.
    """
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_BYTES))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get(TOKENIZER_VARIABLE)):
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_VARIABLE}."
        )
    return Path(tokenizer_dir, name)
