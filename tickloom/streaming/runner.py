"""Shared utilities for streaming jobs: reading inputs in micro-batches and running checkpointed queries."""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import SHUFFLE_SETTING, default_settings, get_shuffle_partitions
from tickloom.sources.inputs import SCHEMAS, input_path
from tickloom.sources.tables import AppendOnlyTable, create_scratch_database
from tickloom.workspace import escaped, new_scratch_path

# Records can arrive arbitrarily late, so state is never evicted. Store it on disk rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default every key is looked up before it is written, only to report `numRowsTotal` in a query's progress.
DISABLE_STATE_ROW_COUNT_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}
STATE_PARTITIONS = 48
PRE_AGGREGATION_BYTES = 64 * 2**20
MAX_BATCH_BYTES = 16 * 2**30

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamSourceConfig:
    """File source options: an optional directory that overrides `data_dir`, and the maximum micro-batch size.

    A micro-batch always reads whole files, and at least one even if it exceeds the limit.
    """

    folder: str | None = None
    batch_bytes: int = MAX_BATCH_BYTES

    def stream(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Read an input table as a file stream. Files are read in place so that checkpoints remain valid."""
        # A glob pattern also matches a single-file table, whereas a plain path must be a directory.
        path = input_path(escaped(self.folder or data_dir), f"{{{name}}}")
        return (
            spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", self.batch_bytes)
            .parquet(path)
        )


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint, trigger and compaction settings. A job resumes from its checkpoint, and its tables are tied to it.

    With an `interval` such as '1 minute' the job keeps running; otherwise it processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None
    compact_every: int = 50

    def load_id(self, batch_id: int) -> str:
        """Return a deterministic load ID, which makes writes idempotent when a batch is replayed after a failure."""
        return f"stream-{hashlib.sha256(self.checkpoint.encode()).hexdigest()[:12]}-{batch_id:012d}"

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(batch_handler)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        spark = stream_df.sparkSession
        with default_settings(
            spark,
            ROCKSDB_STATE_STORE_CONF
            | {SHUFFLE_SETTING: str(get_shuffle_partitions(spark))},
        ):
            return writer.start()

    def append(
        self, table: AppendOnlyTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Write a micro-batch exactly once. For versioned tables, periodically compact periods with many loads."""
        if table.has_load(self.load_id(batch_id)):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        if table.layout.version and (batch_id + 1) % self.compact_every == 0:
            table.compact(min_loads=max(self.compact_every // 2, 2))
        if "batch_id" in table.layout.version:
            batch_df = batch_df.selectExpr("*", f"{batch_id}L AS batch_id")
        table.append(batch_df, self.load_id(batch_id))

    def publish(
        self, stream_df: DataFrame, table: AppendOnlyTable, output_mode: str
    ) -> StreamingQuery:
        """Start a query that appends each micro-batch of the stream to a table."""
        with state_partitions(stream_df.sparkSession):
            return self.start(
                stream_df,
                lambda batch_df, batch_id: self.append(table, batch_df, batch_id),
                output_mode,
            )


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Cap the partitions of stateful queries first started in this block at `STATE_PARTITIONS`, or the core count if higher.

    Every task reports metrics for all partitions' state stores, so the data sent to the driver grows quadratically
    with the partition count. State is stored on disk, so it can grow without needing more partitions.
    """
    max_partitions = max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    with default_settings(spark, {SHUFFLE_SETTING: str(get_shuffle_partitions(spark))}):
        configured_partitions = spark.conf.get(SHUFFLE_SETTING)
        spark.conf.set(
            SHUFFLE_SETTING, str(min(int(configured_partitions), max_partitions))
        )
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_SETTING, configured_partitions)


def resolve_table_and_run(
    spark: SparkSession, table: str | None, checkpoint: str | None
) -> tuple[str, StreamRunConfig]:
    """Return a job's table name and run config. Pass both `table` and `checkpoint` to resume, or neither to start fresh."""
    if (table is None) != (checkpoint is None):
        raise ValueError(
            "A checkpoint records what its table holds, so give both or neither."
        )
    return table or f"{create_scratch_database(spark)}.streamed", StreamRunConfig(
        checkpoint or new_scratch_path(spark, "stream")
    )


def pre_aggregate(
    stream_df: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply `reduce_fn` within each input partition so that hot keys send fewer rows to the stateful operator.

    Stateful operators other than aggregations have no map-side combine before their shuffle.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= PRE_AGGREGATION_BYTES:
                yield from reduce_fn(pa.Table.from_batches(buffer)).to_batches()
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from reduce_fn(pa.Table.from_batches(buffer)).to_batches()

    return stream_df.mapInArrow(reduce_partition, stream_df.schema)
