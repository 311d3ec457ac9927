"""Streaming deduplication of financial statement lines, where entire filings are delivered repeatedly."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.tables import AppendOnlyTable, create_table
from tickloom.streaming.runner import (
    StreamSourceConfig,
    StreamRunConfig,
    resolve_table_and_run,
    pre_aggregate,
)


def start_dedup_query(
    lines: DataFrame, table: AppendOnlyTable, run_config: StreamRunConfig
) -> StreamingQuery:
    """Deduplicate statement lines on the table's columns and append only new ones.

    The state holds a SHA-256 digest of each line rather than its text, which can be thousands of characters long.
    """
    hashed_df = lines.select(*table.schema.names).selectExpr(
        "*", "unhex(sha2(to_json(struct(*)), 256)) AS digest"
    )
    return run_config.publish(
        pre_aggregate(hashed_df, _deduplicate_by_digest)
        .dropDuplicates(["digest"])
        .drop("digest"),
        table,
        "append",
    )


def stream_statement_dedup(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    source_config: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Stream all available statement lines and return the deduplicated rows."""
    table_name, run_config = resolve_table_and_run(spark, table, checkpoint)
    lines = source_config.stream(spark, data_dir, "statement_lines")
    target_table = create_table(
        spark, table_name, lines.drop("version_ts").schema.toDDL()
    )
    start_dedup_query(lines, target_table, run_config).awaitTermination()
    return target_table.rows()


def _deduplicate_by_digest(lines: pa.Table) -> pa.Table:
    return lines.take(np.flatnonzero(~lines["digest"].to_pandas().duplicated()))
