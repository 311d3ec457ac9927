"""Streaming jobs for sensor readings and scored forecasts."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tickloom.functions.text import quoted
from tickloom.operators.columns import to_agg_columns, with_formulas
from tickloom.operators.metrics import MEAN_ERROR_EXPRS, IS_SCORED
from tickloom.sources.inputs import CHANNELS
from tickloom.sources.tables import AppendOnlyTable, Layout, create_table
from tickloom.streaming.runner import (
    StreamSourceConfig,
    StreamRunConfig,
    resolve_table_and_run,
    pre_aggregate,
)

DAILY_KEY = ("run_id", "split", "origin_date")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def create_window_table(spark: SparkSession, name: str) -> AppendOnlyTable:
    columns_ddl = (
        "batch_id bigint, series_id bigint, start_ts timestamp_ntz, origin timestamp_ntz, "
        "inputs array<array<double>>, ready boolean"
    )
    return create_table(spark, name, columns_ddl, Layout(["series_id"], ["batch_id"]))


def start_latest_window_query(
    readings: DataFrame,
    table: AppendOnlyTable,
    run_config: StreamRunConfig,
    length: int = 96,
    channels: Sequence[str] = CHANNELS,
) -> StreamingQuery:
    """Keep each series' latest `length` distinct readings in state and write the windows updated by each micro-batch."""
    num_channels = len(channels)

    def update_state(
        key: tuple[int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_timestamps, previous_values = state.get if state.exists else (b"", b"")
        timestamps = np.frombuffer(previous_timestamps, np.int64)
        values = np.frombuffer(previous_values).reshape(-1, num_channels)
        for pdf in pdf_iter:
            timestamps, unique_indices = np.unique(
                np.concatenate([timestamps, pdf["micros"].to_numpy()]),
                return_index=True,
            )
            values = np.vstack([values, pdf.to_numpy(dtype=float)[:, -num_channels:]])[
                unique_indices[-length:]
            ]
            timestamps = timestamps[-length:]
        if timestamps.tobytes() != previous_timestamps:
            state.update((timestamps.tobytes(), values.tobytes()))
            is_ready = len(timestamps) == length and not np.isnan(values).any()
            window = {
                "start_ts": timestamps[0],
                "origin": timestamps[-1],
                "inputs": values.ravel(),
                "ready": is_ready,
            }
            yield pd.DataFrame([{"series_id": key[0]} | window])

    micros_expr = f"timestampdiff(MICROSECOND, {_EPOCH}, ts)"
    with_micros_df = readings.selectExpr(
        "series_id", f"{micros_expr} AS micros", *map(quoted, channels)
    )
    by_series = pre_aggregate(
        with_micros_df, partial(_get_latest_readings, length)
    ).groupBy("series_id")
    output_schema = "series_id bigint, start_ts bigint, origin bigint, inputs array<double>, ready boolean"
    updates_df = by_series.applyInPandasWithState(
        update_state,
        output_schema,
        "times binary, readings binary",
        "update",
        "NoTimeout",
    )
    output_exprs = {
        name: f"timestampadd(MICROSECOND, {name}, {_EPOCH})"
        for name in ("start_ts", "origin")
    }
    output_exprs[
        "inputs"
    ] = f"""transform(sequence(0, size(inputs) - 1, {num_channels}),
        row -> array({", ".join(f"nanvl(inputs[row + {offset}], NULL)" for offset in range(num_channels))}))"""
    return run_config.publish(with_formulas(updates_df, output_exprs), table, "update")


def create_daily_metrics_table(spark: SparkSession, name: str) -> AppendOnlyTable:
    columns_ddl = (
        "batch_id bigint, run_id string, split string, origin_date date, points bigint, "
        "mae double, mse double, rmse double"
    )
    return create_table(spark, name, columns_ddl, Layout(DAILY_KEY, ["batch_id"]))


def start_daily_metrics_query(
    points_df: DataFrame, table: AppendOnlyTable, run_config: StreamRunConfig
) -> StreamingQuery:
    """Aggregate forecast errors by run, split and origin date, and write the groups updated by each micro-batch."""
    errors_df = points_df.where(IS_SCORED).selectExpr(
        "*", "date(origin) AS origin_date", "pred - actual AS error"
    )
    metric_exprs = {"points": "count(*)"} | MEAN_ERROR_EXPRS
    return run_config.publish(
        errors_df.groupBy(*DAILY_KEY).agg(*to_agg_columns(metric_exprs)),
        table,
        "update",
    )


def stream_latest_window(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    source_config: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Stream all available readings and return each series' latest model input window and whether it is complete."""
    table_name, run_config = resolve_table_and_run(spark, table, checkpoint)
    target_table = create_window_table(spark, table_name)
    start_latest_window_query(
        source_config.stream(spark, data_dir, "series_readings"),
        target_table,
        run_config,
    ).awaitTermination()
    return target_table.current().drop("batch_id")


def stream_forecast_metrics(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    source_config: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Stream all available forecast points and return error metrics by run, split and origin date."""
    table_name, run_config = resolve_table_and_run(spark, table, checkpoint)
    target_table = create_daily_metrics_table(spark, table_name)
    start_daily_metrics_query(
        source_config.stream(spark, data_dir, "forecast_points"),
        target_table,
        run_config,
    ).awaitTermination()
    return target_table.current().drop("batch_id")


def _get_latest_readings(length: int, readings: pa.Table) -> pa.Table:
    distinct_keys_pdf = (
        readings.select(["series_id", "micros"]).to_pandas().drop_duplicates()
    )
    return readings.take(
        distinct_keys_pdf.sort_values("micros")
        .groupby("series_id")
        .tail(length)
        .index.to_numpy()
    )
