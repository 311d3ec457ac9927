"""Schemas and readers for the input tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.text import quoted

CHANNELS = ("load_1", "load_2", "load_3", "load_4", "load_5", "load_6", "temperature")
TARGET = "temperature"
BAR_KEY = ("trade_date", "symbol")
# Window lengths, in trading sessions, over which the upstream job reports index returns.
INDEX_RETURN_LENGTHS = (5, 20, 60, 120, 240, 720)

_BAR_SCHEMA = (
    "trade_date date, symbol string, open double, high double, low double, close double, change double, ret double, "
    "volume bigint, traded_value bigint, cap bigint"
)

SCHEMAS = {
    "listings": (
        "trade_date date, symbol string, name string, market string, section string, security_type string, "
        "share_class string, par string, shares bigint, listing_date date"
    ),
    "prices": _BAR_SCHEMA,
    "market_index": (
        "version_ts timestamp_ntz, trade_date date, index_family string, index_name string, mkt_cap bigint, "
        "mkt_value bigint, mkt_ret double, "
        + ", ".join(f"mkt_ret_{length} double" for length in INDEX_RETURN_LENGTHS)
    ),
    "index_quotes": (
        "trade_date date, index_family string, index_name string, close double, ret double, volume bigint, "
        "traded_value bigint, cap bigint"
    ),
    "price_revisions": f"revision_id bigint, version_ts timestamp_ntz, {_BAR_SCHEMA}",
    "bar_uploads": (
        "upload_id bigint, version_ts string, trade_date string, symbol string, close string, ret string, "
        "volume string, traded_value string, cap string, remark string"
    ),
    "statement_lines": (
        "version_ts timestamp_ntz, company_id string, filing_id string, fiscal_year string, report_code string, "
        "consolidation string, statement string, account_id string, account_name string, account_detail string, "
        "sort_order int, amount bigint, prior_amount bigint"
    ),
    "series_catalog": "series_id bigint, series_name string, freq string",
    "series_readings": "series_id bigint, ts timestamp_ntz, "
    + ", ".join(f"{name} double" for name in CHANNELS),
    "series_csv_lines": "file_id bigint, line_no int, line string",
    "forecast_points": (
        "run_id string, series_id bigint, split string, origin timestamp_ntz, step int, channel string, "
        "pred double, actual double"
    ),
}


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def read_readings(
    spark: SparkSession, data_dir: str, channels: Sequence[str]
) -> DataFrame:
    """Read `series_readings` with the given channels, which may have any names and numeric types."""
    if set(channels) <= set(CHANNELS):
        return read_input(spark, data_dir, "series_readings")
    raw_df = spark.read.parquet(input_path(data_dir, "series_readings"))
    column_types = {"series_id": "bigint", "ts": "timestamp_ntz"} | dict.fromkeys(
        channels, "double"
    )
    return raw_df.selectExpr(
        *(
            f"cast({quoted(name)} AS {column_types[name]}) AS {quoted(name)}"
            for name in column_types
        )
    )


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    tables: Sequence[str],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement against the given input tables, binding `parameters` to its `:name` markers."""
    for table in tables:
        read_input(spark, data_dir, table).createOrReplaceTempView(table)
    return spark.sql(statement, args=dict(parameters or {}))
