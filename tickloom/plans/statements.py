"""Load financial statement lines, which have no primary key, and audit them for duplicates."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.columns import to_agg_columns
from tickloom.operators.duplicates import (
    find_duplicate_keys,
    count_duplicates,
    estimate_duplicates,
    find_duplicate_key_rows,
)
from tickloom.operators.relational import filter_and_select
from tickloom.sources.inputs import SCHEMAS, read_input
from tickloom.sources.tables import create_table, create_scratch_database

log = logging.getLogger(__name__)

# Natural key that should be unique within a single load.
LINE_KEY = (
    "company_id",
    "filing_id",
    "fiscal_year",
    "report_code",
    "consolidation",
    "statement",
    "account_id",
    "account_name",
    "account_detail",
)
REPORT_COLUMNS = (
    "company_id",
    "fiscal_year",
    "report_code",
    "consolidation",
    "statement",
)


def statement_duplicate_audit(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("version_ts", *LINE_KEY),
    probe: str = "sort_order",
) -> DataFrame:
    """Find keys duplicated within a load, distinguishing exact duplicates from conflicting lines."""
    return find_duplicate_keys(
        read_input(spark, data_dir, "statement_lines"), keys, probe
    )


def statement_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of every duplicated key, across all loads, for comparison."""
    return find_duplicate_key_rows(
        read_input(spark, data_dir, "statement_lines"),
        LINE_KEY,
        "version_ts",
        "sort_order",
    )


def statement_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across loads and count the occurrences of each."""
    return count_duplicates(
        read_input(spark, data_dir, "statement_lines"), ignored=["version_ts"]
    )


def distinct_loaded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reports already loaded for each company."""
    return filter_and_select(
        read_input(spark, data_dir, "statement_lines"), REPORT_COLUMNS, distinct=True
    )


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate key rate per fiscal year and statement, as a cheap check before a full audit."""
    return estimate_duplicates(
        read_input(spark, data_dir, "statement_lines"),
        LINE_KEY,
        ["fiscal_year", "statement"],
    )


def statement_keyless_append(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    cutover: datetime = datetime(2022, 1, 1),
) -> DataFrame:
    """Append the lines loaded before `cutover`, upsert the rest, and aggregate the stored rows per filing.

    The table has no primary key, so the upsert behaves like an append and duplicates are preserved.
    """
    lines = read_input(spark, data_dir, "statement_lines")
    target = create_table(
        spark,
        table or f"{create_scratch_database(spark)}.statement_lines",
        SCHEMAS["statement_lines"],
    )
    is_before_cutover = f"version_ts < TIMESTAMP_NTZ '{cutover.isoformat()}'"
    appended_count = target.append(lines.filter(is_before_cutover))
    upserted_count = target.upsert(lines.filter(f"NOT {is_before_cutover}"))
    log.info(
        "Appended %d and upserted %d lines into %s.",
        appended_count,
        upserted_count,
        target.name,
    )
    agg_exprs = {
        "stored_rows": "count(*)",
        "loads": "count(DISTINCT version_ts)",
        "last_load": "max(version_ts)",
        "amount_total": "sum(cast(amount AS decimal(38,0)))",
    }
    return (
        target.rows().groupBy("company_id", "filing_id").agg(*to_agg_columns(agg_exprs))
    )
