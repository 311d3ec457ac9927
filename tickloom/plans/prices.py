"""Price table maintenance: merge revisions, load uploads and inspect the stored data."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.finance import to_stored_symbol
from tickloom.functions.parsing import without_markers
from tickloom.operators.columns import with_formulas
from tickloom.operators.conform import try_conform
from tickloom.operators.joins import anti_join_existing
from tickloom.operators.ordering import sort_order, with_global_row_number
from tickloom.operators.relational import (
    Condition,
    combine_conditions,
    counts_and_bounds,
    get_latest_versions,
    explode_matching_filters,
    union_distinct,
)
from tickloom.plans.market import STOCK_CERTIFICATE
from tickloom.sources.inputs import BAR_KEY, read_input, run_sql
from tickloom.sources.tables import (
    DEFAULT_GRAIN,
    AppendOnlyTable,
    KeyedTable,
    Layout,
    create_table,
    create_scratch_database,
)
from tickloom.workspace import materialize, new_scratch_path, materialize_to_parquet

log = logging.getLogger(__name__)

# The revision with the latest timestamp takes precedence; ties go to the one that arrived last.
REVISION_ORDER = ("version_ts", "revision_id")

UPLOAD_COLUMNS = (
    "upload_id bigint, version_ts timestamp_ntz, trade_date date, symbol string, close decimal(18,3), "
    "ret decimal(18,3), volume decimal(18,3), traded_value bigint, cap bigint"
)

BAR_FILTERS = {
    "all_of": (
        "AND",
        ["trade_date BETWEEN DATE '2022-01-03' AND DATE '2023-12-28'", "", "ret >= 5"],
    ),
    "any_of": ("OR", ["ret <= -10", "", "volume = 0"]),
    "history": ("AND", ["trade_date < DATE '2022-01-03'"]),
    "unfiltered": ("AND", []),
}
VOLUME_SCOPES = {"all": "", "halted": "volume = 0", "negative": "volume < 0"}

MONTHLY_SUMMARY_SQL = """
    SELECT trunc(trade_date, 'month') AS month,
           market,
           count(*) AS bars,
           count(DISTINCT symbol) AS symbols,
           count_if(volume = 0) AS halted_bars,
           sum(cast(traded_value AS decimal(38,0))) AS traded_value,
           max(cap) AS max_cap
    FROM listings JOIN prices USING (trade_date, symbol)
    WHERE security_type = :security_type
    GROUP BY 1, 2
"""


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    return get_latest_versions(revisions_df, BAR_KEY, REVISION_ORDER)


def init_price_table(
    bars_df: DataFrame, name: str | None = None, grain: str = DEFAULT_GRAIN
) -> KeyedTable:
    """Create a table keyed by date and symbol and seed it with `bars_df`. A non-empty table is left unchanged."""
    spark = bars_df.sparkSession
    layout = Layout(key=BAR_KEY, date_column="trade_date", grain=grain)
    table = create_table(
        spark,
        name or f"{create_scratch_database(spark)}.prices",
        bars_df.schema.toDDL(),
        layout,
    )
    if table.is_empty():
        table.upsert(bars_df)
    return table


def load_uploads(
    uploads_df: DataFrame, table: AppendOnlyTable, quarantine_dir: str
) -> tuple[int, DataFrame]:
    """Append the text rows that conform to the table schema and write the rest to a new directory in `quarantine_dir`.

    Returns the appended row count and the rejected rows, with their parsed values, `unfit_columns` and `raw` strings.
    """
    layout = table.layout
    normalized_df = with_formulas(
        uploads_df,
        {"symbol": to_stored_symbol(without_markers("symbol")), "raw": "struct(*)"},
    )
    typed_df = try_conform(normalized_df, table.schema, layout.key, carry=["raw"])
    has_key_and_version = " AND ".join(
        f"{name} IS NOT NULL" for name in (*layout.key, *layout.version)
    )
    is_valid = f"size(unfit_columns) = 0 AND {has_key_and_version}"
    validated_df = materialize(
        with_formulas(
            typed_df, {"raw": f"if({is_valid}, NULL, raw)", "accepted": is_valid}
        )
    )

    rejected_df = materialize_to_parquet(
        validated_df.filter("NOT accepted").drop("accepted"),
        f"{quarantine_dir}/load={uuid.uuid4().hex}",
    )
    accepted_df = validated_df.filter("accepted").drop(
        "accepted", "raw", "unfit_columns"
    )
    appended_count = 0 if accepted_df.isEmpty() else table.append(accepted_df)
    log.info(
        "Appended %d uploaded rows to %s; rejected ones are in %s.",
        appended_count,
        table.name,
        quarantine_dir,
    )
    return appended_count, rejected_df


def price_upsert(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    grain: str = DEFAULT_GRAIN,
) -> DataFrame:
    """Upsert the latest revision of each bar into the price table, replacing whole rows, and return the table."""
    price_table = init_price_table(read_input(spark, data_dir, "prices"), table, grain)
    upserted_count = price_table.upsert(_materialize_delivered_bars(spark, data_dir))
    log.info("Merged %d bars into %s.", upserted_count, price_table.name)
    return price_table.rows()


def price_append_missing(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    grain: str = DEFAULT_GRAIN,
) -> DataFrame:
    """Append the incoming bars missing from the price table, leaving existing rows unchanged, and return the table."""
    price_table = init_price_table(read_input(spark, data_dir, "prices"), table, grain)
    appended_count = price_table.append_missing(
        _materialize_delivered_bars(spark, data_dir)
    )
    log.info("Appended %d bars to %s.", appended_count, price_table.name)
    return price_table.rows()


def bar_upload_load(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    quarantine_dir: str | None = None,
    grain: str = DEFAULT_GRAIN,
) -> DataFrame:
    """Load bars uploaded as text into a typed, versioned table and return both the stored and rejected rows."""
    uploads_df = read_input(spark, data_dir, "bar_uploads")
    layout = Layout(BAR_KEY, ["version_ts", "upload_id"], "trade_date", grain)
    target_table = create_table(
        spark,
        table or f"{create_scratch_database(spark)}.uploaded_bars",
        UPLOAD_COLUMNS,
        layout,
    )
    _, rejected_df = load_uploads(
        uploads_df,
        target_table,
        quarantine_dir or new_scratch_path(spark, "quarantine"),
    )
    stored_df = target_table.rows().selectExpr("*", "true AS accepted")
    return stored_df.unionByName(
        rejected_df.selectExpr(*target_table.schema.names, "false AS accepted")
    )


def latest_version_read(
    spark: SparkSession,
    data_dir: str,
    conditions: Sequence[Condition] = ("volume > 0",),
) -> DataFrame:
    """Return the latest revision of each bar, filtering after deduplication so stale revisions are never returned."""
    revisions_df = read_input(spark, data_dir, "price_revisions")
    value_columns = [
        name for name in revisions_df.columns if name not in (*BAR_KEY, *REVISION_ORDER)
    ]
    return (
        get_latest_revisions(revisions_df)
        .filter(combine_conditions(conditions))
        .select(*BAR_KEY, *REVISION_ORDER, *value_columns)
    )


def filter_predicates(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, tuple[str, Sequence[Condition]]] = BAR_FILTERS,
) -> DataFrame:
    """Return the bars matching each named filter, whose conditions are combined with its AND or OR operator."""
    predicates = {
        name: combine_conditions(conditions, operator)
        for name, (operator, conditions) in filters.items()
    }
    matched_df = explode_matching_filters(
        read_input(spark, data_dir, "prices"), predicates
    )
    return matched_df.select("filter_name", *BAR_KEY, "close", "ret", "volume")


def sql_monthly_market_summary(
    spark: SparkSession,
    data_dir: str,
    statement: str = MONTHLY_SUMMARY_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement over `listings` and `prices`; by default a monthly stock trading summary per market."""
    parameters = (
        {"security_type": STOCK_CERTIFICATE} if parameters is None else parameters
    )
    return run_sql(spark, data_dir, statement, ["listings", "prices"], parameters)


def table_counts_bounds(
    spark: SparkSession,
    data_dir: str,
    scopes: Mapping[str, str] = VOLUME_SCOPES,
    include_max: bool = True,
    include_min: bool = True,
) -> DataFrame:
    """Return row counts and the min/max date and close for the price table and for the latest revisions."""
    sources = {
        "prices": read_input(spark, data_dir, "prices"),
        "revisions": get_latest_revisions(
            read_input(spark, data_dir, "price_revisions")
        ),
    }
    min_max_columns = {"date": "trade_date", "close": "close"}
    price_stats_df, revision_stats_df = (
        counts_and_bounds(
            df, scopes, ["close"], min_max_columns, include_max, include_min
        ).select(F.lit(name).alias("source"), "*")
        for name, df in sources.items()
    )
    return price_stats_df.unionByName(revision_stats_df)


def sorted_price_rows(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("trade_date", "cap", "symbol"),
    descending: Sequence[str] = ("trade_date", "cap"),
) -> DataFrame:
    """Assign a global row number to all bars; by default the latest date and the largest market cap come first."""
    output_columns = dict.fromkeys([*BAR_KEY, "cap", "close", *columns])
    return with_global_row_number(
        read_input(spark, data_dir, "prices").select(*output_columns),
        sort_order(columns, descending),
    )


def union_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of the stored bars and all revisions."""
    revisions_df = read_input(spark, data_dir, "price_revisions").drop(*REVISION_ORDER)
    return union_distinct(read_input(spark, data_dir, "prices"), revisions_df)


def rows_not_in_table(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the revisions that match no stored bar on `columns`, which defaults to all shared columns."""
    return anti_join_existing(
        read_input(spark, data_dir, "price_revisions"),
        read_input(spark, data_dir, "prices"),
        columns,
    )


def _materialize_delivered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest revisions, because a table reads each batch twice: to validate its keys and to merge it."""
    return materialize(
        get_latest_revisions(read_input(spark, data_dir, "price_revisions")).drop(
            *REVISION_ORDER
        )
    )
