"""Queries over the listings table: the security master, label encoding and relational database extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.ordering import (
    build_label_dictionary,
    sort_order,
    with_label_codes,
)
from tickloom.operators.relational import (
    Condition,
    filter_and_select,
    get_latest_with_last_non_null,
)
from tickloom.plans.market import COMMON_SHARE, MAIN_MARKETS, STOCK_CERTIFICATE
from tickloom.sources.inputs import BAR_KEY, read_input
from tickloom.sources.jdbc import AnyDatabase, matches_exactly, get_session_database
from tickloom.workspace import materialize


def latest_listing_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the security master: the latest listing per symbol, with its last non-null par value and section."""
    listings_df = read_input(spark, data_dir, "listings").select(
        *BAR_KEY, "name", "market", "section", "par", "shares"
    )
    return get_latest_with_last_non_null(
        listings_df, "symbol", "trade_date", ["par", "section"]
    )


def label_encode(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("market", "section", "share_class", "symbol"),
) -> DataFrame:
    """Encode categorical listing columns as dense integer codes in sorted order, for models that need numeric input."""
    listings_df = read_input(spark, data_dir, "listings")
    # Partition by column name so each dictionary is sized separately: small ones are broadcast even if symbol's is not.
    dictionary_df = materialize(
        build_label_dictionary(listings_df, columns), ["column_name"]
    )
    return with_label_codes(listings_df, dictionary_df, columns).select(
        *BAR_KEY, *(f"{name}_code" for name in columns)
    )


def relational_table_extract(
    spark: SparkSession,
    data_dir: str,
    database: AnyDatabase | None = None,
    columns: Sequence[str] = (
        "symbol AS code",
        "name",
        "market",
        "par",
        "listing_date",
    ),
    conditions: Sequence[Condition] | None = None,
    distinct: bool = True,
    order_by: Sequence[str] = ("code", "name", "market", "par", "listing_date"),
) -> DataFrame:
    """Append the listings to a database table and read back a row-numbered extract (common stocks by default)."""
    database = database or get_session_database(spark)
    if conditions is None:
        conditions = [
            matches_exactly("security_type", STOCK_CERTIFICATE),
            matches_exactly("share_class", COMMON_SHARE),
            matches_exactly("market", *MAIN_MARKETS),
        ]
    database.append(read_input(spark, data_dir, "listings"), "listings")
    stored_df = database.read(spark, "listings", split_by="trade_date")
    return filter_and_select(
        stored_df, columns, conditions, distinct=distinct, order=sort_order(order_by)
    )
