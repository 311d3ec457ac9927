"""Build the split-adjusted panel of eligible stocks from listings, price bars and index data.

A symbol has at most one row per day, so per-symbol work always fits in a single task. A date has a row for every
symbol, so per-date work uses operators that can distribute it across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.finance import parse_par_value, restated_shares
from tickloom.functions.text import literal, format_literals
from tickloom.operators.columns import to_select_exprs, with_formulas
from tickloom.operators.joins import join_copartitioned, broadcast_daily
from tickloom.operators.ordering import with_average_ranks
from tickloom.operators.rolling import RollingWindows
from tickloom.sources.inputs import BAR_KEY, SCHEMAS, read_input
from tickloom.sources.jdbc import AnyDatabase, disable_string_pushdown

INPUT_TABLES = ("listings", "prices", "market_index")

# The exchange's terms for a stock certificate, a common share and a share without par value.
STOCK_CERTIFICATE = "주권"
COMMON_SHARE = "보통주"
NO_PAR = "무액면"
# Maps each headline index name to its main market.
HEADLINE_INDICES = {"코스피": "KOSPI", "코스닥": "KOSDAQ"}
MAIN_MARKETS = tuple(HEADLINE_INDICES.values())

IS_COMMON_STOCK = (
    f"security_type = {literal(STOCK_CERTIFICATE)} AND share_class = {literal(COMMON_SHARE)}"
    f" AND market IN ({format_literals(MAIN_MARKETS)})"
)
IS_STOCK_WITH_PAR = f"{IS_COMMON_STOCK} AND par != {literal(NO_PAR)}"
RANKED_COLUMNS = {"cap_rank": "cap", "value_rank": "traded_value"}
RANKS = tuple(name for rank in RANKED_COLUMNS for name in (rank, f"{rank}_pct"))
ADJUSTED_PRICE_COLUMNS = ("open", "high", "low", "close", "change")
FULL_HISTORY_WINDOW = "PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
# Default as-of date for computing a listing's age in reports.
REPORT_DATE = date(2024, 4, 1)
MAX_PUSHDOWN_SYMBOLS = 1000


@dataclass(frozen=True)
class Market:
    """The three input DataFrames of the stock jobs."""

    listings: DataFrame
    prices: DataFrame
    index: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Market":
        return cls(*(read_input(spark, data_dir, name) for name in INPUT_TABLES))

    @classmethod
    def read_database(
        cls,
        spark: SparkSession,
        database: AnyDatabase,
        listings: str = "listings",
        prices: str = "prices",
        index: str | DataFrame = "market_index",
    ) -> "Market":
        """Read the inputs from database tables in parallel, partitioned by date. `index` may also be a DataFrame.

        Column pruning and date filters are pushed down, so rows before the first session and bars after the last
        are never fetched. String comparisons are exact, regardless of the database's collation.
        """

        def read_table(input_name: str, table: str) -> DataFrame:
            schema = StructType.fromDDL(SCHEMAS[input_name])
            source_df = database.read(
                spark, table, split_by="trade_date", columns=schema.names
            )
            return disable_string_pushdown(source_df.to(schema))

        index_df = (
            read_table("market_index", index) if isinstance(index, str) else index
        )
        unfiltered = cls(
            read_table("listings", listings), read_table("prices", prices), index_df
        )
        date_col = F.col("trade_date")
        return cls(
            unfiltered.listings.filter(date_col >= unfiltered.span[0]),
            unfiltered.prices.filter(date_col.between(*unfiltered.span)),
            index_df,
        )

    def indices(self) -> DataFrame:
        """Return the latest version of the headline index metrics per date and market, with cross-market totals."""
        metric_columns = ", ".join(
            name for name in self.index.columns if name.startswith("mkt_")
        )
        latest_exprs = ", ".join(
            f"max_by(struct({literal(market)} AS market, {metric_columns}), version_ts)"
            f" FILTER (WHERE index_name = {literal(name)})"
            for name, market in HEADLINE_INDICES.items()
        )
        daily_df = (
            self._headline()
            .groupBy("trade_date")
            .agg(F.expr(f"array_compact(array({latest_exprs})) AS markets"))
        )
        total_exprs = {
            f"total_{name}": f"aggregate(markets, 0L, (total, market) -> total + coalesce(market.mkt_{name}, 0))"
            for name in ("cap", "value")
        }
        return daily_df.selectExpr(
            "trade_date", "inline(markets)", *to_select_exprs(total_exprs)
        )

    def calendar(self) -> DataFrame:
        """Return the trading dates of the headline indices, numbered in ascending and descending order."""
        sessions_df = self._headline().selectExpr(
            "sort_array(collect_set(trade_date)) AS sessions"
        )
        return sessions_df.selectExpr(
            """inline(transform(sessions, (session, place) -> struct(
                session AS trade_date,
                place + 1 AS session_no,
                size(sessions) - place AS sessions_from_end,
                get(sessions, place - 1) AS previous_date)))"""
        )

    @cached_property
    def span(self) -> tuple[date | None, date | None]:
        """The dates of the first and last trading sessions."""
        return tuple(
            self._headline().selectExpr("min(trade_date)", "max(trade_date)").first()
        )

    def is_eligible(self) -> Column:
        """Return a predicate matching listed common stocks with a par value on a main market."""
        first_session, last_session = self.span
        return (
            F.expr(IS_STOCK_WITH_PAR)
            & (F.col("listing_date") <= last_session)
            & (F.col("trade_date") >= first_session)
        )

    def universe(self) -> DataFrame:
        return self.listings.filter(self.is_eligible())

    def ranked_bars(self) -> DataFrame:
        """Return the bars of all symbols that were ever eligible, ranked per date by market cap and traded value."""
        bars_df = self.prices.filter(F.col("trade_date").between(*self.span))
        return rank_bars(bars_df, self.universe())

    def panel_listings(self) -> DataFrame:
        """Return the eligible listing rows that have index data for their date and market, with a numeric `par`."""
        key_expr = f"struct(trade_date AS session, {index_to_market_expr('index_name', HEADLINE_INDICES)} AS indexed)"
        coverage_df = self._headline().selectExpr(
            f"collect_set({key_expr}) AS days", "max(trade_date) AS last_session"
        )
        index_keys_df = broadcast_daily(
            coverage_df.selectExpr("inline(days)", "last_session")
        )
        join_condition = F.expr(
            "trade_date = session AND market = indexed AND listing_date <= last_session"
        )
        eligible_df = self.listings.filter(IS_STOCK_WITH_PAR).join(
            index_keys_df, join_condition, "left_semi"
        )
        return with_formulas(eligible_df, {"par": parse_par_value("par")})

    def panel(self) -> DataFrame:
        """Join `panel_listings` with their bars, split-adjusted to each symbol's latest par value, and index data.

        Requires one shuffle and leaves the rows partitioned by symbol and sorted by date.
        """
        joined_df = join_copartitioned(
            self.panel_listings(), self.prices, "symbol", "trade_date"
        )
        adjusted_df = add_split_adjusted_columns(
            joined_df.selectExpr(
                "*", f"last(par, true) OVER ({FULL_HISTORY_WINDOW}) AS adj_par"
            )
        )
        # Deduplicating on the join keys lets Spark eliminate this join from reports that use no index columns.
        join_keys = ["trade_date", "market"]
        return adjusted_df.join(
            broadcast_daily(self.indices().dropDuplicates(join_keys)), join_keys, "left"
        )

    def _headline(self) -> DataFrame:
        return self.index.filter(f"index_name IN ({format_literals(HEADLINE_INDICES)})")


def index_to_market_expr(index_name: str, market_by_index: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN {literal(name)} THEN {literal(market)}"
        for name, market in market_by_index.items()
    )
    return f"(CASE {index_name} {branches} END)"


def filter_by_symbols(df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Return the rows whose symbol appears in `symbols_df`."""
    return df.join(
        symbols_df.select("symbol").distinct(), "symbol", "left_semi"
    ).select(*df.columns)


def filter_by_symbols_with_pushdown(df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Like `filter_by_symbols`, for a materialized `symbols_df`. Small symbol sets are pushed down as an IN filter."""
    symbols = [
        row.symbol for row in symbols_df.select("symbol").take(MAX_PUSHDOWN_SYMBOLS + 1)
    ]
    return (
        df.filter(F.col("symbol").isin(symbols))
        if len(symbols) <= MAX_PUSHDOWN_SYMBOLS
        else filter_by_symbols(df, symbols_df)
    )


def rank_bars(bars_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Filter the bars to the symbols in `listings_df` and add the `RANKS` columns, computed per date."""
    return with_average_ranks(
        filter_by_symbols(bars_df, listings_df),
        "trade_date",
        "symbol",
        RANKED_COLUMNS,
        sized_by=bars_df,
    )


def add_split_adjusted_columns(df: DataFrame) -> DataFrame:
    """Add price, volume and share count columns restated from `par` to `adj_par`."""
    factor = "(adj_par / par)"
    price_exprs = {
        f"adj_{name}": f"{name} * {factor}"
        for name in ADJUSTED_PRICE_COLUMNS
        if name in df.columns
    }
    quantity_exprs = {
        "adj_volume": f"volume / {factor}",
        "adj_shares": restated_shares("shares", "par", "adj_par"),
    }
    return with_formulas(df, price_exprs | quantity_exprs)


def days_listed(as_of_date: date | None) -> str:
    """Return a SQL expression for the calendar days from `listing_date` to `as_of_date`, or to `trade_date` if None."""
    end_expr = f"DATE '{as_of_date.isoformat()}'" if as_of_date else "trade_date"
    return f"bigint(datediff({end_expr}, listing_date))"


def market_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics of the two headline indices per session, with cross-market totals."""
    return Market.read(spark, data_dir).indices()


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trading sessions, numbered from both ends so that dates can be picked by position."""
    return Market.read(spark, data_dir).calendar()


def eligible_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily listing rows of common stocks with a par value on the two main markets."""
    return Market.read(spark, data_dir).universe()


def cross_section_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stocks within each date by market cap and by traded value."""
    return Market.read(spark, data_dir).ranked_bars().select(*BAR_KEY, *RANKS)


def adjusted_panel(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return eligible listings and their bars, with prices, volumes and shares adjusted to the latest par value."""
    return (
        Market.read(spark, data_dir)
        .panel()
        .selectExpr(
            *BAR_KEY,
            *(
                "name",
                "market",
                "section",
                "security_type",
                "share_class",
                "listing_date",
            ),
            f"{days_listed(run_date)} AS days_listed",
            *("par", "adj_par", "shares", "adj_shares"),
            *(*ADJUSTED_PRICE_COLUMNS, "ret", "volume", "traded_value", "cap"),
            *(f"adj_{name}" for name in (*ADJUSTED_PRICE_COLUMNS, "volume")),
        )
    )


def par_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every split and reverse split, with the raw and adjusted ratios of the close to the previous close."""
    windows = RollingWindows("symbol", "trade_date")
    column_exprs = {
        "trade_date": "trade_date",
        "symbol": "symbol",
        "previous_date": windows.previous("trade_date"),
        "old_par": windows.previous("par"),
        "new_par": "par",
        "split_factor": f"{windows.previous('par')} / par",
        "raw_close_ratio": f"try_divide(close, {windows.previous('close')})",
        "adj_close_ratio": f"try_divide(adj_close, {windows.previous('adj_close')})",
    }
    with_par_df = Market.read(spark, data_dir).panel().filter("par IS NOT NULL")
    return windows.select(with_par_df, column_exprs).filter("old_par != new_par")


def panel_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source rows that the daily job would silently drop or store incomplete, one row per issue."""
    market = Market.read(spark, data_dir)
    index_keys_df = broadcast_daily(
        market.indices().selectExpr("trade_date", "market", "true AS indexed")
    )
    listings_df = market.listings.join(
        index_keys_df, ["trade_date", "market"], "left"
    ).select(
        *BAR_KEY,
        "indexed",
        F.coalesce(market.is_eligible(), F.lit(False)).alias("eligible"),
        F.expr(f"{parse_par_value('par')} IS NULL AS bad_par"),
    )
    any_null = " OR ".join(f"{name} IS NULL" for name in market.prices.columns)
    bars_df = market.prices.selectExpr(
        *BAR_KEY, *to_select_exprs({"incomplete": f"({any_null})"})
    )
    issue_conditions = {
        "no_index": "eligible AND indexed IS NULL",
        "no_bar": "eligible AND incomplete IS NULL",
        "bad_par": "eligible AND bad_par",
        "no_listing": "eligible IS NULL",
        "incomplete_bar": "incomplete",
    }
    issue_exprs = ", ".join(
        f"if({condition}, {literal(issue)}, NULL)"
        for issue, condition in issue_conditions.items()
    )
    joined_df = listings_df.join(bars_df, list(BAR_KEY), "full")
    return joined_df.selectExpr(
        *BAR_KEY, f"explode(array({issue_exprs})) AS issue"
    ).filter("issue IS NOT NULL")
