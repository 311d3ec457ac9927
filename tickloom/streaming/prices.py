"""Streaming jobs for price bars, revisions and listings."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tickloom.operators.columns import to_agg_columns, with_formulas
from tickloom.operators.momentum import MomentumConfig
from tickloom.operators.relational import get_latest_versions
from tickloom.plans.market import (
    IS_COMMON_STOCK,
    Market,
    filter_by_symbols_with_pushdown,
    add_split_adjusted_columns,
)
from tickloom.plans.prices import REVISION_ORDER, get_latest_revisions
from tickloom.session import default_settings
from tickloom.sources.inputs import BAR_KEY, read_input
from tickloom.sources.tables import DEFAULT_GRAIN, AppendOnlyTable, Layout, create_table
from tickloom.streaming.runner import (
    DISABLE_STATE_ROW_COUNT_CONF,
    StreamSourceConfig,
    StreamRunConfig,
    resolve_table_and_run,
    state_partitions,
)
from tickloom.workspace import materialized

MOVING_AVERAGE_LENGTH = 20

_RAW_COLUMNS = ("trade_date", "symbol", "par", "close", "volume", "shares")
_ADJUSTED_COLUMNS = (
    "batch_id bigint, trade_date date, symbol string, par bigint, close double, volume bigint, shares bigint, "
    "adj_par bigint, adj_close double, adj_volume double, adj_shares bigint"
)
_PAR_COLUMNS = (
    "batch_id bigint, symbol string, latest struct<trade_date: date, par: bigint>"
)
_INDICATOR_COLUMNS = f"close double, close_ma_{MOVING_AVERAGE_LENGTH} double, macd double, macd_signal double, rsi double"
_TOTAL_COLUMN_TYPES = {
    "stocks": "bigint",
    "advancers": "bigint",
    "cap": "decimal(38,0)",
    "traded_value": "decimal(38,0)",
}


def init_versioned_price_table(
    bars_df: DataFrame, name: str, grain: str = DEFAULT_GRAIN
) -> AppendOnlyTable:
    """Create a price table versioned by revision. If it is empty, seed it with `bars_df` as the unrevised versions."""
    null_version_exprs = [
        "cast(NULL AS timestamp_ntz) AS version_ts",
        "bigint(NULL) AS revision_id",
    ]
    seed_df = bars_df.selectExpr(
        *BAR_KEY, *null_version_exprs, f"* EXCEPT ({', '.join(BAR_KEY)})"
    )
    layout = Layout(BAR_KEY, REVISION_ORDER, "trade_date", grain)
    table = create_table(bars_df.sparkSession, name, seed_df.schema.toDDL(), layout)
    if table.is_empty():
        table.append(seed_df)
    return table


def merge_revisions(
    revisions_df: DataFrame, table: AppendOnlyTable, run_config: StreamRunConfig
) -> StreamingQuery:
    """Upsert each micro-batch by appending its rows as new versions, which avoids rewriting existing data."""
    return run_config.start(
        revisions_df,
        lambda batch_df, batch_id: run_config.append(
            table, get_latest_revisions(batch_df), batch_id
        ),
    )


def create_restatement_tables(
    spark: SparkSession, name: str, grain: str = DEFAULT_GRAIN
) -> tuple[AppendOnlyTable, AppendOnlyTable]:
    """Create the versioned table of split-adjusted bars and a small lookup table of each symbol's latest par value."""
    bars_table = create_table(
        spark,
        name,
        _ADJUSTED_COLUMNS,
        Layout(BAR_KEY, ["batch_id"], "trade_date", grain),
    )
    return bars_table, bars_table.sibling(
        "pars", _PAR_COLUMNS, Layout(["symbol"], ["batch_id"])
    )


def restate_on_splits(
    market: Market,
    bars_table: AppendOnlyTable,
    par_table: AppendOnlyTable,
    run_config: StreamRunConfig,
) -> StreamingQuery:
    """Write split-adjusted bars for the streaming listings, restating a symbol's history when its par value changes.

    Existing bars are read only when a micro-batch changes a par value. The par table is written last, so a batch
    replayed after a failure sees the same par values as its first attempt.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings_df = (
            replace(market, listings=batch_df)
            .panel_listings()
            .select(*BAR_KEY, "par", "shares")
        )
        with materialized(_get_par_updates(listings_df, par_table)) as par_updates_df:
            min_date, max_date, any_changed = par_updates_df.selectExpr(
                "min(first_date)", "max(last_date)", "any(changed)"
            ).first()
            prices_df = market.prices.where(
                F.col("trade_date").between(min_date, max_date)
            )
            raw_bars_df = listings_df.join(prices_df, list(BAR_KEY), "left").select(
                *_RAW_COLUMNS
            )
            if any_changed:
                history_df = filter_by_symbols_with_pushdown(
                    bars_table.rows(), par_updates_df.where("changed")
                )
                raw_bars_df = raw_bars_df.union(
                    get_latest_versions(history_df, BAR_KEY, ["batch_id"]).select(
                        *_RAW_COLUMNS
                    )
                )
            with_par_df = raw_bars_df.join(
                par_updates_df.selectExpr("symbol", "latest.par AS adj_par"), "symbol"
            )
            run_config.append(
                bars_table, add_split_adjusted_columns(with_par_df), batch_id
            )
            run_config.append(
                par_table, par_updates_df.select("symbol", "latest"), batch_id
            )

    return run_config.start(market.listings, process_batch)


def create_indicator_table(spark: SparkSession, name: str) -> AppendOnlyTable:
    columns_ddl = f"batch_id bigint, symbol string, bars bigint, trade_date date, {_INDICATOR_COLUMNS}"
    return create_table(spark, name, columns_ddl, Layout(["symbol"], ["batch_id"]))


def track_indicators(
    bars_df: DataFrame,
    table: AppendOnlyTable,
    run_config: StreamRunConfig,
    momentum_config: MomentumConfig = MomentumConfig(),
) -> StreamingQuery:
    """Write the latest indicators for each symbol that appears in a micro-batch.

    A late bar affects every subsequent average, so the state holds each symbol's full history of closing prices, at
    16 bytes per trading day.
    """

    def update_state(
        key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_history = np.frombuffer(state.get[0] if state.exists else b"").reshape(
            -1, 2
        )
        combined = np.vstack(
            [
                previous_history,
                *(pdf[["day", "close"]].to_numpy(dtype=float) for pdf in pdf_iter),
            ]
        )
        history = combined[np.unique(combined[:, 0], return_index=True)[1]]
        state.update((history.tobytes(),))
        days, closes = history.T
        indicators = momentum_config.lines(closes)
        moving_avg = (
            closes[-MOVING_AVERAGE_LENGTH:].mean()
            if len(closes) >= MOVING_AVERAGE_LENGTH
            else np.nan
        )
        latest_bar = {
            "symbol": key[0],
            "bars": len(closes),
            "trade_date": int(days[-1]),
            "close": closes[-1],
        }
        latest_indicators = {
            name: indicators[name][-1] for name in ("macd", "macd_signal", "rsi")
        }
        yield pd.DataFrame(
            [
                latest_bar
                | {f"close_ma_{MOVING_AVERAGE_LENGTH}": moving_avg}
                | latest_indicators
            ]
        )

    by_symbol = bars_df.selectExpr(
        "symbol", "unix_date(trade_date) AS day", "close"
    ).groupBy("symbol")
    output_schema = f"symbol string, bars bigint, trade_date int, {_INDICATOR_COLUMNS}"
    updates_df = by_symbol.applyInPandasWithState(
        update_state, output_schema, "history binary", "update", "NoTimeout"
    )
    return run_config.publish(
        with_formulas(updates_df, {"trade_date": "date_from_unix_date(trade_date)"}),
        table,
        "update",
    )


def create_totals_table(spark: SparkSession, name: str) -> AppendOnlyTable:
    columns_ddl = "batch_id bigint, trade_date date, market string, " + ", ".join(
        map(" ".join, _TOTAL_COLUMN_TYPES.items())
    )
    return create_table(
        spark, name, columns_ddl, Layout(["trade_date", "market"], ["batch_id"])
    )


def aggregate_market_totals(
    listings_df: DataFrame,
    bars_df: DataFrame,
    table: AppendOnlyTable,
    run_config: StreamRunConfig,
) -> StreamingQuery:
    """Join the common stock listing and bar streams, in either arrival order, and incrementally update daily totals."""
    common_stocks_df = listings_df.where(IS_COMMON_STOCK).select(*BAR_KEY, "market")
    bar_metrics_df = bars_df.selectExpr(
        *BAR_KEY, "ret > 0 AS rose", "cap", "traded_value"
    )
    joined_df = common_stocks_df.join(bar_metrics_df, list(BAR_KEY)).selectExpr(
        "trade_date",
        "market",
        "1L AS stocks",
        "if(rose, 1L, 0L) AS advancers",
        *(
            f"cast(coalesce({name}, 0) AS {_TOTAL_COLUMN_TYPES[name]}) AS {name}"
            for name in ("cap", "traded_value")
        ),
        "true AS is_new",
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df.unionByName(
            table.current().selectExpr("* EXCEPT (batch_id)", "false AS is_new")
        )
        agg_exprs = {name: f"sum({name})" for name in _TOTAL_COLUMN_TYPES} | {
            "is_new": "any(is_new)"
        }
        totals_df = combined_df.groupBy(*table.layout.key).agg(
            *to_agg_columns(agg_exprs)
        )
        run_config.append(table, totals_df.where("is_new").drop("is_new"), batch_id)

    with state_partitions(joined_df.sparkSession), default_settings(
        joined_df.sparkSession, DISABLE_STATE_ROW_COUNT_CONF
    ):
        return run_config.start(joined_df, update_totals)


def stream_price_upsert(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    source_config: StreamSourceConfig = StreamSourceConfig(),
    grain: str = DEFAULT_GRAIN,
) -> DataFrame:
    """Stream all available revisions into the price table and return the latest version of each bar."""
    table_name, run_config = resolve_table_and_run(spark, table, checkpoint)
    target_table = init_versioned_price_table(
        read_input(spark, data_dir, "prices"), table_name, grain
    )
    merge_revisions(
        source_config.stream(spark, data_dir, "price_revisions"),
        target_table,
        run_config,
    ).awaitTermination()
    return target_table.current()


def stream_split_restatement(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    source_config: StreamSourceConfig = StreamSourceConfig(),
    grain: str = DEFAULT_GRAIN,
) -> DataFrame:
    """Stream all available listings and return the split-adjusted bars."""
    table_name, run_config = resolve_table_and_run(spark, table, checkpoint)
    market = replace(
        Market.read(spark, data_dir),
        listings=source_config.stream(spark, data_dir, "listings"),
    )
    bars_table, par_table = create_restatement_tables(spark, table_name, grain)
    restate_on_splits(market, bars_table, par_table, run_config).awaitTermination()
    return bars_table.current().select(
        *BAR_KEY, "par", "adj_par", "adj_close", "adj_volume", "adj_shares"
    )


def stream_price_indicators(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    source_config: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Stream all available bars and return each symbol's latest moving average, MACD and RSI of unadjusted closes."""
    table_name, run_config = resolve_table_and_run(spark, table, checkpoint)
    target_table = create_indicator_table(spark, table_name)
    track_indicators(
        source_config.stream(spark, data_dir, "prices"), target_table, run_config
    ).awaitTermination()
    return target_table.current().drop("batch_id")


def stream_listing_bar_join(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    source_config: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Stream all available listings and bars and return the daily totals for each market."""
    table_name, run_config = resolve_table_and_run(spark, table, checkpoint)
    listings_df, bars_df = (
        source_config.stream(spark, data_dir, input_name)
        for input_name in ("listings", "prices")
    )
    target_table = create_totals_table(spark, table_name)
    aggregate_market_totals(
        listings_df, bars_df, target_table, run_config
    ).awaitTermination()
    return target_table.current().drop("batch_id")


def _get_par_updates(listings_df: DataFrame, par_table: AppendOnlyTable) -> DataFrame:
    """Return each incoming symbol's date range, its `latest` par value and date, and whether the stored par `changed`."""
    agg_exprs = {
        "arrived": "max(struct(trade_date, par)) FILTER (WHERE par IS NOT NULL)",
        "first_date": "min(trade_date)",
        "last_date": "max(trade_date)",
    }
    existing_pars_df = par_table.current().selectExpr(
        "symbol", "latest AS known", "true AS is_stored"
    )
    joined_df = (
        listings_df.groupBy("symbol")
        .agg(*to_agg_columns(agg_exprs))
        .join(existing_pars_df, "symbol", "left")
    )
    changed_expr = "is_stored AND latest.par IS DISTINCT FROM known.par"
    return joined_df.selectExpr(
        "*", "greatest(arrived, known) AS latest", f"{changed_expr} AS changed"
    )
