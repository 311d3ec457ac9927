"""Reports built on the daily features: signal screens, forward returns, top traded stocks and market breadth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.finance import to_stored_symbol
from tickloom.functions.text import literal
from tickloom.operators.columns import to_agg_columns
from tickloom.operators.ordering import sort_order
from tickloom.operators.relational import top_n_per_key
from tickloom.plans.features import Features
from tickloom.plans.market import Market
from tickloom.sources.inputs import BAR_KEY, read_input

# Prices within this tolerance are treated as equal.
PRICE_TOLERANCE = 1e-6
# A breakpoint's relative rank error is at most 1 / BREAKPOINT_ACCURACY.
BREAKPOINT_ACCURACY = 1000


def latest_signal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest occurrence of each technical signal per stock, with the stock's current indicators."""
    features = Features()
    signals = features.settings.signals
    indicator_columns = ["rsi", "close_ma_20_disparity", "volume_surge_1"]
    features_df = features.select(
        Market.read(spark, data_dir).panel(),
        [*BAR_KEY, *signals, *indicator_columns],
        row_no=features.windows.so_far("count(*)"),
    )
    signal_structs = ", ".join(
        f"""struct(
            {literal(signal)} AS signal_name,
            max(trade_date) FILTER (WHERE {signal} != 0) AS signal_date,
            max_by({signal}, trade_date) FILTER (WHERE {signal} != 0) AS direction,
            max(row_no) - max(row_no) FILTER (WHERE {signal} != 0) AS rows_since)"""
        for signal in signals
    )
    latest_exprs = {"latest_date": "max(trade_date)"} | {
        name: f"max_by({name}, trade_date)" for name in indicator_columns
    }
    return (
        features_df.groupBy("symbol")
        .agg(*to_agg_columns({"firings": f"array({signal_structs})"} | latest_exprs))
        .selectExpr(
            f"{to_stored_symbol('symbol')} AS symbol", "inline(firings)", *latest_exprs
        )
        .filter("signal_date IS NOT NULL")
    )


def signal_forward_returns(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (5, 20, 60)
) -> DataFrame:
    """Compute the mean forward return and excess return over the market per signal, direction and horizon (in rows)."""
    features = Features()
    signals = features.settings.signals
    forward_return_structs = [
        f"""struct(
            {horizon} AS horizon,
            {features.windows.following(features.formula(f"ret_{horizon}"), horizon)} AS ret,
            {features.windows.following(features.formula(f"excess_ret_{horizon}"), horizon)} AS excess_ret)"""
        for horizon in horizons
    ]
    signal_structs = ", ".join(
        f"struct({literal(signal)} AS signal_name, {signal} AS direction)"
        for signal in signals
    )
    return (
        features.select(
            Market.read(spark, data_dir).panel(),
            signals,
            outcomes=f"array({', '.join(forward_return_structs)})",
        )
        .selectExpr(f"inline(array({signal_structs}))", "outcomes")
        .filter("direction != 0")
        .selectExpr("signal_name", "direction", "inline(outcomes)")
        .filter("ret IS NOT NULL AND excess_ret IS NOT NULL")
        .groupBy("signal_name", "direction", "horizon")
        .agg(
            *to_agg_columns(
                {
                    "events": "count(*)",
                    "mean_ret": "avg(ret)",
                    "mean_excess_ret": "avg(excess_ret)",
                }
            )
        )
    )


def top_traded_per_session(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top stocks by traded value per market and session, with their market share and traded value surge."""
    output_columns = ["symbol", "traded_value", "value_to_mkt_value", "value_vs_ma5"]
    features_df = Features().select(
        Market.read(spark, data_dir).panel(), ["trade_date", "market", *output_columns]
    )
    order = sort_order(["traded_value", "symbol"], descending=["traded_value"])
    top_n_df = top_n_per_key(
        features_df.filter("traded_value IS NOT NULL"),
        ["trade_date", "market"],
        order,
        places,
    )
    return top_n_df.select("trade_date", "market", "place", *output_columns)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners, closes above the moving average, yearly highs and MACD crosses per session and market."""
    input_columns = [
        "trade_date",
        "market",
        "ret",
        "cap",
        "adj_close",
        "adj_high",
        "close_ma_20",
        "high_252",
        "macd_cross",
    ]
    weight_filter = "FILTER (WHERE ret IS NOT NULL AND cap > 0)"
    agg_exprs = {
        "stocks": "count(*)",
        "advancers": "count_if(ret > 0)",
        "decliners": "count_if(ret < 0)",
        "above_ma_20": f"count_if(adj_close - close_ma_20 > {PRICE_TOLERANCE})",
        "at_high_252": f"count_if(abs(adj_high - high_252) <= {PRICE_TOLERANCE})",
        "golden_crosses": "count_if(macd_cross = 1)",
        "dead_crosses": "count_if(macd_cross = -1)",
        "weighted_ret": f"sum(ret * cap) {weight_filter} / sum(double(cap)) {weight_filter}",
    }
    features_df = Features().select(Market.read(spark, data_dir).panel(), input_columns)
    return features_df.groupBy("trade_date", "market").agg(*to_agg_columns(agg_exprs))


def approx_cap_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate market-cap deciles per session with mergeable sketches, to form size groups without ranking."""
    deciles = ", ".join(f"{decile / 10}D" for decile in range(1, 10))
    agg_exprs = {
        "stocks": "count(*)",
        "caps": f"percentile_approx(cap, array({deciles}), {BREAKPOINT_ACCURACY})",
    }
    caps_df = read_input(spark, data_dir, "prices").filter("cap IS NOT NULL")
    # Sketches store doubles, which lose integer precision beyond 2**53, so map such breakpoints back to actual caps.
    large_cap_groups = caps_df.filter(f"cap >= {2**53} OR cap <= -{2**53}").groupBy(
        "trade_date", F.expr("double(cap) AS rounded")
    )
    return (
        caps_df.groupBy("trade_date")
        .agg(*to_agg_columns(agg_exprs))
        .selectExpr("trade_date", "stocks", "posexplode(caps) AS (place, sketched)")
        .withColumn("rounded", F.expr("double(sketched)"))
        .join(
            large_cap_groups.agg(F.expr("min(cap) AS cap")),
            ["trade_date", "rounded"],
            "left",
        )
        .selectExpr(
            "trade_date",
            "place + 1 AS decile",
            "stocks",
            "coalesce(cap, sketched) AS cap_breakpoint",
        )
    )
