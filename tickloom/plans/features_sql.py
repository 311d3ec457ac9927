"""DuckDB SQL equivalents of `tickloom.plans.features`, using sliding window frames and a row-by-row recursive CTE."""

from tickloom.functions.parsing import NULL_MARKERS
from tickloom.plans.features import FeatureSettings
from tickloom.plans.market_sql import (
    ADJUSTED_PANEL,
    CROSS_SECTION_RANKS,
    MARKET_INDICES,
)

WINDOW_LENGTHS = (5, 20, 60, 120, 240, 720)
SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY trade_date"
PANEL = f"(SELECT * FROM ({ADJUSTED_PANEL}) JOIN ({MARKET_INDICES}) USING (trade_date, market))"


def rolling_agg_sql(agg_func: str, expr: str, length: int) -> str:
    frame = f"OVER ({SYMBOL_WINDOW} ROWS {length - 1} PRECEDING)"
    return f"(CASE WHEN count({expr}) {frame} = {length} THEN {agg_func}({expr}) {frame} END)"


def momentum_indicators_sql(closes_sql: str) -> str:
    """Build the MACD and RSI query over `(trade_date, symbol, x)` rows. EMA state holds a value, weight and count."""

    def update_ema_sql(state: str, x: str, length: int) -> str:
        alpha = f"(2 / {length + 1})"
        weight = f"({state}.weight * (1 - {alpha}))"
        weighted_mean = f"coalesce(({weight} * {state}.y + {alpha} * {x}) / ({weight} + {alpha}), {x})"
        return f"""{{'y': coalesce({weighted_mean}, {state}.y), 'weight': if({x} IS NULL, {weight}, 1),
                    'seen': {state}.seen + ({x} IS NOT NULL)::INT}}"""

    initial_state = "{'y': NULL::DOUBLE, 'weight': 1::DOUBLE, 'seen': 0}"
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER ({SYMBOL_WINDOW}) AS n FROM {closes_sql}),
    walk(symbol, trade_date, n, x, fast, slow, gain, loss, macd, trend) AS (
        SELECT DISTINCT symbol, NULL::DATE, 0::BIGINT, NULL::DOUBLE, {initial_state}, {initial_state}, 0::DOUBLE, 0::DOUBLE,
               NULL::DOUBLE, {initial_state}
        FROM numbered
        UNION ALL
        SELECT * EXCLUDE (trend), if(slow.seen >= 26, fast.y - slow.y, NULL) AS line, {update_ema_sql("trend", "line", 9)}
        FROM (
            SELECT r.symbol, r.trade_date, r.n, r.x,
                   {update_ema_sql("w.fast", "r.x", 12)} AS fast, {update_ema_sql("w.slow", "r.x", 26)} AS slow,
                   (13 * w.gain + greatest(r.x - w.x, 0)) / 14 AS gain,
                   (13 * w.loss + greatest(w.x - r.x, 0)) / 14 AS loss, w.trend
            FROM walk w JOIN numbered r ON r.symbol = w.symbol AND r.n = w.n + 1
        )
    )
    SELECT trade_date, symbol, macd, if(trend.seen >= 9, trend.y, NULL) AS macd_signal, macd - macd_signal AS macd_hist,
           CASE WHEN n < 14 THEN NULL WHEN loss = 0 THEN 100 ELSE 100 - 100 / (1 + gain / loss) END AS rsi
    FROM walk WHERE n > 0
    """


def _expand_per_window(template: str) -> str:
    return ", ".join(template.replace("#", str(length)) for length in WINDOW_LENGTHS)


def _rolling_agg_columns_sql(agg_func: str, expr: str, alias_prefix: str) -> str:
    return ", ".join(
        f"{rolling_agg_sql(agg_func, expr, length)}::DOUBLE AS {alias_prefix}_{length}"
        for length in WINDOW_LENGTHS
    )


def _crosses_above_sql(line: str, reference_line: str) -> str:
    return f"(lag({line} - {reference_line}) OVER ({SYMBOL_WINDOW}) <= 1e-8 AND {line} - {reference_line} > 1e-8)"


def _crossover_signal_sql(line: str, reference_line: str) -> str:
    return f"""(CASE WHEN {line} - {reference_line} IS NULL THEN NULL
        WHEN {_crosses_above_sql(line, reference_line)} THEN 1 WHEN {_crosses_above_sql(reference_line, line)} THEN -1 ELSE 0 END)::TINYINT"""


def _breakout_signal_sql(lower_band_margin: str) -> str:
    return f"""(CASE WHEN bb_mid IS NULL THEN NULL
        WHEN {_crosses_above_sql("adj_close", "bb_upper")} AND bb_upper - 1.15 * bb_mid > 1e-8 THEN 1
        WHEN {_crosses_above_sql("bb_lower", "adj_close")} AND {lower_band_margin} > 1e-8 THEN -1 ELSE 0 END)::TINYINT"""


MARKET_RELATIVE_RATIOS = f"""
SELECT trade_date, symbol, market, ret - mkt_ret AS excess_ret,
       traded_value / nullif(mkt_cap, 0) * 100 AS value_to_mkt_cap,
       traded_value / nullif(mkt_value, 0) * 100 AS value_to_mkt_value,
       traded_value / nullif(total_cap, 0) * 100 AS value_to_total_cap,
       traded_value / nullif(total_value, 0) * 100 AS value_to_total_value
FROM {PANEL}
"""

MOVING_AVERAGES = f"""
SELECT trade_date, symbol,
       {_rolling_agg_columns_sql("avg", "adj_close", "close_ma")},
       {_expand_per_window("100 * adj_close / nullif(close_ma_#, 0) AS close_ma_#_disparity")},
       {_rolling_agg_columns_sql("avg", "adj_volume", "volume_ma")},
       {_rolling_agg_columns_sql("sum", "adj_volume", "volume_sum")},
       {_rolling_agg_columns_sql("avg", "cap", "cap_ma")},
       {_rolling_agg_columns_sql("avg", "traded_value", "value_ma")},
       {_rolling_agg_columns_sql("sum", "traded_value", "value_sum")}
FROM {PANEL}
"""

_GROWTH_AND_VOLATILITY = f"""(
SELECT *, {_expand_per_window("if(highest_# = lowest_#, 0, spread_#) AS volatility_#")}
FROM (
    SELECT *, {_rolling_agg_columns_sql("product", "1 + ret / 100", "growth")}, {_rolling_agg_columns_sql("stddev_samp", "ret", "spread")},
           {_rolling_agg_columns_sql("max", "ret", "highest")}, {_rolling_agg_columns_sql("min", "ret", "lowest")}
    FROM {PANEL}
))"""

ROLLING_RETURN_RISK = f"""
SELECT trade_date, symbol,
       {_expand_per_window("100 * (growth_# - 1) AS ret_#")},
       {_expand_per_window("ret_# - mkt_ret_# AS excess_ret_#")},
       {_expand_per_window("volatility_#")},
       {_expand_per_window("CASE WHEN growth_# >= 0 THEN 100 * (pow(growth_#, 240 / 720) - 1) END AS ret_#_ann")},
       {_expand_per_window("volatility_# / sqrt(240) AS volatility_#_ann")},
       {_expand_per_window("ret_#_ann / nullif(volatility_#_ann, 0) AS sharpe_#")}
FROM {_GROWTH_AND_VOLATILITY}
"""

ROLLING_HIGH_LOW = f"""
SELECT trade_date, symbol,
       {rolling_agg_sql("max", "adj_high", 240)} AS high_240, {rolling_agg_sql("min", "adj_low", 240)} AS low_240,
       {rolling_agg_sql("max", "adj_high", 252)} AS high_252, {rolling_agg_sql("min", "adj_low", 252)} AS low_252,
       100 * adj_close / nullif(high_240, 0) AS high_240_disparity,
       100 * adj_close / nullif(low_240, 0) AS low_240_disparity,
       100 * adj_close / nullif(high_252, 0) AS high_252_disparity,
       100 * adj_close / nullif(low_252, 0) AS low_252_disparity
FROM {PANEL}
"""

LIQUIDITY_RATIOS = f"""
SELECT trade_date, symbol,
       adj_volume / nullif({rolling_agg_sql("avg", "adj_volume", 20)}, 0) * 100 AS volume_surge_1,
       {rolling_agg_sql("avg", "adj_volume", 5)} / nullif({rolling_agg_sql("avg", "adj_volume", 20)}, 0) * 100 AS volume_surge_5,
       traded_value / nullif(cap, 0) * 100 AS turnover_1,
       {rolling_agg_sql("avg", "traded_value", 5)} / nullif({rolling_agg_sql("avg", "cap", 5)}, 0) * 100 AS turnover_5,
       traded_value / nullif(lag(traded_value) OVER ({SYMBOL_WINDOW}), 0) * 100 AS value_vs_prev,
       traded_value / nullif({rolling_agg_sql("avg", "traded_value", 5)}, 0) * 100 AS value_vs_ma5
FROM {PANEL}
"""

_MOMENTUM = momentum_indicators_sql(
    f"(SELECT trade_date, symbol, adj_close AS x FROM {PANEL})"
)
MACD_LINES = f"SELECT * EXCLUDE (rsi) FROM ({_MOMENTUM})"
RELATIVE_STRENGTH = f"SELECT trade_date, symbol, rsi FROM ({_MOMENTUM})"

STOCHASTIC_OSCILLATOR = f"""
WITH ranged AS (
    SELECT *, {rolling_agg_sql("max", "adj_high", 14)} AS highest, {rolling_agg_sql("min", "adj_low", 14)} AS lowest,
           100 * (adj_close - lowest) / nullif(highest - lowest, 0) AS fast_k
    FROM {PANEL}
), smoothed AS (SELECT *, {rolling_agg_sql("avg", "fast_k", 3)} AS fast_d FROM ranged)
SELECT trade_date, symbol, fast_k, fast_d, fast_d AS slow_k, {rolling_agg_sql("avg", "fast_d", 3)} AS slow_d FROM smoothed
"""

_BOLLINGER_BANDS = f"""{rolling_agg_sql("avg", "adj_close", 20)} AS bb_mid,
    bb_mid + 2 * {rolling_agg_sql("stddev_pop", "adj_close", 20)} AS bb_upper,
    bb_mid - 2 * {rolling_agg_sql("stddev_pop", "adj_close", 20)} AS bb_lower"""

BOLLINGER_BREAKOUT = f"""
SELECT trade_date, symbol, bb_mid, bb_upper, bb_lower, {_breakout_signal_sql("bb_lower - 1.15 * bb_mid")} AS bb_cross
FROM (SELECT *, {_BOLLINGER_BANDS} FROM {PANEL})
"""

_CROSSOVER_COLUMNS = f"""{_crossover_signal_sql("macd", "macd_signal")} AS macd_cross,
    {_crossover_signal_sql("fast_k", "fast_d")} AS stoch_fast_cross,
    {_crossover_signal_sql("slow_k", "slow_d")} AS stoch_slow_cross"""
_INDICATOR_LINES = (
    f"({_MOMENTUM}) JOIN ({STOCHASTIC_OSCILLATOR}) USING (trade_date, symbol)"
)

CROSSOVER_SIGNALS = (
    f"SELECT trade_date, symbol, {_CROSSOVER_COLUMNS} FROM {_INDICATOR_LINES}"
)

TEXTBOOK_CONVENTION_FEATURES = f"""
SELECT trade_date, symbol,
       {_expand_per_window("if(growth_# >= 0 AND isfinite(yearly_#), yearly_#, NULL) AS ret_#_ann")},
       {_expand_per_window("volatility_# * sqrt(240) AS volatility_#_ann")},
       {_expand_per_window("ret_#_ann / nullif(volatility_#_ann, 0) AS sharpe_#")},
       {_breakout_signal_sql("0.85 * bb_mid - bb_lower")} AS bb_cross,
       trade_date - listing_date AS days_listed
FROM (SELECT *, {_BOLLINGER_BANDS}, {_expand_per_window("100 * (pow(abs(growth_#), 240 / #) - 1) AS yearly_#")} FROM {_GROWTH_AND_VOLATILITY})
"""

DAILY_FEATURES_FULL = f"""
SELECT TIMESTAMP '2024-04-01' AS version_ts,
       * REPLACE ('A' || symbol AS symbol, volume::DOUBLE AS volume,
                  if(name IN {NULL_MARKERS}, NULL, name) AS name,
                  if(section IN {NULL_MARKERS}, NULL, section) AS section,
                  floor(value_rank)::INT AS value_rank, floor(cap_rank)::INT AS cap_rank)
FROM (
    SELECT {", ".join(FeatureSettings().table_columns)}
    FROM ({ADJUSTED_PANEL})
    JOIN ({MARKET_RELATIVE_RATIOS}) USING (trade_date, symbol, market)
    JOIN ({MOVING_AVERAGES}) USING (trade_date, symbol)
    JOIN ({ROLLING_RETURN_RISK}) USING (trade_date, symbol)
    JOIN ({ROLLING_HIGH_LOW}) USING (trade_date, symbol)
    JOIN ({LIQUIDITY_RATIOS}) USING (trade_date, symbol)
    JOIN ({BOLLINGER_BREAKOUT}) USING (trade_date, symbol)
    JOIN (SELECT *, {_CROSSOVER_COLUMNS} FROM {_INDICATOR_LINES}) USING (trade_date, symbol)
    LEFT JOIN ({CROSS_SECTION_RANKS}) USING (trade_date, symbol)
)
"""
