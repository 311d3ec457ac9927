"""DuckDB SQL reference queries that exactly match the results of `tickloom.plans.screens`."""

from tickloom.plans.features_sql import DAILY_FEATURES_FULL, SYMBOL_WINDOW

_SIGNAL_EVENTS_CTE = f"""
WITH features AS MATERIALIZED (SELECT *, row_number() OVER ({SYMBOL_WINDOW}) AS n FROM ({DAILY_FEATURES_FULL})),
firings AS (
    SELECT * FROM (
        SELECT symbol, trade_date, n,
               unnest(['macd_cross', 'stoch_fast_cross', 'stoch_slow_cross', 'bb_cross']) AS signal_name,
               unnest([macd_cross, stoch_fast_cross, stoch_slow_cross, bb_cross]) AS direction
        FROM features
    ) WHERE direction != 0
)"""

LATEST_SIGNAL_SCREEN = f"""{_SIGNAL_EVENTS_CTE},
newest AS (SELECT * FROM features QUALIFY n = max(n) OVER (PARTITION BY symbol))
SELECT symbol, signal_name, firings.trade_date AS signal_date, direction, newest.n - firings.n AS rows_since,
       newest.trade_date AS latest_date, rsi, close_ma_20_disparity, volume_surge_1
FROM firings JOIN newest USING (symbol)
QUALIFY firings.n = max(firings.n) OVER (PARTITION BY symbol, signal_name)
"""

SIGNAL_FORWARD_RETURNS = f"""{_SIGNAL_EVENTS_CTE},
outcomes AS (
    SELECT symbol, n, unnest([5, 20, 60]) AS horizon, unnest([ret_5, ret_20, ret_60]) AS outcome,
           unnest([excess_ret_5, excess_ret_20, excess_ret_60]) AS excess
    FROM features
)
SELECT signal_name, direction, horizon, count(*) AS events, avg(outcome) AS mean_ret, avg(excess) AS mean_excess_ret
FROM firings JOIN outcomes ON outcomes.symbol = firings.symbol AND outcomes.n - horizon = firings.n
WHERE outcome IS NOT NULL AND excess IS NOT NULL
GROUP BY ALL
"""

TOP_TRADED_PER_SESSION = f"""
SELECT trade_date, market,
       (row_number() OVER (PARTITION BY trade_date, market ORDER BY traded_value DESC, symbol))::INT AS place,
       symbol[2:] AS symbol, traded_value, value_to_mkt_value, value_vs_ma5
FROM ({DAILY_FEATURES_FULL})
WHERE traded_value IS NOT NULL
QUALIFY place <= 10
"""

MARKET_BREADTH = f"""
SELECT trade_date, market, count(*) AS stocks,
       count(*) FILTER (ret > 0) AS advancers,
       count(*) FILTER (ret < 0) AS decliners,
       count(*) FILTER (adj_close - close_ma_20 > 1e-6) AS above_ma_20,
       count(*) FILTER (abs(adj_high - high_252) <= 1e-6) AS at_high_252,
       count(*) FILTER (macd_cross = 1) AS golden_crosses,
       count(*) FILTER (macd_cross = -1) AS dead_crosses,
       sum(ret * cap) FILTER (cap > 0) / sum(cap) FILTER (cap > 0 AND ret IS NOT NULL) AS weighted_ret
FROM ({DAILY_FEATURES_FULL})
GROUP BY ALL
"""
