"""DuckDB SQL reference queries for `tickloom.plans.strategy`."""

from tickloom.plans.features_sql import SYMBOL_WINDOW, rolling_agg_sql
from tickloom.plans.market_sql import ADJUSTED_PANEL

_DAILY_BACKTEST_CTE = f"""
WITH means AS (
    SELECT *, row_number() OVER ({SYMBOL_WINDOW}) AS n,
           {rolling_agg_sql("avg", "adj_close", 20)} AS fast_ma, {rolling_agg_sql("avg", "adj_close", 50)} AS slow_ma,
           if(abs(fast_ma - slow_ma) <= 1e-6, 0, fast_ma - slow_ma) AS gap
    FROM ({ADJUSTED_PANEL}) WHERE adj_open > 0 AND adj_close > 0
), signals AS (
    SELECT *,
           last_value(nullif(gap, 0) IGNORE NULLS)
               OVER ({SYMBOL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
           CASE WHEN n <= 50 THEN NULL WHEN gap > 0 AND earlier < 0 THEN 1 WHEN gap < 0 AND earlier > 0 THEN -1
                ELSE 0 END AS signal
    FROM means
), positions AS (
    SELECT *, coalesce(last_value(nullif(signal, 0) IGNORE NULLS) OVER ({SYMBOL_WINDOW}) = 1, false)::INT AS position
    FROM signals
), profits AS (
    SELECT *, lag(position, 1, 0) OVER ({SYMBOL_WINDOW}) AS held,
           lag(position, 2, 0) OVER ({SYMBOL_WINDOW}) * (adj_open - lag(adj_close) OVER ({SYMBOL_WINDOW})) AS overnight,
           coalesce(3000000 * (held * (adj_close - adj_open) + overnight), 0) + 0 AS profit
    FROM positions
), daily AS (SELECT *, 1000000 + sum(profit) OVER ({SYMBOL_WINDOW}) AS account_value FROM profits)
"""

SMA_CROSS_POSITIONS = f"{_DAILY_BACKTEST_CTE} SELECT trade_date, symbol, fast_ma, slow_ma, signal, position FROM daily"

STRATEGY_MARK_TO_MARKET = f"{_DAILY_BACKTEST_CTE} SELECT trade_date, symbol, held, profit, account_value FROM daily"

SMA_STRATEGY_REPORT = f"""{_DAILY_BACKTEST_CTE}
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars,
       count(*) FILTER (position = 1 AND held = 0) AS entries, count(*) FILTER (position = 0 AND held = 1) AS exits,
       arg_max(position, n) AS final_position, arg_max(account_value, n) AS final_value
FROM daily GROUP BY symbol
"""
