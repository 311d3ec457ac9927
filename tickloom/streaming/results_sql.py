"""DuckDB reference queries that compute each streaming job's expected final output from the complete inputs."""

from tickloom.plans.evaluation_sql import SCORED_POINTS
from tickloom.plans.features_sql import (
    SYMBOL_WINDOW,
    momentum_indicators_sql,
    rolling_agg_sql,
)
from tickloom.plans.market_sql import ADJUSTED_PANEL
from tickloom.plans.prices_sql import BAR_VALUE_COLUMNS, LATEST_REVISIONS
from tickloom.plans.series_sql import ALL_CHANNELS, NUMBERED_READINGS

STREAM_PRICE_UPSERT = f"""
SELECT trade_date, symbol, version_ts, revision_id, {BAR_VALUE_COLUMNS} FROM {LATEST_REVISIONS}
UNION ALL BY NAME SELECT * FROM prices ANTI JOIN price_revisions USING (trade_date, symbol)
"""

STREAM_SPLIT_RESTATEMENT = f"""
SELECT trade_date, symbol, par, adj_par, adj_close, adj_volume, adj_shares FROM ({ADJUSTED_PANEL})
"""

STREAM_PRICE_INDICATORS = f"""
SELECT symbol, count(*) OVER ({SYMBOL_WINDOW}) AS bars, trade_date, close, {rolling_agg_sql("avg", "close", 20)} AS close_ma_20,
       macd, macd_signal, rsi
FROM prices JOIN ({momentum_indicators_sql("(SELECT trade_date, symbol, close AS x FROM prices)")}) USING (trade_date, symbol)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
"""

STREAM_LISTING_BAR_JOIN = """
SELECT trade_date, market, count(*) AS stocks, count(*) FILTER (ret > 0) AS advancers,
       coalesce(sum(cap), 0)::DECIMAL(38, 0) AS cap, coalesce(sum(traded_value), 0)::DECIMAL(38, 0) AS traded_value
FROM listings JOIN prices USING (trade_date, symbol)
WHERE security_type = '주권' AND share_class = '보통주' AND market IN ('KOSPI', 'KOSDAQ')
GROUP BY trade_date, market
"""

STREAM_STATEMENT_DEDUP = "SELECT DISTINCT * EXCLUDE (version_ts) FROM statement_lines"

STREAM_LATEST_WINDOW = f"""
SELECT series_id, min(ts) AS start_ts, max(ts) AS origin, list(cells ORDER BY ts) AS inputs,
       count(*) = 96 AND bool_and(list_count(cells) = len(cells)) AS ready
FROM (SELECT *, [{ALL_CHANNELS}] AS cells FROM {NUMBERED_READINGS} WHERE row_no >= n - 96)
GROUP BY series_id
"""

STREAM_FORECAST_METRICS = f"""
SELECT run_id, split, origin::DATE AS origin_date, count(*) AS points,
       avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse
FROM {SCORED_POINTS} GROUP BY ALL
"""
