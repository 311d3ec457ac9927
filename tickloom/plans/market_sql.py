"""DuckDB SQL reference queries for `tickloom.plans.market`."""

PAR_VALUE = "CASE WHEN regexp_full_match(par, '[0-9]{1,18}') THEN nullif(try_cast(par AS BIGINT), 0) END"

MARKET_INDICES = """
WITH newest AS (
    SELECT * FROM market_index
    WHERE index_name IN ('코스피', '코스닥')
    QUALIFY row_number() OVER (PARTITION BY trade_date, index_name ORDER BY version_ts DESC) = 1
)
SELECT trade_date, if(index_name = '코스피', 'KOSPI', 'KOSDAQ') AS market, mkt_cap, mkt_value,
       mkt_ret, mkt_ret_5, mkt_ret_20, mkt_ret_60, mkt_ret_120, mkt_ret_240, mkt_ret_720,
       coalesce(sum(mkt_cap) OVER (PARTITION BY trade_date), 0)::BIGINT AS total_cap,
       coalesce(sum(mkt_value) OVER (PARTITION BY trade_date), 0)::BIGINT AS total_value
FROM newest
"""

SESSIONS = "SELECT DISTINCT trade_date FROM market_index WHERE index_name IN ('코스피', '코스닥')"
FIRST_SESSION = f"(SELECT min(trade_date) FROM ({SESSIONS}))"
LAST_SESSION = f"(SELECT max(trade_date) FROM ({SESSIONS}))"

TRADING_CALENDAR = f"""
SELECT trade_date,
       (row_number() OVER (ORDER BY trade_date))::INT AS session_no,
       (row_number() OVER (ORDER BY trade_date DESC))::INT AS sessions_from_end,
       lag(trade_date) OVER (ORDER BY trade_date) AS previous_date
FROM ({SESSIONS})
"""

ELIGIBLE_UNIVERSE = f"""
SELECT * FROM listings
WHERE security_type = '주권' AND share_class = '보통주' AND market IN ('KOSPI', 'KOSDAQ') AND par != '무액면'
  AND listing_date <= {LAST_SESSION} AND trade_date >= {FIRST_SESSION}
"""

RANK_COLUMNS = ", ".join(
    f"""CASE WHEN {value} IS NOT NULL THEN rank() OVER (PARTITION BY trade_date ORDER BY {value} NULLS LAST)
            + (count(*) OVER (PARTITION BY trade_date, {value}) - 1) / 2 END AS {rank},
        {rank} / count({value}) OVER (PARTITION BY trade_date) AS {rank}_pct"""
    for rank, value in (("cap_rank", "cap"), ("value_rank", "traded_value"))
)

CROSS_SECTION_RANKS = f"""
SELECT trade_date, symbol, {RANK_COLUMNS}
FROM prices
WHERE trade_date BETWEEN {FIRST_SESSION} AND {LAST_SESSION} AND symbol IN (SELECT symbol FROM ({ELIGIBLE_UNIVERSE}))
"""

ADJUSTED_PANEL = f"""
WITH listed AS (
    SELECT * REPLACE ({PAR_VALUE} AS par)
    FROM ({ELIGIBLE_UNIVERSE}) SEMI JOIN ({MARKET_INDICES}) USING (trade_date, market)
), priced AS (
    SELECT *, arg_max(par, trade_date) OVER (PARTITION BY symbol) AS adj_par, adj_par / par AS factor,
           shares::HUGEINT * par AS capital
    FROM listed LEFT JOIN prices USING (trade_date, symbol)
)
SELECT trade_date, symbol, name, market, section, security_type, share_class, listing_date,
       DATE '2024-04-01' - listing_date AS days_listed, par, adj_par, shares,
       try_cast(capital // adj_par - (capital % adj_par < 0)::INT AS BIGINT) AS adj_shares,
       open, high, low, close, change, ret, volume, traded_value, cap,
       open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low, close * factor AS adj_close,
       change * factor AS adj_change, volume / factor AS adj_volume
FROM priced
"""

PAR_CHANGE_EVENTS = f"""
SELECT trade_date, symbol, lag(trade_date) OVER history AS previous_date,
       lag(par) OVER history AS old_par, par AS new_par, old_par / par AS split_factor,
       close / nullif(lag(close) OVER history, 0) AS raw_close_ratio,
       adj_close / nullif(lag(adj_close) OVER history, 0) AS adj_close_ratio
FROM ({ADJUSTED_PANEL})
WHERE par IS NOT NULL
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY old_par != par
"""

PANEL_INPUT_VALIDATION = f"""
WITH universe AS ({ELIGIBLE_UNIVERSE})
SELECT trade_date, symbol, 'no_index' AS issue FROM universe ANTI JOIN ({MARKET_INDICES}) USING (trade_date, market)
UNION ALL SELECT trade_date, symbol, 'no_bar' FROM universe ANTI JOIN prices USING (trade_date, symbol)
UNION ALL SELECT trade_date, symbol, 'bad_par' FROM universe WHERE {PAR_VALUE} IS NULL
UNION ALL SELECT trade_date, symbol, 'no_listing' FROM prices ANTI JOIN listings USING (trade_date, symbol)
UNION ALL SELECT trade_date, symbol, 'incomplete_bar' FROM prices
          WHERE open + high + low + close + change + ret + volume + traded_value + cap IS NULL
"""
