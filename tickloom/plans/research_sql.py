"""DuckDB SQL reference queries for the exact results of `tickloom.plans.research`."""

from tickloom.plans.market_sql import PAR_VALUE

_QUOTES = """
SELECT trade_date, if(index_name = '코스피', 'KOSPI', 'KOSDAQ') AS market, close AS mkt_close, ret AS mkt_ret,
       volume AS mkt_volume, traded_value AS mkt_value, cap AS mkt_cap
FROM index_quotes WHERE index_name IN ('코스피', '코스닥지수') AND trade_date >= DATE '2015-01-01'
"""

RESEARCH_PANEL = f"""
WITH quotes AS ({_QUOTES}),
stocks AS (
    SELECT trade_date, market, symbol, par = '무액면' AS no_par, {PAR_VALUE} AS par FROM listings
    WHERE security_type = '주권' AND share_class = '보통주' AND listing_date <= (SELECT max(trade_date) FROM quotes)
), joined AS (
    SELECT *, arg_max(par, trade_date) OVER (PARTITION BY symbol) / par AS factor
    FROM quotes LEFT JOIN stocks USING (trade_date, market) LEFT JOIN prices USING (trade_date, symbol)
    QUALIFY NOT coalesce(bool_or(no_par) OVER (PARTITION BY symbol), false)
)
SELECT trade_date, market, symbol, mkt_close, mkt_ret, mkt_volume, mkt_value, mkt_cap,
       par, close * factor AS close, ret, volume / factor AS volume, traded_value, cap
FROM joined
"""

RESEARCH_TRAINING_SET = f"""
WITH held_out AS (SELECT DISTINCT trade_date FROM ({_QUOTES}) ORDER BY trade_date DESC LIMIT 240),
coded AS (
    SELECT symbol, trade_date, close,
           if(trade_date >= (SELECT min(trade_date) FROM held_out), 'test', 'train') AS split,
           [dense_rank() OVER (ORDER BY market) - 1, mkt_close, mkt_ret, mkt_volume, mkt_value, mkt_cap,
            par, close, ret, volume, traded_value, cap] AS observed
    FROM ({RESEARCH_PANEL}) WHERE symbol IS NOT NULL
)
SELECT symbol, trade_date AS label_date, split, lag(trade_date, 60) OVER history AS start_date,
       list(observed) OVER (history ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS features, close AS label
FROM coded
WINDOW history AS (PARTITION BY symbol, split ORDER BY trade_date)
QUALIFY start_date IS NOT NULL
"""
