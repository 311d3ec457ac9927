"""DuckDB SQL reference queries for `tickloom.plans.prices`."""

BAR_VALUE_COLUMNS = "open, high, low, close, change, ret, volume, traded_value, cap"
LATEST_REVISIONS = """(
SELECT * FROM price_revisions
QUALIFY row_number() OVER (PARTITION BY trade_date, symbol ORDER BY version_ts DESC, revision_id DESC) = 1
)"""

PRICE_UPSERT = f"""
SELECT * FROM prices ANTI JOIN price_revisions USING (trade_date, symbol)
UNION ALL SELECT trade_date, symbol, {BAR_VALUE_COLUMNS} FROM {LATEST_REVISIONS}
"""

PRICE_APPEND_MISSING = f"""
SELECT * FROM prices
UNION ALL SELECT trade_date, symbol, {BAR_VALUE_COLUMNS} FROM {LATEST_REVISIONS} ANTI JOIN prices USING (trade_date, symbol)
"""

LATEST_VERSION_READ = f"""
SELECT trade_date, symbol, version_ts, revision_id, {BAR_VALUE_COLUMNS} FROM {LATEST_REVISIONS} WHERE volume > 0
"""

FILTER_PREDICATES = """
WITH bars AS (SELECT trade_date, symbol, close, ret, volume FROM prices)
SELECT 'all_of' AS filter_name, * FROM bars WHERE trade_date BETWEEN '2022-01-03' AND '2023-12-28' AND ret >= 5
UNION ALL SELECT 'any_of', * FROM bars WHERE ret <= -10 OR volume = 0
UNION ALL SELECT 'history', * FROM bars WHERE trade_date < '2022-01-03'
UNION ALL SELECT 'unfiltered', * FROM bars
"""

SQL_MONTHLY_MARKET_SUMMARY = """
SELECT date_trunc('month', trade_date)::DATE AS month, market, count(*) AS bars, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (volume = 0) AS halted_bars, sum(traded_value)::DECIMAL(38, 0) AS traded_value,
       max(cap) AS max_cap
FROM listings JOIN prices USING (trade_date, symbol)
WHERE security_type = '주권'
GROUP BY ALL
"""

TABLE_COUNTS_BOUNDS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{scope}' AS scope, count(*) AS row_count, count(close) AS close_count,
               max(trade_date) AS max_date, min(trade_date) AS min_date,
               max(close) AS max_close, min(close) AS min_close
        FROM {relation} WHERE {condition}"""
    for source, relation in (("prices", "prices"), ("revisions", LATEST_REVISIONS))
    for scope, condition in (
        ("all", "true"),
        ("halted", "volume = 0"),
        ("negative", "volume < 0"),
    )
)

SORTED_PRICE_ROWS = """
SELECT row_number() OVER (ORDER BY trade_date DESC, cap DESC NULLS LAST, symbol) AS position,
       trade_date, symbol, cap, close
FROM prices
"""

UNION_DISTINCT_BARS = f"SELECT * FROM prices UNION SELECT trade_date, symbol, {BAR_VALUE_COLUMNS} FROM price_revisions"

ROWS_NOT_IN_TABLE = f"""
SELECT * FROM price_revisions r ANTI JOIN prices p ON r.trade_date = p.trade_date AND r.symbol = p.symbol
AND {" AND ".join(f"r.{name} IS NOT DISTINCT FROM p.{name}" for name in BAR_VALUE_COLUMNS.split(", "))}
"""
