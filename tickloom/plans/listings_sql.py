"""DuckDB SQL equivalents of `tickloom.plans.listings`."""

LATEST_LISTING_PER_SYMBOL = """
SELECT symbol, trade_date, name, market, section, par, shares,
       last_value(par IGNORE NULLS) OVER history AS last_par,
       last_value(section IGNORE NULLS) OVER history AS last_section
FROM listings
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY lead(trade_date) OVER history IS NULL
"""

_LABEL_CODE_COLUMNS = ", ".join(
    f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT AS {name}_code"
    for name in ("market", "section", "share_class", "symbol")
)
LABEL_ENCODE = f"SELECT trade_date, symbol, {_LABEL_CODE_COLUMNS} FROM listings"

RELATIONAL_TABLE_EXTRACT = """
SELECT row_number() OVER (ORDER BY code, name NULLS LAST, market, par NULLS LAST, listing_date NULLS LAST) AS position,
       *
FROM (
    SELECT DISTINCT symbol AS code, name, market, par, listing_date FROM listings
    WHERE security_type = '주권' AND share_class = '보통주' AND market IN ('KOSPI', 'KOSDAQ')
)
"""
