"""DuckDB SQL reference queries that exactly match the results of `tickloom.plans.statements`."""

LINE_KEY = (
    "company_id, filing_id, fiscal_year, report_code, consolidation, statement, "
    "account_id, account_name, account_detail"
)
HAS_COMPLETE_KEY = " AND ".join(f"{name} IS NOT NULL" for name in LINE_KEY.split(", "))

STATEMENT_DUPLICATE_AUDIT = f"""
SELECT version_ts, {LINE_KEY}, count(sort_order) AS probed_rows, count(*) AS all_rows,
       count(DISTINCT [sort_order, amount, prior_amount]) AS distinct_rows
FROM statement_lines WHERE {HAS_COMPLETE_KEY}
GROUP BY ALL HAVING probed_rows > 1
"""

STATEMENT_DUPLICATE_ROWS = f"SELECT * FROM statement_lines SEMI JOIN ({STATEMENT_DUPLICATE_AUDIT}) USING ({LINE_KEY})"

STATEMENT_DEDUP = "SELECT * EXCLUDE (version_ts), count(*) AS copies FROM statement_lines GROUP BY ALL"

DISTINCT_LOADED_REPORTS = """
SELECT DISTINCT company_id, fiscal_year, report_code, consolidation, statement FROM statement_lines
"""

STATEMENT_KEYLESS_APPEND = """
SELECT company_id, filing_id, count(*) AS stored_rows, count(DISTINCT version_ts) AS loads,
       max(version_ts) AS last_load, sum(amount)::DECIMAL(38, 0) AS amount_total
FROM statement_lines GROUP BY ALL
"""
