"""DuckDB SQL equivalents of the batch job results that contain no timings or file counts."""

from tillhouse.queries import quality_sql
from tillhouse.queries.archive_sql import SALES_TOTALS, month, total
from tillhouse.queries.tables_sql import LINES

_TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({table_sql})"
    for name, table_sql in quality_sql.TABLES.items()
)

DAILY_WAREHOUSE_BUILD = f"""
    SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count, count(*) AS checks_run,
           count(*) FILTER (status = 'error') AS checks_failed,
           count(*) FILTER (status = 'warn') AS checks_warned
    FROM ({_TABLE_ROW_COUNTS}) JOIN (
        ({quality_sql.QUALITY_SUITE_BRONZE})
        UNION ALL ({quality_sql.QUALITY_SUITE_SILVER})
        UNION ALL ({quality_sql.QUALITY_SUITE_GOLD})
    ) USING (table_name)
    GROUP BY ALL"""

TRANSACTIONS_PARTITIONED_TABLE = f"""
    WITH {LINES}
    SELECT {month("transaction_date")} AS transaction_month, count(*) AS line_count,
           count(DISTINCT transaction_id) AS transaction_count, {SALES_TOTALS},
           min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM lines GROUP BY ALL"""

INCREMENTAL_STORE_DAY_MERGE = f"""
    WITH {LINES}
    SELECT store_id, transaction_date, count(*) AS line_count,
           count(DISTINCT transaction_id) AS num_transactions,
           count(DISTINCT client_id) AS unique_clients, {SALES_TOTALS},
           min(load_no) AS first_load, max(load_no) AS last_load
    FROM (
        SELECT *, CASE WHEN dropped_at < '2026-04-01' THEN 1
                       WHEN dropped_at < '2026-04-08' THEN 2 ELSE 3 END AS load_no
        FROM lines)
    GROUP BY ALL"""

STORE_YEAR_OVER_YEAR = f"""
    WITH {LINES}, both_years AS (
        SELECT *, year(transaction_date) = 2026 AS now FROM lines
        WHERE transaction_date BETWEEN '2026-01-01' AND '2026-04-15'
            OR transaction_date BETWEEN '2025-01-01' AND '2025-04-15')
    SELECT *, if(prior_spend > 0, (current_spend - prior_spend) * 100 / prior_spend, NULL)
        AS spend_growth_pct
    FROM (
        SELECT store_id, count(DISTINCT transaction_id) FILTER (now) AS current_transactions,
               count(DISTINCT transaction_id) FILTER (NOT now) AS prior_transactions,
               count(DISTINCT client_id) FILTER (now) AS current_clients,
               count(DISTINCT client_id) FILTER (NOT now) AS prior_clients,
               current_clients + prior_clients - count(DISTINCT client_id) AS retained_clients,
               {total("if(now, spend, NULL)")} AS current_spend,
               {total("if(now, NULL, spend)")} AS prior_spend
        FROM both_years GROUP BY store_id)"""
