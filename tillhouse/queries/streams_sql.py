"""Expected results of the streaming jobs, as batch queries in DuckDB SQL."""

from tillhouse.queries.archive_sql import SALES_TOTALS
from tillhouse.queries.tables_sql import (
    CLIENTS,
    LINES,
    PRODUCTS,
    STORES,
    build_client_segments_sql,
)

STREAM_BRONZE_INGEST = f"WITH {LINES} SELECT * FROM lines"

STREAM_REDELIVERY_FILTER = f"""
    WITH {LINES}
    SELECT * FROM lines QUALIFY rank() OVER (
        PARTITION BY transaction_id, client_id, transaction_date, hour, minute, product_id,
                     quantity, spend, store_id, is_sign_corrected
        ORDER BY dropped_at, drop_id) = 1"""

STREAM_HOURLY_STORE_SALES = f"""
    WITH {LINES}
    SELECT store_id, hour_start, count(*) AS line_count, {SALES_TOTALS},
           count(*) FILTER (dropped_at > hour_start + INTERVAL 24 HOUR) AS late_lines
    FROM (
        SELECT *, transaction_date + to_hours(hour) AS hour_start FROM lines
        WHERE transaction_date IS NOT NULL AND hour BETWEEN 0 AND 23)
    GROUP BY ALL"""

STREAM_BRAND_DAILY_SALES = f"""
    WITH {LINES}, {PRODUCTS}, {STORES}
    SELECT transaction_date, brand, store_type, count(*) AS line_count,
           count(*) FILTER (p.product_id IS NULL OR s.store_id IS NULL) AS unmatched_lines,
           {SALES_TOTALS}
    FROM lines l LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN stores s ON s.store_id = l.store_id
    GROUP BY ALL"""

STREAM_CUSTOMER_REFRESH = f"""
    WITH {LINES}
    SELECT client_id, frequency, monetary_value, first_purchase_date, last_purchase_date,
           recency_days, rfm_segment, customer_status
    FROM ({build_client_segments_sql()}) WHERE client_id IS NOT NULL"""

STREAM_DROP_MONITOR = f"""
    WITH {LINES}, {CLIENTS}, {PRODUCTS}, {STORES}, drops AS (
        SELECT drop_id, min(dropped_at) AS dropped_at, count(*) AS row_count
        FROM raw_transactions GROUP BY ALL)
    SELECT drop_id, drops.dropped_at, row_count, row_count - count(transaction_id) AS rejected_rows,
           count(*) FILTER (is_sign_corrected) AS sign_corrected_lines,
           count(transaction_id) - count(transaction_date) AS undated_lines,
           count(*) FILTER (transaction_date > CAST(lines.dropped_at AS DATE)) AS future_lines,
           count(*) FILTER (transaction_date < CAST(lines.dropped_at AS DATE) - 1) AS late_lines,
           count(*) FILTER (
               (client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM clients))
               OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))
               OR (store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores))
           ) AS orphan_lines
    FROM drops LEFT JOIN lines USING (drop_id) GROUP BY 1, 2, 3"""
