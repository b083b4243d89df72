"""DuckDB SQL equivalents of the legacy job's tables."""

from tillhouse.queries.archive_sql import (
    AS_OF,
    TYPED_ROWS,
    current,
    integer,
    number,
    total,
)
from tillhouse.queries.tables_sql import (
    CUSTOMER_COLUMNS,
    CUSTOMER_PROFILES,
    PRIMARY_STORES,
    SALES_WINDOWS,
    STATUS_COLUMNS,
    WINDOW_COLUMNS,
    build_rfm_scores_sql,
)

_LINES = f"""lines AS (
    SELECT * REPLACE (
        if(regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), transaction_date, NULL)
            AS transaction_date)
    FROM ({TYPED_ROWS}))"""

_CLIENT_RECORDS = f"""
    SELECT * REPLACE ({integer("account_id")} AS account_id), {integer("id")} AS client_id
    FROM raw_clients"""
_STORE_RECORDS = f"""
    SELECT * REPLACE ({number("latitude")} AS latitude, {number("longitude")} AS longitude),
           {integer("id")} AS store_id
    FROM raw_stores"""
_PRODUCT_RECORDS = f"SELECT *, {integer('id')} AS product_id FROM raw_products"

_CLIENTS = f"clients AS ({current(_CLIENT_RECORDS, 'client_id')})"
_STORES = f"stores AS ({current(_STORE_RECORDS, 'store_id')})"
_PRODUCTS = f"products AS ({current(_PRODUCT_RECORDS, 'product_id')})"

_LABELLED = f"""labelled AS (
    SELECT *, {STATUS_COLUMNS},
           CASE WHEN least(recency_score, frequency_score, monetary_score) >= 4 THEN 'Champion'
                WHEN least(recency_score, frequency_score, monetary_score) = 3 THEN 'Loyal Customer'
                WHEN recency_score <= 2 THEN if(frequency_score <= 2, 'Lost', 'Hibernating')
                WHEN recency_score = 3
                    THEN if(frequency_score <= 2, 'Need Attention', 'About to Sleep')
                ELSE if(frequency_score <= 2, 'At Risk', 'Potential Loyalist') END AS rfm_segment
    FROM (
        SELECT *, {build_rfm_scores_sql("[100, 50, 25, 10]")} FROM (
            SELECT client_id, {AS_OF} - max(transaction_date) AS recency_days,
                   count(transaction_id) AS frequency, {total("quantity")} AS monetary_value,
                   min(transaction_date) AS first_purchase_date,
                   max(transaction_date) AS last_purchase_date,
                   avg(quantity) AS avg_quantity_per_transaction
            FROM lines GROUP BY client_id)))"""

LEGACY_RFM_SEGMENTS = f"""
    WITH {_LINES}, {_LABELLED}
    SELECT client_id, recency_days, frequency, monetary_value,
           recency_score, frequency_score, monetary_score, rfm_segment
    FROM labelled"""

LEGACY_SILVER_CUSTOMER = f"""
    WITH {_LINES}, {_LABELLED}, {_CLIENTS}, {_STORES}, {PRIMARY_STORES}
    SELECT {CUSTOMER_COLUMNS}, CAST(store_loyalty_score AS DECIMAL(5, 2)) AS store_loyalty_score,
           if(client_id IS NULL, NULL, frequency) AS total_transactions
    FROM labelled LEFT JOIN clients USING (client_id) LEFT JOIN primary_stores USING (client_id)
    LEFT JOIN (SELECT store_id, type AS primary_store_type FROM stores)
        ON store_id = primary_store_id"""

LEGACY_BASKET_ANALYSIS = f"""
    WITH {_LINES}, {_STORES}
    SELECT store_id, type, latitude, longitude, opening, closing,
           avg(size) AS avg_basket_size, avg(items) AS avg_basket_item_count,
           stddev_samp(size) AS stddev_basket_size, min(size) AS min_basket_size,
           max(size) AS max_basket_size, count(transaction_id) AS total_transactions,
           avg(items) AS avg_unique_items_per_basket
    FROM (
        SELECT store_id, transaction_id, transaction_date, {total("quantity")} AS size,
               count(product_id) AS items
        FROM lines GROUP BY ALL)
    LEFT JOIN stores USING (store_id) GROUP BY ALL"""

LEGACY_PRODUCT_TREND = f"""
    WITH {_LINES}, {_STORES}, {_PRODUCTS}
    SELECT store_id, type AS store_type, product_id, brand, ean, {WINDOW_COLUMNS},
           total_sales_all_time, transaction_count,
           ['Decreasing', 'Stable', 'Increasing'][2 + coalesce(sign(2 * s30 - s60), 0)]
               AS trend_direction,
           if(s60 > 0 AND s60 <> s30, (2 * s30 - s60) / nullif(s60 - s30, 0) * 100, NULL)
               AS trend_30d_vs_60d,
           CAST(s30 AS DOUBLE) / 30 AS sales_velocity_30d
    FROM ({SALES_WINDOWS})
    LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)"""

LEGACY_STORE_CLIENTS = f"""
    WITH {_LINES}, {_STORES}
    SELECT *, total_transactions / nullif(nb_clients, 0) AS avg_transactions_per_client FROM (
        SELECT store_id, type, latitude, longitude, opening, closing,
               count(DISTINCT client_id) AS nb_clients, count(transaction_id) AS total_transactions,
               {total("quantity")} AS total_quantity_sold,
               avg(quantity) AS avg_quantity_per_transaction
        FROM lines LEFT JOIN stores USING (store_id) GROUP BY ALL)"""

MIGRATION_CUSTOMER_DIFF = f"""
    SELECT coalesce(o.rfm_segment, 'absent') AS legacy_segment,
           coalesce(n.rfm_segment, 'absent') AS current_segment, count(*) AS client_count,
           count(*) FILTER (o.customer_status <> n.customer_status) AS status_changes,
           count(*) FILTER (
               o.client_id = n.client_id AND o.primary_store_id IS DISTINCT FROM n.primary_store_id
           ) AS primary_store_changes
    FROM ({LEGACY_SILVER_CUSTOMER}) o FULL JOIN ({CUSTOMER_PROFILES}) n ON o.client_id = n.client_id
    WHERE coalesce(o.client_id, n.client_id) IS NOT NULL GROUP BY ALL"""
