"""Bronze, silver and gold table definitions in DuckDB SQL."""

from tillhouse.queries.archive_sql import (
    AS_OF,
    TYPED_ROWS,
    current,
    exact_sum,
    integer,
    number,
    ratio,
    total,
)

BRONZE_TRANSACTIONS = f"""
    SELECT transaction_id, client_id, transaction_date, hour, minute, product_id, quantity,
           CASE WHEN spend = 0 THEN 0 WHEN quantity > 0 THEN abs(spend) ELSE -abs(spend) END
               AS spend,
           store_id, coalesce(sign(t.spend) <> sign(quantity), false) AS is_sign_corrected,
           drop_id, dropped_at
    FROM ({TYPED_ROWS}) t WHERE transaction_id IS NOT NULL AND quantity <> 0"""

BRONZE_CLIENTS = f"""
    SELECT {integer("id")} AS client_id, nullif(trim(name, ' '), '') AS name,
           nullif(trim(job, ' '), '') AS job, nullif(trim(email, ' '), '') AS email,
           {integer("account_id")} AS account_id, drop_id, line_no, dropped_at
    FROM raw_clients WHERE client_id IS NOT NULL"""

BRONZE_STORES = f"""
    SELECT {integer("id")} AS store_id, latlng, opening, closing,
           lower(trim(type, ' ')) AS store_type,
           coalesce({number("latitude")}, {number("split_part(latlng, ',', 1)")}) AS latitude,
           coalesce({number("longitude")}, {number("split_part(latlng, ',', 2)")}) AS longitude,
           drop_id, line_no, dropped_at
    FROM raw_stores WHERE store_id IS NOT NULL"""

BRONZE_PRODUCTS = f"""
    SELECT {integer("id")} AS product_id, ean,
           coalesce(canonical_brand, lower(trim(p.brand, ' '))) AS brand,
           nullif(trim(description, ' '), '') AS description, drop_id, line_no, dropped_at
    FROM raw_products p LEFT JOIN brand_mapping ON brand_alias = lower(trim(p.brand, ' '))
    WHERE product_id IS NOT NULL"""

# Base CTEs shared by the other queries.
LINES = f"lines AS ({BRONZE_TRANSACTIONS})"
CLIENTS = f"clients AS ({current(BRONZE_CLIENTS, 'client_id')})"
STORES = f"stores AS ({current(BRONZE_STORES, 'store_id')})"
PRODUCTS = f"products AS ({current(BRONZE_PRODUCTS, 'product_id')})"


def build_rfm_scores_sql(monetary_thresholds: str = "[200, 130, 80, 40]") -> str:
    def build_score_sql(thresholds: str, condition: str) -> str:
        return f"CAST(1 + len([cut FOR cut IN {thresholds} IF {condition}]) AS INTEGER)"

    return f"""
        {build_score_sql("[30, 60, 90, 180]", "recency_days <= cut")} AS recency_score,
        {build_score_sql("[20, 10, 5, 2]", "frequency >= cut")} AS frequency_score,
        {build_score_sql(monetary_thresholds, "monetary_value >= cut")} AS monetary_score"""


SEGMENT = """
    CASE WHEN least(recency_score, frequency_score, monetary_score) >= 4 THEN 'Champion'
         WHEN least(recency_score, frequency_score, monetary_score) = 3 THEN 'Loyal Customer'
         WHEN recency_score >= 3
             THEN if(frequency_score <= 2, 'Need Attention', 'Potential Loyalist')
         WHEN least(frequency_score, monetary_score) >= 3 THEN 'At Risk'
         WHEN greatest(frequency_score, monetary_score) <= 2 THEN 'Lost'
         WHEN frequency_score >= 2 THEN 'Hibernating'
         ELSE if(recency_score = 2, 'About to Sleep', 'Potential Loyalist') END"""

STATUS_COLUMNS = """
    ['Churned', 'Churned', 'Inactive', 'Inactive', 'Active'][recency_score] AS customer_status,
    if(frequency = 1, 'New', ['Churned', 'Churned', 'Lapsed', 'Lapsed', 'Active'][recency_score])
        AS customer_lifecycle_stage,
    frequency > 1 AS is_repeat_customer"""


def build_client_segments_sql(lines: str = "lines", as_of: str = AS_OF) -> str:
    return f"""
        SELECT *, {SEGMENT} AS rfm_segment, {STATUS_COLUMNS} FROM (
            SELECT *, {build_rfm_scores_sql()} FROM (
                SELECT {as_of} AS as_of, client_id,
                       min({as_of} - transaction_date) AS recency_days,
                       count(DISTINCT transaction_id) AS frequency,
                       {total("spend")} AS monetary_value,
                       min(transaction_date) AS first_purchase_date,
                       max(transaction_date) AS last_purchase_date,
                       {ratio(exact_sum("quantity"), "count(*)", 2)} AS avg_quantity_per_transaction
                FROM {lines} GROUP BY 1, 2))"""


PRIMARY_STORES = f"""primary_stores AS (
    SELECT client_id, store_id AS primary_store_id, n AS primary_store_transaction_count,
           {ratio("n * 100", "everywhere", 2)} AS store_loyalty_score
    FROM (
        SELECT client_id, store_id, count(transaction_id) AS n, {exact_sum("quantity")} AS units,
               sum(count(transaction_id)) OVER (PARTITION BY client_id) AS everywhere
        FROM lines WHERE client_id IS NOT NULL GROUP BY client_id, store_id)
    QUALIFY row_number() OVER (
        PARTITION BY client_id ORDER BY n DESC, units DESC NULLS LAST, store_id NULLS LAST) = 1)"""

CUSTOMER_PROFILES = f"""
    WITH {LINES}, {STORES}, {PRIMARY_STORES}
    SELECT c.*, p.* EXCLUDE (client_id), store_type AS primary_store_type
    FROM ({build_client_segments_sql()}) c
    LEFT JOIN primary_stores p USING (client_id) LEFT JOIN stores ON store_id = primary_store_id"""

CUSTOMER_COLUMNS = """
    client_id, name AS client_name, job AS client_job, email AS client_email, account_id,
    recency_days, frequency, monetary_value, recency_score, frequency_score, monetary_score,
    rfm_segment, customer_status, customer_lifecycle_stage, is_repeat_customer,
    first_purchase_date, last_purchase_date, avg_quantity_per_transaction,
    primary_store_id, primary_store_type, primary_store_transaction_count"""

SILVER_CUSTOMER = f"""
    WITH {CLIENTS}
    SELECT {CUSTOMER_COLUMNS}, store_loyalty_score, frequency AS total_transactions
    FROM ({CUSTOMER_PROFILES}) LEFT JOIN clients USING (client_id)"""

GOLD_BASKET_ANALYSIS = f"""
    WITH {LINES}, {STORES}
    SELECT k.*, store_type, latitude, longitude, opening, closing FROM (
        SELECT store_id, {ratio("sum(size)", "count(*)", 2)} AS avg_basket_size,
               {ratio("sum(items)", "count(*)", 2)} AS avg_basket_item_count,
               round(stddev_samp(size) + 1e-11, 2) AS stddev_basket_size,
               CAST(min(size) AS DOUBLE) AS min_basket_size,
               CAST(max(size) AS DOUBLE) AS max_basket_size, count(*) AS total_transactions
        FROM (
            SELECT store_id, {exact_sum("quantity")} AS size, count(DISTINCT product_id) AS items
            FROM lines GROUP BY store_id, transaction_id, transaction_date)
        GROUP BY store_id) k
    LEFT JOIN stores USING (store_id)"""

GOLD_STORE_CLIENTS = f"""
    WITH {LINES}, {STORES}
    SELECT k.*, {ratio("total_transactions", "nb_clients", 2)} AS avg_transactions_per_client,
           store_type, latitude, longitude, opening, closing
    FROM (
        SELECT store_id, count(DISTINCT client_id) AS nb_clients,
               count(DISTINCT transaction_id) AS total_transactions,
               {total("quantity")} AS total_quantity,
               {ratio(exact_sum("quantity"), "count(*)", 2)} AS avg_quantity
        FROM lines GROUP BY store_id) k
    LEFT JOIN stores USING (store_id)"""

SALES_WINDOWS = f"""
    SELECT store_id, product_id,
           {exact_sum(f"if({AS_OF} - transaction_date <= 30, quantity, 0)")} AS s30,
           {exact_sum(f"if({AS_OF} - transaction_date <= 60, quantity, 0)")} AS s60,
           {exact_sum(f"if({AS_OF} - transaction_date <= 90, quantity, 0)")} AS s90,
           {total("quantity")} AS total_sales_all_time, count(transaction_id) AS transaction_count
    FROM lines GROUP BY store_id, product_id"""
WINDOW_COLUMNS = ", ".join(
    f"CAST(s{days} AS DOUBLE) AS sales_{days}d" for days in (30, 60, 90)
)
TREND_COLUMNS = f"""
    ['Decreasing', 'Stable', 'Increasing'][2 + if(s60 = s30, 0, sign(2 * s30 - s60))]
        AS trend_direction,
    coalesce({ratio("(2 * s30 - s60) * 100", "s60 - s30", 2)}, 0) AS trend_30d_vs_60d_pct"""

SALES_TRENDS = f"""
    WITH {LINES}
    SELECT store_id, product_id, {WINDOW_COLUMNS}, total_sales_all_time, transaction_count,
           {TREND_COLUMNS}, {ratio("s30", "30", 4)} AS sales_velocity_30d
    FROM ({SALES_WINDOWS})"""

GOLD_PRODUCT_TREND = f"""
    WITH {PRODUCTS}, {STORES}
    SELECT t.*, brand, ean, store_type
    FROM ({SALES_TRENDS}) t
    LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id)"""
