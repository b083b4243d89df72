"""DuckDB SQL equivalents of the product and brand queries."""

from tillhouse.queries.archive_sql import SALES_TOTALS, exact_sum, month
from tillhouse.queries.tables_sql import (
    BRONZE_PRODUCTS,
    GOLD_PRODUCT_TREND,
    LINES,
    PRODUCTS,
    SALES_TRENDS,
    STORES,
    TREND_COLUMNS,
    WINDOW_COLUMNS,
)

PRODUCT_SALES_BY_DAY = f"""
    WITH {LINES}, {PRODUCTS}, {STORES}
    SELECT transaction_date, brand, store_type, count(DISTINCT transaction_id) AS num_transactions,
           {SALES_TOTALS}, count(DISTINCT client_id) AS unique_clients
    FROM lines JOIN products USING (product_id) JOIN stores USING (store_id)
    GROUP BY ALL ORDER BY transaction_date DESC NULLS LAST, total_spend DESC NULLS LAST"""

SALES_SUBTOTALS = f"""
    WITH {LINES}, {PRODUCTS}, {STORES}
    SELECT CAST(grouping(sale_month, store_type, brand) AS INTEGER) AS total_level,
           sale_month, store_type, brand, count(DISTINCT transaction_id) AS num_transactions,
           count(DISTINCT client_id) AS unique_clients, {SALES_TOTALS}
    FROM (SELECT *, {month("transaction_date")} AS sale_month FROM lines)
    LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id)
    GROUP BY CUBE (sale_month, store_type, brand) HAVING count(*) > 0"""

TREND_DISTRIBUTION = f"""
    SELECT trend_direction, count(*) AS pair_count FROM ({SALES_TRENDS}) GROUP BY ALL"""

BRAND_TREND_BY_STORE_TYPE = f"""
    SELECT brand, store_type, {WINDOW_COLUMNS}, {TREND_COLUMNS},
           product_count, store_count, increasing_pairs, decreasing_pairs
    FROM (
        SELECT brand, store_type, {exact_sum("sales_30d")} AS s30, {exact_sum("sales_60d")} AS s60,
               {exact_sum("sales_90d")} AS s90, count(DISTINCT product_id) AS product_count,
               count(DISTINCT store_id) AS store_count,
               count(*) FILTER (trend_direction = 'Increasing') AS increasing_pairs,
               count(*) FILTER (trend_direction = 'Decreasing') AS decreasing_pairs
        FROM ({GOLD_PRODUCT_TREND}) GROUP BY ALL)"""

REORDER_CANDIDATES = f"""
    SELECT store_id, product_id,
           CAST(row_number() OVER (PARTITION BY store_id ORDER BY sales_30d DESC, product_id)
               AS INTEGER) AS reorder_rank,
           sales_30d, sales_velocity_30d, trend_direction, brand, ean
    FROM ({GOLD_PRODUCT_TREND})
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND sales_30d > 0
        AND trend_direction <> 'Decreasing'
    QUALIFY reorder_rank <= 10"""

BRAND_MERGER_RESOLUTION = f"""
    WITH RECURSIVE {PRODUCTS}, walks AS (
        SELECT DISTINCT brand, brand AS name, CAST([] AS VARCHAR[]) AS passed FROM products
        UNION ALL
        SELECT brand, canonical_brand, list_append(passed, name)
        FROM walks JOIN brand_mapping ON brand_alias = name AND canonical_brand <> name
        WHERE NOT list_contains(passed, name)
    ), ends AS (
        SELECT *, coalesce(list_contains(passed, name), false) AS in_cycle FROM walks
        QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY brand))
    SELECT product_id, p.brand, if(in_cycle, NULL, name) AS final_brand,
           CAST(if(in_cycle, NULL, len(passed)) AS INTEGER) AS extra_hops, in_cycle
    FROM products p JOIN ends ON p.brand IS NOT DISTINCT FROM ends.brand"""

PRODUCT_BRAND_HISTORY = f"""
    WITH deliveries AS (
        SELECT * FROM ({BRONZE_PRODUCTS}) QUALIFY row_number() OVER (
            PARTITION BY product_id, dropped_at ORDER BY drop_id DESC, line_no DESC) = 1
    ), periods AS (
        SELECT product_id, brand, min(dropped_at) AS valid_from FROM (
            SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dropped_at)
                - row_number() OVER (PARTITION BY product_id, brand ORDER BY dropped_at) AS island
            FROM deliveries)
        GROUP BY product_id, brand, island)
    SELECT product_id, CAST(row_number() OVER timeline AS INTEGER) AS version_no, brand, valid_from,
           lead(valid_from) OVER timeline AS valid_to,
           lead(valid_from) OVER timeline IS NULL AS is_current
    FROM periods WINDOW timeline AS (PARTITION BY product_id ORDER BY valid_from)"""

BRAND_SALES_AT_SALE_TIME = f"""
    WITH {LINES}, history AS ({PRODUCT_BRAND_HISTORY}), versioned AS (
        SELECT *, coalesce((
            SELECT max(version_no) FROM history h
            WHERE h.product_id = l.product_id AND CAST(valid_from AS DATE) <= transaction_date
        ), 1) AS version_no
        FROM lines l WHERE transaction_date IS NOT NULL)
    SELECT {month("transaction_date")} AS sale_month, at_sale.brand AS brand_at_sale,
           latest.brand AS current_brand, count(*) AS line_count, {SALES_TOTALS}
    FROM versioned v JOIN history at_sale USING (product_id, version_no)
    JOIN history latest ON latest.product_id = v.product_id AND latest.is_current
    GROUP BY ALL"""
