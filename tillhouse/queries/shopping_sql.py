"""Basket queries in DuckDB SQL."""

from tillhouse.queries.archive_sql import exact_sum, ratio, total
from tillhouse.queries.tables_sql import CLIENTS, LINES, STORES

BASKET_CONTENTS = f"""
    WITH {LINES}
    SELECT store_id, transaction_id, transaction_date, count(*) AS line_count,
           {total("quantity")} AS basket_size, {total("spend")} AS basket_value,
           count(DISTINCT product_id) AS basket_item_count,
           coalesce(array_to_string(list_sort(list_distinct(list(product_id))), ','), '')
               AS product_ids
    FROM lines GROUP BY store_id, transaction_id, transaction_date"""

TOP_CLIENT_BASKETS = f"""
    WITH {LINES}, {CLIENTS}, {STORES}
    SELECT client_id, name, job, store_type, count(DISTINCT transaction_id) AS num_baskets,
           avg(size) AS avg_basket_size, avg(value) AS avg_basket_value,
           CAST(max(value) AS DOUBLE) AS max_basket_value, avg(items) AS avg_items_per_basket
    FROM (
        SELECT client_id, transaction_id, store_id, transaction_date,
               {exact_sum("quantity")} AS size, {exact_sum("spend")} AS value,
               count(DISTINCT product_id) AS items
        FROM lines GROUP BY ALL)
    JOIN clients USING (client_id) JOIN stores USING (store_id)
    GROUP BY 1, 2, 3, 4 HAVING num_baskets >= 2
    ORDER BY {ratio("sum(value)", "count(value)", 6)} DESC NULLS LAST, client_id,
             store_type NULLS LAST
    LIMIT 1000"""

RETURNS_MATCHED_TO_PURCHASES = f"""
    WITH {LINES}
    SELECT transaction_id, client_id, product_id, store_id, transaction_date, quantity, spend,
           purchase_transaction_id, purchase_date,
           transaction_date - purchase_date AS days_to_return
    FROM (SELECT * FROM lines WHERE quantity < 0) r LEFT JOIN LATERAL (
        SELECT transaction_id AS purchase_transaction_id, transaction_date AS purchase_date
        FROM lines p
        WHERE p.quantity > 0 AND p.client_id = r.client_id AND p.product_id = r.product_id
            AND p.transaction_date <= r.transaction_date
        ORDER BY 2 DESC, 1 DESC LIMIT 1) ON true"""

_BASKET_ITEMS_CTE = """items AS (
    SELECT DISTINCT product_id,
           dense_rank() OVER (ORDER BY store_id, transaction_id, transaction_date) AS basket
    FROM lines WHERE quantity > 0 AND product_id IS NOT NULL)"""
_BASKET_COUNT = "(SELECT max(basket) FROM items)"

PRODUCT_PAIR_AFFINITY = f"""
    WITH {LINES}, {_BASKET_ITEMS_CTE},
    counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
    SELECT *, pair_baskets / baskets_a AS confidence_a_to_b,
           pair_baskets / baskets_b AS confidence_b_to_a,
           pair_baskets * {_BASKET_COUNT} / (baskets_a * baskets_b) AS lift
    FROM (
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
               a.baskets AS baskets_a, b.baskets AS baskets_b
        FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
        GROUP BY ALL HAVING pair_baskets >= 5)"""


def _build_itemsets_cte(size: int) -> str:
    return f"""sets_{size} AS MATERIALIZED (
        SELECT s.basket, s.product_ids || ',' || i.product_id AS product_ids, i.product_id,
               {size} AS set_size, count(*) OVER (PARTITION BY s.product_ids, i.product_id) AS held
        FROM sets_{size - 1} s JOIN items i ON i.basket = s.basket AND i.product_id > s.product_id
        QUALIFY count(*) OVER (PARTITION BY s.product_ids, i.product_id)
            >= greatest(10, {_BASKET_COUNT} / 1000))"""


FREQUENT_PRODUCT_SETS = f"""
    WITH {LINES}, {_BASKET_ITEMS_CTE},
    sets_1 AS (SELECT *, CAST(product_id AS VARCHAR) AS product_ids FROM items),
    {_build_itemsets_cte(2)}, {_build_itemsets_cte(3)}, {_build_itemsets_cte(4)}
    SELECT DISTINCT product_ids, set_size, held AS basket_count, held / {_BASKET_COUNT} AS support
    FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4)"""
