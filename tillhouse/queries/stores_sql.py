"""Store queries in DuckDB SQL."""

from tillhouse.queries.archive_sql import SALES_TOTALS, total
from tillhouse.queries.tables_sql import (
    GOLD_BASKET_ANALYSIS,
    GOLD_STORE_CLIENTS,
    LINES,
    PRIMARY_STORES,
    STORES,
)

STORE_REVENUE = f"""
    WITH {LINES}, {STORES}
    SELECT *, total_revenue / nullif(unique_clients, 0) AS revenue_per_client FROM (
        SELECT store_id, store_type, latitude, longitude,
               count(DISTINCT transaction_id) AS total_transactions,
               count(DISTINCT client_id) AS unique_clients, {total("spend")} AS total_revenue,
               avg(spend) AS avg_transaction_value, {total("quantity")} AS total_items_sold
        FROM lines JOIN stores USING (store_id) GROUP BY ALL)
    ORDER BY total_revenue DESC NULLS LAST, store_id"""

TOP_STORES_BY_CLIENTS = f"""
    SELECT * FROM ({GOLD_STORE_CLIENTS}) ORDER BY nb_clients DESC, store_id NULLS LAST LIMIT 10"""

BASKET_SUMMARY_BY_STORE_TYPE = f"""
    SELECT store_type, avg(avg_basket_size) AS avg_basket_size,
           avg(avg_basket_item_count) AS avg_items_per_basket,
           CAST(sum(total_transactions) AS BIGINT) AS total_transactions
    FROM ({GOLD_BASKET_ANALYSIS}) GROUP BY store_type"""

STORE_ROLLING_30D = f"""
    WITH {LINES},
    trading_days AS (SELECT DISTINCT store_id, transaction_date AS as_of_date FROM lines)
    SELECT d.store_id, as_of_date, count(DISTINCT client_id) AS active_clients,
           count(DISTINCT transaction_id) AS num_transactions, {SALES_TOTALS}
    FROM trading_days d JOIN lines l
        ON l.store_id = d.store_id AND as_of_date - transaction_date BETWEEN 0 AND 30
    GROUP BY ALL"""


def _minutes(time_col: str) -> str:
    hours, minutes = (
        f"try_cast(split_part({time_col}, ':', {n}) AS INTEGER)" for n in (1, 2)
    )
    is_valid_format = f"regexp_full_match({time_col}, '[0-9][0-9]?:[0-5][0-9]')"
    return f"if({is_valid_format} AND {hours} * 60 + {minutes} <= 1440, {hours} * 60 + {minutes}, NULL)"


STORE_HOURLY_TRAFFIC = f"""
    WITH {LINES}, {STORES}
    SELECT store_id, hour, count(*) AS line_count,
           count(DISTINCT transaction_id) AS num_transactions, {total("spend")} AS total_spend,
           CAST(sum(CAST(NOT CASE
               WHEN opens = closes THEN true
               WHEN opens < closes THEN clock >= opens AND clock < closes
               WHEN opens > closes THEN clock >= opens OR clock < closes
           END AS INTEGER)) AS BIGINT) AS closed_lines
    FROM (
        SELECT *, hour * 60 + minute AS clock FROM lines
        WHERE store_id IS NOT NULL AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59)
    LEFT JOIN (
        SELECT store_id, {_minutes("opening")} AS opens, {_minutes("closing")} AS closes FROM stores
    ) USING (store_id)
    GROUP BY store_id, hour"""

STORE_CROSS_SHOPPING = f"""
    WITH {LINES}, {PRIMARY_STORES}
    SELECT primary_store_id, store_id AS other_store_id, count(DISTINCT client_id) AS client_count,
           count(*) AS line_count, {total("spend")} AS total_spend,
           count(DISTINCT client_id) / min(regulars) AS client_share
    FROM lines JOIN (
        SELECT *, count(*) OVER (PARTITION BY primary_store_id) AS regulars FROM primary_stores
    ) USING (client_id)
    WHERE store_id <> primary_store_id GROUP BY 1, 2"""

NEAREST_STORE_OVERLAP = f"""
    WITH {LINES}, {STORES}, located AS (
        SELECT store_id, radians(latitude) AS phi, radians(longitude) AS theta FROM stores
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    ), nearest AS (
        SELECT a.store_id, b.store_id AS nearest_store_id,
               round(2 * 6371 * asin(least(1, sqrt(sin((a.phi - b.phi) / 2) ** 2
                   + cos(a.phi) * cos(b.phi) * sin((a.theta - b.theta) / 2) ** 2))), 3)
                   AS distance_km
        FROM located a JOIN located b ON a.store_id <> b.store_id WHERE distance_km <= 25
        QUALIFY row_number() OVER (PARTITION BY a.store_id ORDER BY distance_km, b.store_id) = 1
    ), patrons AS (SELECT DISTINCT store_id, client_id FROM lines WHERE client_id IS NOT NULL)
    SELECT s.store_id, nearest_store_id, distance_km, count(here.client_id) AS nb_clients,
           if(nearest_store_id IS NULL, NULL, count(there.client_id)) AS shared_clients
    FROM located s LEFT JOIN nearest USING (store_id)
    LEFT JOIN patrons here ON here.store_id = s.store_id
    LEFT JOIN patrons there
        ON there.store_id = nearest_store_id AND there.client_id = here.client_id
    GROUP BY 1, 2, 3"""
