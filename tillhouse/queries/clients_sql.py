"""DuckDB SQL equivalents of the client queries."""

from tillhouse.queries.archive_sql import AS_OF, month, total
from tillhouse.queries.tables_sql import (
    CLIENTS,
    CUSTOMER_PROFILES,
    LINES,
    build_client_segments_sql,
)

RFM_SCORES = f"""
    WITH {LINES}
    SELECT client_id, recency_days, frequency, monetary_value, first_purchase_date,
           last_purchase_date, avg_quantity_per_transaction,
           recency_score, frequency_score, monetary_score
    FROM ({build_client_segments_sql()})"""

RFM_SEGMENTS = f"""
    WITH {LINES}
    SELECT client_id, rfm_segment, customer_status, customer_lifecycle_stage, is_repeat_customer
    FROM ({build_client_segments_sql()})"""


def _quintile_sql(order_by: str) -> str:
    zero_based_rank = f"(rank() OVER (ORDER BY {order_by}) - 1)"
    return f"CAST(1 + 5 * {zero_based_rank} // count(*) OVER () AS INTEGER)"


RFM_QUINTILE_SCORES = f"""
    SELECT client_id, recency_days, frequency, monetary_value,
           {_quintile_sql("recency_days DESC")} AS recency_quintile,
           {_quintile_sql("frequency")} AS frequency_quintile,
           {_quintile_sql("monetary_value")} AS monetary_quintile
    FROM ({RFM_SCORES})
    WHERE client_id IS NOT NULL AND recency_days IS NOT NULL AND monetary_value IS NOT NULL"""

PRIMARY_STORE_LOYALTY = f"""
    SELECT client_id, primary_store_id, primary_store_type, primary_store_transaction_count,
           store_loyalty_score
    FROM ({CUSTOMER_PROFILES}) WHERE client_id IS NOT NULL"""

RFM_BY_STORE_TYPE = f"""
    SELECT rfm_segment, primary_store_type, customer_status, count(*) AS client_count,
           avg(frequency) AS avg_frequency, avg(monetary_value) AS avg_monetary,
           avg(recency_days) AS avg_recency_days, avg(store_loyalty_score) AS avg_loyalty_score
    FROM ({CUSTOMER_PROFILES}) GROUP BY ALL ORDER BY client_count DESC"""

CUSTOMER_DISTRIBUTIONS = f"""
    SELECT dimension, dimension_value, count(*) AS client_count FROM (
        SELECT unnest(['rfm_segment', 'customer_status', 'primary_store_type']) AS dimension,
               unnest([rfm_segment, customer_status, primary_store_type]) AS dimension_value
        FROM ({CUSTOMER_PROFILES}))
    GROUP BY ALL ORDER BY dimension, client_count DESC"""


def _labels_as_of_sql(dates_sql: str) -> str:
    """Build SQL that recomputes client labels as of each date in ``dates_sql``."""
    lines_as_of_sql = f"""(
        SELECT * FROM lines JOIN (SELECT unnest({dates_sql}) AS day) ON transaction_date <= day
        WHERE client_id IS NOT NULL)"""
    return build_client_segments_sql(lines_as_of_sql, "day")


SEGMENT_TRANSITIONS = f"""
    WITH {LINES}
    SELECT from_segment, to_segment, count(*) AS client_count,
           count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share_of_from
    FROM (
        SELECT coalesce(max(rfm_segment) FILTER (as_of < {AS_OF}), 'none') AS from_segment,
               max(rfm_segment) FILTER (as_of = {AS_OF}) AS to_segment
        FROM ({_labels_as_of_sql(f"[DATE '2026-01-15', {AS_OF}]")}) GROUP BY client_id)
    GROUP BY from_segment, to_segment"""

CUSTOMER_STATUS_BACKFILL = f"""
    WITH {LINES}
    SELECT as_of AS as_of_date, customer_status, customer_lifecycle_stage, count(*) AS client_count,
           {total("monetary_value")} AS total_monetary_value
    FROM ({_labels_as_of_sql("[last_day(DATE '2025-01-01' + to_months(n)) FOR n IN range(15)]")})
    GROUP BY ALL"""

COHORT_RETENTION = f"""
    WITH {LINES}, purchases AS (
        SELECT *, min({month("transaction_date")}) OVER (PARTITION BY client_id) AS cohort_month
        FROM lines WHERE client_id IS NOT NULL AND quantity > 0
            AND transaction_date BETWEEN DATE '2020-01-01' AND {AS_OF})
    SELECT cohort_month,
           CAST(date_diff('month', cohort_month, transaction_date) AS INTEGER) AS months_since,
           cohort_size, count(DISTINCT client_id) AS active_clients,
           count(DISTINCT client_id) / cohort_size AS retention_rate,
           {total("spend")} AS total_spend
    FROM purchases JOIN (
        SELECT cohort_month, count(DISTINCT client_id) AS cohort_size FROM purchases GROUP BY ALL
    ) USING (cohort_month)
    GROUP BY 1, 2, 3"""

CLIENT_IDENTITY_GROUPS = f"""
    WITH RECURSIVE {CLIENTS}, links AS (
        SELECT a.client_id AS here, b.client_id AS there
        FROM clients a JOIN clients b ON a.account_id = b.account_id
        UNION
        SELECT a.client_id, b.client_id
        FROM clients a JOIN clients b ON lower(a.email) = lower(b.email) AND contains(a.email, '@')
    ), reached AS (
        SELECT client_id, client_id AS member FROM clients
        UNION
        SELECT client_id, there FROM reached JOIN links ON here = member)
    SELECT client_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""
