"""DuckDB SQL equivalents of the feed delivery audits."""

from tillhouse.queries.archive_sql import (
    DATED_RAW_ROWS,
    STORE_TYPES,
    TYPED_ROWS,
    integer,
    missing,
    month,
    number,
    total,
)
from tillhouse.queries.tables_sql import LINES

_REJECTED_MASTER_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}', drop_id, id, NULL, if({missing("id")}, 'missing_id', 'unreadable_id')
        FROM {table} WHERE {integer("id")} IS NULL"""
    for table in ("raw_clients", "raw_stores", "raw_products")
)

REJECTED_ROWS = f"""
    SELECT 'raw_transactions' AS source_table, drop_id, transaction_id AS raw_id,
           quantity AS raw_quantity,
           CASE WHEN {missing("transaction_id")} THEN 'missing_id'
                WHEN {integer("transaction_id")} IS NULL THEN 'unreadable_id'
                WHEN {missing("quantity")} THEN 'missing_quantity'
                WHEN {number("quantity")} IS NULL THEN 'unreadable_quantity'
                WHEN {number("quantity")} = 0 THEN 'zero_quantity' END AS reason
    FROM raw_transactions WHERE reason IS NOT NULL
    UNION ALL {_REJECTED_MASTER_ROWS}"""

_PARSE_EXPRESSIONS = {
    "raw_transactions": {
        **{
            c: integer(c)
            for c in ("transaction_id", "client_id", "product_id", "store_id")
        },
        **{c: integer(c, "INTEGER") for c in ("hour", "minute")},
        **{c: number(c) for c in ("quantity", "spend")},
    },
    "raw_clients": {c: integer(c) for c in ("id", "account_id")},
    "raw_stores": {
        "id": integer("id"),
        **{c: number(c) for c in ("latitude", "longitude")},
    },
    "raw_products": {"id": integer("id")},
}

TYPE_DRIFT_BY_DROP = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, drop_id, '{column}' AS column_name,
               count(*) AS row_count, count(*) FILTER ({missing(column)}) AS missing_count,
               count(junk) AS unreadable_count, min(junk) AS example_value,
               count({parse_expr}) = 0 AS is_type_flip
        FROM (
            SELECT *, if({parse_expr} IS NULL AND NOT {missing(column)}, {column}, NULL) AS junk
            FROM {table})
        GROUP BY drop_id HAVING unreadable_count > 0"""
    for table, parse_exprs in _PARSE_EXPRESSIONS.items()
    for column, parse_expr in parse_exprs.items()
)

DATE_FORMAT_CENSUS = f"""
    SELECT {month("dropped_at")} AS drop_month,
           CASE WHEN day IS NOT NULL THEN layout
                WHEN trim(date, ' ') <> '' THEN 'unreadable' ELSE 'missing' END AS format_name,
           count(*) AS row_count, count(DISTINCT drop_id) AS drop_count,
           min(day) AS first_date, max(day) AS last_date
    FROM ({DATED_RAW_ROWS}) GROUP BY ALL"""

SIGN_CORRECTION_AUDIT = f"""
    SELECT store_id, {month("transaction_date")} AS sale_month, count(*) AS line_count,
           count(*) FILTER (quantity > 0 AND spend < 0) AS flipped_purchases,
           count(*) FILTER (quantity < 0 AND spend > 0) AS flipped_returns,
           count(*) FILTER (spend = 0) AS zero_spend_lines, {total("spend")} AS spend_before,
           {total("if(quantity > 0, abs(spend), -abs(spend))")} AS spend_after
    FROM ({TYPED_ROWS}) WHERE transaction_id IS NOT NULL AND quantity <> 0 GROUP BY ALL"""

REDELIVERED_DROPS = """
    SELECT drop_id, first(drop_id) OVER (PARTITION BY content ORDER BY arrived, drop_id)
               AS original_drop_id,
           len(content) AS row_count
    FROM (
        SELECT drop_id, min(dropped_at) AS arrived, list_sort(list([transaction_id, client_id, date,
                   hour, minute, product_id, quantity, spend, store_id])) AS content
        FROM raw_transactions GROUP BY drop_id)
    QUALIFY original_drop_id <> drop_id"""

DROP_ARRIVAL_GAPS = """
    SELECT gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS missing_hours,
           backlog_rows, backlog_drops
    FROM (
        SELECT *, lag(gap_end) OVER (ORDER BY gap_end) + INTERVAL 1 HOUR AS gap_start FROM (
            SELECT date_trunc('hour', dropped_at) AS gap_end, count(*) AS backlog_rows,
                   count(DISTINCT drop_id) AS backlog_drops
            FROM raw_transactions GROUP BY ALL))
    WHERE gap_start < gap_end"""

STORE_TYPE_VARIANTS = f"""
    SELECT type AS raw_type, lower(trim(type, ' ')) AS store_type,
           lower(trim(type, ' ')) IN {STORE_TYPES} AS is_accepted, count(*) AS record_count,
           count(DISTINCT {integer("id")}) AS store_count,
           min(dropped_at) AS first_dropped_at, max(dropped_at) AS last_dropped_at
    FROM raw_stores WHERE {integer("id")} IS NOT NULL GROUP BY type"""

DROP_OVERLAPS = f"""
    WITH {LINES}
    SELECT drop_id, first_drop_id, count(*) AS repeated_lines, {total("spend")} AS repeated_spend
    FROM (
        SELECT *, first(drop_id) OVER (
            PARTITION BY transaction_id, client_id, transaction_date, hour, minute, product_id,
                         quantity, spend, store_id, is_sign_corrected
            ORDER BY dropped_at, drop_id) AS first_drop_id
        FROM lines)
    WHERE drop_id <> first_drop_id GROUP BY ALL"""

LATE_ARRIVAL_PROFILE = f"""
    WITH {LINES}
    SELECT *, line_count / sum(line_count) OVER (PARTITION BY drop_month) AS share_of_lines FROM (
        SELECT {month("dropped_at")} AS drop_month,
               CASE WHEN waited > 30 THEN 'later' WHEN waited > 7 THEN 'within_30d'
                    WHEN waited > 1 THEN 'within_7d' WHEN waited = 1 THEN 'next_day'
                    WHEN waited = 0 THEN 'same_day' WHEN waited < 0 THEN 'before_sale'
                    ELSE 'undated' END AS delay,
               count(*) AS line_count, {total("spend")} AS total_spend
        FROM (SELECT *, CAST(dropped_at AS DATE) - transaction_date AS waited FROM lines)
        GROUP BY ALL)"""

LATE_MASTER_RECORDS = f"WITH {LINES} " + " UNION ALL ".join(
    f"""SELECT '{entity}_id' AS column_name, key_value, first_known_at,
               min(dropped_at) AS first_used_at, count(*) AS early_lines
        FROM lines JOIN (
            SELECT {integer("id")} AS key_value, min(dropped_at) AS first_known_at
            FROM raw_{entity}s GROUP BY ALL
        ) ON {entity}_id = key_value AND dropped_at < first_known_at
        GROUP BY ALL""" for entity in ("client", "product", "store")
)
