"""Data quality checks and table audits in DuckDB SQL."""

from tillhouse.queries import tables_sql
from tillhouse.queries.archive_sql import STORE_TYPES, TYPED_ROWS, number, ratio, total
from tillhouse.queries.products_sql import PRODUCT_SALES_BY_DAY
from tillhouse.queries.stores_sql import STORE_REVENUE

TABLES = {
    "bronze_transactions": tables_sql.BRONZE_TRANSACTIONS,
    "bronze_clients": tables_sql.BRONZE_CLIENTS,
    "bronze_stores": tables_sql.BRONZE_STORES,
    "bronze_products": tables_sql.BRONZE_PRODUCTS,
    "silver_customer": tables_sql.SILVER_CUSTOMER,
    "gold_basket_analysis": tables_sql.GOLD_BASKET_ANALYSIS,
    "gold_product_trend": tables_sql.GOLD_PRODUCT_TREND,
    "gold_store_clients": tables_sql.GOLD_STORE_CLIENTS,
}
WAREHOUSE_CTES = ", ".join(
    f"{name} AS MATERIALIZED ({query})" for name, query in TABLES.items()
)

_VALID_DATE_RANGE = "BETWEEN DATE '2020-01-01' AND DATE '2026-04-16'"
_MASTER_TABLE_BY_KEY = {
    "client_id": "bronze_clients",
    "product_id": "bronze_products",
    "store_id": "bronze_stores",
}

# Maps each check name to the SQL aggregate that counts its violations.
Checks = dict[str, str]


def _build_row_checks(check_type: str, columns: str, condition: str) -> Checks:
    return {
        f"{check_type}:{c}": f"count(*) FILTER ({condition.format(c)})"
        for c in columns.split()
    }


def _build_not_null_checks(columns: str) -> Checks:
    return _build_row_checks("not_null", columns, "{} IS NULL")


def _build_amount_checks(columns: str) -> Checks:
    return _build_not_null_checks(columns) | _build_row_checks(
        "positive_value", columns, "{} < 0"
    )


def _build_primary_key_checks(table: str, column: str) -> Checks:
    duplicates_sql = (
        f"SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1"
    )
    return {
        f"unique:{column}": f"(SELECT count(*) FROM ({duplicates_sql}))"
    } | _build_not_null_checks(column)


def _build_accepted_values_checks(columns: str, values: str) -> Checks:
    return {
        f"accepted_values:{c}": f"count(DISTINCT {c}) FILTER ({c} NOT IN {values})"
        for c in columns.split()
    }


def _build_relationship_checks(columns: str) -> Checks:
    return {
        f"relationships:{c}": f"count({c}) FILTER ({c} NOT IN (SELECT {c} FROM {_MASTER_TABLE_BY_KEY[c]}))"
        for c in columns.split()
    }


def _build_quality_report_sql(*suites: tuple[str, str, Checks]) -> str:
    results_sql = " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS check_name, '{severity}' AS severity,
                   {violations} AS violations FROM {table} GROUP BY ()"""
        for table, severity, checks in suites
        for name, violations in checks.items()
    )
    return f"""
        WITH {WAREHOUSE_CTES}
        SELECT *, if(violations = 0, 'pass', severity) AS status FROM ({results_sql})"""


_STORE_TYPE_CHECK = _build_accepted_values_checks("store_type", STORE_TYPES)
_OPPOSITE_SIGNS = "(quantity > 0 AND spend < 0) OR (quantity < 0 AND spend > 0)"

QUALITY_SUITE_BRONZE = _build_quality_report_sql(
    (
        "bronze_clients",
        "error",
        _build_primary_key_checks("bronze_clients", "client_id"),
    ),
    ("bronze_stores", "error", _build_primary_key_checks("bronze_stores", "store_id")),
    (
        "bronze_stores",
        "warn",
        _STORE_TYPE_CHECK | _build_not_null_checks("latitude longitude"),
    ),
    (
        "bronze_products",
        "error",
        _build_primary_key_checks("bronze_products", "product_id")
        | _build_not_null_checks("ean brand"),
    ),
    (
        "bronze_transactions",
        "error",
        _build_primary_key_checks("bronze_transactions", "transaction_id")
        | _build_not_null_checks(
            "client_id transaction_date hour minute product_id quantity spend store_id"
        )
        | _build_row_checks(
            "valid_date_range", "transaction_date", f"{{}} NOT {_VALID_DATE_RANGE}"
        )
        | _build_row_checks("sign_consistency", "quantity", _OPPOSITE_SIGNS)
        | _build_row_checks("corrected_signs", "spend", _OPPOSITE_SIGNS),
    ),
    (
        "bronze_transactions",
        "warn",
        _build_relationship_checks("client_id product_id store_id"),
    ),
)

_SEGMENTS = """('Champion', 'Loyal Customer', 'At Risk', 'Lost', 'Hibernating', 'Need Attention',
                'About to Sleep', 'Potential Loyalist')"""
_SCORE_OUT_OF_RANGE = "NOT list_has_all([1, 2, 3, 4, 5], [recency_score, frequency_score, monetary_score])"

QUALITY_SUITE_SILVER = _build_quality_report_sql(
    (
        "silver_customer",
        "error",
        _build_primary_key_checks("silver_customer", "client_id")
        | _build_not_null_checks("recency_days frequency monetary_value")
        | _build_accepted_values_checks(
            "recency_score frequency_score monetary_score", "(1, 2, 3, 4, 5)"
        )
        | _build_accepted_values_checks("rfm_segment", _SEGMENTS)
        | _build_accepted_values_checks(
            "customer_status", "('Active', 'Inactive', 'Churned')"
        )
        | _build_accepted_values_checks(
            "customer_lifecycle_stage", "('New', 'Active', 'Lapsed', 'Churned')"
        )
        | _build_row_checks(
            "valid_date_range", "first_purchase_date", f"{{}} NOT {_VALID_DATE_RANGE}"
        )
        | _build_row_checks(
            "valid_date_range", "last_purchase_date", f"{{}} NOT {_VALID_DATE_RANGE}"
        )
        | _build_row_checks("within_bounds", "rfm_scores", _SCORE_OUT_OF_RANGE)
        | _build_row_checks(
            "within_bounds", "store_loyalty_score", "{} NOT BETWEEN 0 AND 100"
        ),
    )
)

_CREATED_AT_CHECK = _build_row_checks("not_null", "created_at", "false")

QUALITY_SUITE_GOLD = _build_quality_report_sql(
    (
        "gold_basket_analysis",
        "error",
        _build_primary_key_checks("gold_basket_analysis", "store_id")
        | _CREATED_AT_CHECK
        | _build_amount_checks(
            "avg_basket_size avg_basket_item_count min_basket_size max_basket_size"
        )
        | _build_amount_checks("total_transactions"),
    ),
    (
        "gold_store_clients",
        "error",
        _build_primary_key_checks("gold_store_clients", "store_id")
        | _CREATED_AT_CHECK
        | _build_amount_checks(
            "nb_clients total_transactions total_quantity avg_quantity"
        )
        | _build_amount_checks("avg_transactions_per_client"),
    ),
    (
        "gold_product_trend",
        "error",
        _CREATED_AT_CHECK
        | _build_not_null_checks("store_id product_id sales_30d sales_60d sales_90d")
        | _build_not_null_checks(
            "trend_direction trend_30d_vs_60d_pct sales_velocity_30d"
        )
        | _build_amount_checks("total_sales_all_time transaction_count")
        | _build_accepted_values_checks(
            "trend_direction", "('Increasing', 'Decreasing', 'Stable')"
        ),
    ),
    (
        "gold_basket_analysis",
        "warn",
        _STORE_TYPE_CHECK | _build_relationship_checks("store_id"),
    ),
    (
        "gold_store_clients",
        "warn",
        _STORE_TYPE_CHECK | _build_relationship_checks("store_id"),
    ),
    (
        "gold_product_trend",
        "warn",
        _STORE_TYPE_CHECK | _build_relationship_checks("store_id product_id"),
    ),
)

GOLD_INVARIANT_VIOLATIONS = f"""
    WITH {WAREHOUSE_CTES}
    SELECT 'windows_not_monotonic' AS rule_name, store_id, product_id FROM (
        SELECT *, [sales_30d, sales_60d, sales_90d, total_sales_all_time] AS sums
        FROM gold_product_trend)
    WHERE sums <> list_sort(sums)
    UNION ALL
    SELECT 'basket_min_above_max', store_id, NULL FROM gold_basket_analysis
    WHERE min_basket_size > max_basket_size
    UNION ALL
    SELECT 'more_clients_than_transactions', store_id, NULL FROM gold_store_clients
    WHERE nb_clients > total_transactions
    UNION ALL
    SELECT 'ratio_mismatch', store_id, NULL FROM gold_store_clients
    WHERE abs(avg_transactions_per_client - {ratio("total_transactions", "nb_clients", 2)}) > 0.01
    UNION ALL
    SELECT DISTINCT 'unknown_store', store_id, NULL
    FROM bronze_transactions ANTI JOIN bronze_stores USING (store_id)"""

_NULL_RULES = ", ".join(
    f"if({column} IS NULL, 'not_null:{column}', NULL)"
    for column in "client_id transaction_date hour minute product_id spend store_id".split()
)

LINE_VIOLATIONS = f"""
    SELECT * EXCLUDE (dropped_at), array_to_string(list_sort(list_distinct([
               {_NULL_RULES},
               if(transaction_date NOT {_VALID_DATE_RANGE}, 'valid_date_range:transaction_date', NULL),
               if(hour NOT BETWEEN 0 AND 23, 'within_bounds:hour', NULL),
               if(minute NOT BETWEEN 0 AND 59, 'within_bounds:minute', NULL)
           ])), ',') AS broken_rules
    FROM ({tables_sql.BRONZE_TRANSACTIONS}) WHERE broken_rules <> ''"""

_DUPLICATE_KEY_SPECS = (
    ("bronze_transactions", "transaction_id", "client_id, store_id, transaction_date"),
    ("bronze_clients", "client_id", "name, job, email, account_id"),
    (
        "bronze_stores",
        "store_id",
        "latlng, opening, closing, store_type, latitude, longitude",
    ),
    ("bronze_products", "product_id", "ean, brand, description"),
)

DUPLICATE_KEYS = f"WITH {WAREHOUSE_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
               count(DISTINCT row({value_columns})) AS variant_count
        FROM {table} GROUP BY {key} HAVING count(*) > 1"""
    for table, key, value_columns in _DUPLICATE_KEY_SPECS
)

ORPHAN_KEYS = f"WITH {WAREHOUSE_CTES} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS key_value, count(*) AS line_count,
               {total("spend")} AS total_spend,
               min(transaction_date) AS first_date, max(transaction_date) AS last_date
        FROM bronze_transactions ANTI JOIN {master_table} USING ({column})
        WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column, master_table in _MASTER_TABLE_BY_KEY.items()
)

_STAGES = (
    ("raw_transactions", f"({TYPED_ROWS})", "count(*)", "quantity", "spend"),
    ("bronze_transactions", None, "count(*)", "quantity", "spend"),
    ("silver_customer", None, "NULL", "NULL", "monetary_value"),
    (
        "gold_product_trend",
        None,
        "sum(transaction_count)",
        "total_sales_all_time",
        "NULL",
    ),
    ("gold_store_clients", None, "NULL", "total_quantity", "NULL"),
    (
        "store_revenue",
        f"({STORE_REVENUE})",
        "NULL",
        "total_items_sold",
        "total_revenue",
    ),
    (
        "product_sales_by_day",
        f"({PRODUCT_SALES_BY_DAY})",
        "NULL",
        "total_quantity",
        "total_spend",
    ),
)

LAYER_RECONCILIATION = f"WITH {WAREHOUSE_CTES} " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, CAST({line_count} AS BIGINT) AS line_count,
               {total(quantity)} AS total_quantity, {total(spend)} AS total_spend
        FROM {subquery or stage}"""
    for stage, subquery, line_count, quantity, spend in _STAGES
)

BARCODE_AUDIT = f"""
    WITH {tables_sql.PRODUCTS}
    SELECT product_id, ean,
           CASE WHEN coalesce(code, '') = '' THEN 'missing'
                WHEN regexp_full_match(code, '[0-9.,]+[eE][+]?[0-9]+') THEN 'exponent_form'
                WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'not_digits'
                WHEN length(code) <> 13 THEN 'wrong_length'
                WHEN CAST(code[13] AS INTEGER) <> (1000 - list_sum(
                    [CAST(code[n] AS INTEGER) * if(n % 2 = 0, 3, 1) FOR n IN range(1, 13)])) % 10
                    THEN 'wrong_check_digit'
                WHEN holders > 1 THEN 'shared' WHEN code <> ean THEN 'padded' END AS problem,
           if(code <> '', holders, NULL) AS product_count
    FROM (
        SELECT *, trim(ean, ' ') AS code, count(*) OVER (PARTITION BY trim(ean, ' ')) AS holders
        FROM products)
    WHERE problem IS NOT NULL"""

STORE_LOCATION_AUDIT = f"""
    WITH {tables_sql.STORES}, twice_located AS (
        SELECT *, {number("split_part(latlng, ',', 1)")} AS north,
               {number("split_part(latlng, ',', 2)")} AS east
        FROM stores
    ), distances AS (
        SELECT store_id, round(2 * 6371 * asin(least(1, sqrt(
            sin(radians(north - latitude) / 2) ** 2 + cos(radians(north)) * cos(radians(latitude))
                * sin(radians(east - longitude) / 2) ** 2))), 3) AS apart_km
        FROM twice_located
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
            AND abs(north) <= 90 AND abs(east) <= 180 AND (north <> 0 OR east <> 0))
    SELECT store_id, latitude, longitude, latlng,
           CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
                WHEN latitude = 0 AND longitude = 0 THEN 'placeholder'
                WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
                WHEN apart_km > 1 THEN 'contradicts_latlng' END AS problem,
           apart_km
    FROM stores LEFT JOIN distances USING (store_id) WHERE problem IS NOT NULL"""
