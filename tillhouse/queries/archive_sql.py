"""Shared SQL fragments for the DuckDB reference queries.

The queries share no code with the library and favour clarity over speed, using exact decimals,
correlated subqueries and cross joins. They expect each raw table as a view of the same name.
"""

AS_OF = "DATE '2026-04-15'"
WHITESPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
STORE_TYPES = "('express', 'hyper', 'super', 'supermarket')"


def integer(expr: str, data_type: str = "BIGINT") -> str:
    trimmed = f"trim({expr}, {WHITESPACE})"
    return f"if(regexp_full_match({trimmed}, '[+-]?[0-9]+'), try_cast({trimmed} AS {data_type}), NULL)"


def number(expr: str) -> str:
    trimmed = f"trim({expr}, {WHITESPACE})"
    value = f"try_cast({trimmed} AS DOUBLE)"
    pattern = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
    return f"if(regexp_full_match({trimmed}, {pattern}) AND isfinite({value}), {value}, NULL)"


def missing(expr: str) -> str:
    return f"(coalesce(trim({expr}, {WHITESPACE}), '') = '')"


def exact_sum(expr: str) -> str:
    return f"round(sum(CAST({expr} AS DECIMAL(30, 9))), 6)"


def total(expr: str) -> str:
    return f"CAST({exact_sum(expr)} AS DOUBLE)"


def ratio(dividend: str, divisor: str, decimals: int) -> str:
    """Return SQL for a quotient rounded half away from zero, using integer arithmetic."""
    numerator, denominator = (
        f"CAST(abs({expr}) * 1000000 AS HUGEINT)" for expr in (dividend, divisor)
    )
    scaled_quotient = f"((2 * {10**decimals} * {numerator} + {denominator}) // nullif(2 * {denominator}, 0))"
    return f"(CAST(sign({dividend}) * sign({divisor}) * {scaled_quotient} AS DOUBLE) / {10**decimals})"


def month(date_expr: str) -> str:
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def current(query: str, key: str) -> str:
    return f"""
        SELECT * FROM ({query}) WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY dropped_at DESC, drop_id DESC, line_no DESC) = 1"""


SALES_TOTALS = f"{total('quantity')} AS total_quantity, {total('spend')} AS total_spend"

DATED_RAW_ROWS = r"""
    SELECT *, CASE WHEN NOT contains(date, '0000') THEN CAST(CASE layout
            WHEN 'ymd' THEN try_strptime(trim(date, ' '), '%Y-%m-%d')
            WHEN 'dmy' THEN try_strptime(trim(date, ' '), '%d/%m/%Y')
            WHEN 'mdy' THEN try_strptime(trim(date, ' '), '%m-%d-%Y')
            WHEN 'iso_timestamp' THEN try_strptime(trim(date, ' '), '%Y-%m-%dT%H:%M:%S')
        END AS DATE) END AS day
    FROM (
        SELECT *, CASE
            WHEN regexp_full_match(date, ' *\d{4}-\d\d?-\d\d? *') THEN 'ymd'
            WHEN regexp_full_match(date, ' *\d\d?/\d\d?/\d{4} *') THEN 'dmy'
            WHEN regexp_full_match(date, ' *\d\d?-\d\d?-\d{4} *') THEN 'mdy'
            WHEN regexp_full_match(date, ' *\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d? *')
                THEN 'iso_timestamp'
        END AS layout
        FROM raw_transactions)"""

TYPED_ROWS = f"""
    SELECT {integer("transaction_id")} AS transaction_id, {integer("client_id")} AS client_id,
           day AS transaction_date,
           {integer("hour", "INTEGER")} AS hour, {integer("minute", "INTEGER")} AS minute,
           {integer("product_id")} AS product_id,
           {number("quantity")} AS quantity, {number("spend")} AS spend,
           {integer("store_id")} AS store_id, drop_id, dropped_at, date AS date_text
    FROM ({DATED_RAW_ROWS})"""
