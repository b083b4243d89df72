"""Parse manually entered strings into typed values. Unparseable values become null.

Spark's casts accept input that is invalid in point-of-sale data (``1d``, ``0x1p3``, ``NaN``,
control characters as padding, a bare year as a date), so input is validated before each cast. These
expressions run on every value of every feed, so common numbers take a fast path that checks their
first and last characters. Only the rest fall back to a regular expression.

``text`` is the name of a string column or a SQL expression that returns a string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, nullif, trim

_INTEGER_PATTERN = r"\s*+[+-]?\d++\s*+"
_NUMBER_PATTERN = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+"

# Date formats used in the sales files.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"T(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_YMD_PATTERN = rf" *+{_YEAR_PATTERN}-\d\d?-\d\d?(?:{_TIME_PATTERN})? *+"
_DMY_PATTERN = rf" *+\d\d?/\d\d?/{_YEAR_PATTERN} *+"
_MDY_PATTERN = rf" *+\d\d?-\d\d?-{_YEAR_PATTERN} *+"
_STRICT_YMD_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"

_HOUR_MINUTE_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d|24:00"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def _has_digits_at_both_ends(text: str) -> str:
    return (
        f"{text} >= '0' AND {text} < ':' AND contains('0123456789', right({text}, 1))"
    )


def is_missing(text: str) -> Column:
    """Check whether the string is null, empty or only ASCII whitespace."""
    is_blank = _full_match_sql(text, r"\s*+")
    return F.expr(f"{text} IS NULL OR {is_blank}")


def read_integer(text: str, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits that fit ``data_type``, ignoring padding."""
    is_fast_path = f"{_has_digits_at_both_ends(text)} AND NOT contains({text}, '.')"
    is_safe_to_cast = f"{is_fast_path} OR {_full_match_sql(text, _INTEGER_PATTERN)}"
    return F.expr(f"try_cast(if({is_safe_to_cast}, {text}, NULL) AS {data_type})")


def read_number(text: str) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent, ignoring padding."""
    is_hexadecimal = f"startswith({text}, '0x') OR startswith({text}, '0X')"
    is_fast_path = f"{_has_digits_at_both_ends(text)} AND NOT ({is_hexadecimal})"
    cast_sql = f"try_cast(if({is_fast_path} OR {_full_match_sql(text, _NUMBER_PATTERN)}, {text}, NULL) AS DOUBLE)"
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return F.expr(f"nanvl({cast_sql} % double('infinity'), NULL)")


def read_numeric(text: str, data_type: str) -> Column:
    """Parse a string as ``double`` or one of the integer types."""
    return read_number(text) if data_type == "double" else read_integer(text, data_type)


def read_date(text: str) -> Column:
    """Parse dates like 2026-3-7, 7/3/2026, 3-7-2026 or 2026-3-7T9:05:00, optionally zero-padded."""

    def substring_index(separator: str, count: int, expr: str = f"trim({text})") -> str:
        return f"substring_index({expr}, '{separator}', {count})"

    day = substring_index("/", 1)
    month = substring_index("/", -1, expr=substring_index("/", 2))
    year = substring_index("/", -1)
    ymd_sql = f"""CASE
        WHEN {_full_match_sql(text, _YMD_PATTERN)} THEN {text}
        WHEN {_full_match_sql(text, _DMY_PATTERN)} THEN concat_ws('-', {year}, {month}, {day})
        WHEN {_full_match_sql(text, _MDY_PATTERN)} THEN concat_ws('-', {substring_index("-", -1)}, {substring_index("-", 2)})
    END"""
    return F.expr(f"try_cast({ymd_sql} AS DATE)")


def read_strict_date(text: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, the only format the legacy jobs support."""
    return F.expr(
        f"try_cast(if({_full_match_sql(text, _STRICT_YMD_PATTERN)}, {text}, NULL) AS DATE)"
    )


def read_stored(column: str, data_type: str) -> Column:
    """Validate an already typed column, nulling values that the string parsers would reject."""
    validity_checks = {
        "double": f"abs({column}) < double('infinity')",
        "date": f"{column} BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'",
    }
    return F.expr(f"if({validity_checks.get(data_type, 'true')}, {column}, NULL)")


def date_format_name(text: str, date_col: str) -> Column:
    """Detect the date format of ``text``, given its :func:`read_date` result in ``date_col``."""
    return F.expr(f"""CASE
            WHEN {date_col} IS NULL THEN if(trim({text}) != '', 'unreadable', 'missing')
            WHEN contains({text}, 'T') THEN 'iso_timestamp'
            WHEN contains({text}, '/') THEN 'dmy'
            WHEN instr(trim({text}), '-') = 5 THEN 'ymd'
            ELSE 'mdy'
        END""")


def read_clock_minutes(text: str) -> Column:
    """Parse a strict H:MM or HH:MM time (0:00 to 24:00) into minutes since midnight."""
    hours, minutes = (
        f"try_cast(split_part({text}, ':', {part}) AS INT)" for part in (1, 2)
    )
    return F.expr(
        f"if({_full_match_sql(text, _HOUR_MINUTE_PATTERN)}, {hours} * 60 + {minutes}, NULL)"
    )


def blank_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def spelling(text: Column | str) -> Column:
    """Normalize a label for comparison by trimming spaces and lowercasing."""
    return lower(trim(text))


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add a predicate pushdown barrier so downstream filters reuse the parsed columns.

    Spark pushes a filter below a projection by inlining the projection's expressions, which would
    reparse a column for every predicate on it. Filters are not pushed past a nondeterministic
    column. The rows are unchanged, and unused columns are still pruned from the scan.
    """
    return (
        df.selectExpr("*", "spark_partition_id() AS _task")
        .where("_task >= 0")
        .drop("_task")
    )
