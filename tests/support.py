"""Shared test helpers for building test data, querying DuckDB and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.queries.archive import AS_OF
from tillhouse.sources import files
from tillhouse.sources.feeds import (
    BRAND_MAPPING_SCHEMA,
    FEEDS,
    LANDING_FILES_SCHEMA,
    Feed,
)
from tillhouse.sources.tables import WRITE_ID, Table

LINE_SCHEMA = (
    "transaction_id bigint, client_id bigint, transaction_date date, hour int, minute int, "
    "product_id bigint, quantity double, spend double, store_id bigint, "
    "is_sign_corrected boolean, drop_id bigint, dropped_at timestamp_ntz"
)
CLIENT_SCHEMA = (
    "client_id bigint, name string, job string, email string, account_id bigint"
)
STORE_SCHEMA = (
    "store_id bigint, store_type string, latitude double, longitude double, "
    "opening string, closing string"
)
PRODUCT_SCHEMA = "product_id bigint, brand string, ean string"

NOON = datetime(2026, 4, 15, 12)
DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def fail_next_commit(table: Table, after_commit: bool = False) -> Iterator[None]:
    """Inject an OSError just before or just after the table's next commit."""
    original_create_text = files.create_text
    failed_paths = []

    def fail_once(spark: SparkSession, path: str, text: str) -> None:
        should_fail = not failed_paths and path.startswith(f"{table.path}/")
        if after_commit or not should_fail:
            original_create_text(spark, path, text)
        if should_fail:
            failed_paths.append(path)
            raise OSError("a storage failure made up for the test")

    with mock.patch.object(files, "create_text", fail_once):
        yield
    assert failed_paths, "the table was never changed"


@contextmanager
def folders_opened() -> Iterator[list[str]]:
    """Yield a list that records the table data directories read within the context."""
    read_paths = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader: DataFrameReader, *paths: str) -> DataFrame:
        read_paths.extend(path for path in paths if WRITE_ID in path)
        return original_parquet(reader, *paths)

    with mock.patch.object(DataFrameReader, "parquet", parquet_spy):
        yield read_paths


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days=days)


def line(**values) -> dict:
    """Build a cleaned sales line, using defaults for unspecified columns."""
    defaults = (1, 1, days_ago(1), 10, 0, 1, 1.0, 10.0, 1, False, 1, NOON)
    column_names = [column.split()[0] for column in LINE_SCHEMA.split(",")]
    return dict(zip(column_names, defaults)) | values


def make_raw_line(**values) -> dict:
    """Build a raw sales row, using defaults for unspecified columns."""
    defaults = ("1", "1", "2026-04-14", "10", "0", "1", "1", "10", "1", 1, NOON)
    return dict(zip(FEEDS[0].raw_schema.names, defaults)) | values


def _make_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: StructType | str
) -> pa.Table:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable = ()
) -> DataFrame:
    """Build a DataFrame from dicts or tuples, filling missing columns with null."""
    return spark.createDataFrame(_make_arrow_table(rows, schema), schema)


def make_lines_df(spark: SparkSession, *lines: dict) -> DataFrame:
    return make_df(spark, LINE_SCHEMA, lines)


def _add_delivery_metadata(rows: Iterable[Mapping]) -> list[dict]:
    numbered_rows = enumerate(rows, 1)
    return [
        {"drop_id": 1, "line_no": n, "dropped_at": NOON, **row}
        for n, row in numbered_rows
    ]


def make_raw_df(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    """Build a feed's raw DataFrame. By default, rows share one drop and are numbered in order."""
    return make_df(spark, feed.raw_schema, _add_delivery_metadata(rows))


def write_archive(archive_dir: Path, **tables: Iterable) -> str:
    """Write a Parquet archive from the given rows per table, leaving other tables empty."""
    archive_dir.mkdir(parents=True, exist_ok=True)
    for feed in FEEDS:
        table = _make_arrow_table(
            _add_delivery_metadata(tables.get(feed.raw_table, ())), feed.raw_schema
        )
        pq.write_table(table, archive_dir / f"{feed.raw_table}.parquet")
    other_schemas = {
        "brand_mapping": BRAND_MAPPING_SCHEMA,
        "landing_files": LANDING_FILES_SCHEMA,
    }
    other_schemas["landing_corrections"] = LANDING_FILES_SCHEMA
    for name, schema in other_schemas.items():
        pq.write_table(
            _make_arrow_table(tables.get(name, ()), schema),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def connect_duckdb(archive_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each archive table."""
    connection = duckdb.connect()
    for table_path in Path(archive_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW \"{table_path.stem}\" AS FROM read_parquet('{table_path}')"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: DataFrame | list[tuple], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
        return a == b

    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, archive_dir: str, query: str) -> list[tuple]:
    """Assert that the schema and rows match a DuckDB query, and return df's rows in order."""
    expected = connect_duckdb(archive_dir).sql(query)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    expected_dtypes = [
        (name, DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    rows = collect_rows(df)
    assert_rows(rows, expected.fetchall())
    return rows
