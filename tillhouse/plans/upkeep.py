"""Maintenance jobs that change the physical layout of tables without changing their data."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, dayofmonth

from tillhouse.functions.dates import month_start, same_day_previous_year
from tillhouse.functions.measures import sales_totals
from tillhouse.operators.layout import row_changes, z_ordered
from tillhouse.operators.reports import compare_periods
from tillhouse.plans.retries import Retry
from tillhouse.session import run_together, create_literal_df
from tillhouse.sources.dictionary import (
    BRONZE_TRANSACTIONS,
    BUSINESS_TABLES,
    LINE_FILTER_COLUMNS,
)
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import TableSpec, Warehouse

TARGET_FILE_BYTES = 256 * 2**20
MIN_FILE_BYTES = 2**20

MONTH_COLUMN = "transaction_month"
MONTHLY_TRANSACTIONS = TableSpec.of(
    "bronze",
    "transactions_by_month",
    "The sales lines partitioned by month, for time-range queries.",
    partition_by=(MONTH_COLUMN,),
    cluster_by=LINE_FILTER_COLUMNS,
)
OPTIMIZE_SCHEMA = (
    "table_name string, cluster_columns string, rows_before bigint, rows_after bigint, "
    "rows_changed bigint, files_before bigint, files_after bigint"
)


class RewriteError(RuntimeError):
    """Raised when a rewrite would change the table's rows. The rewrite is not published."""


def estimate_file_count(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Estimate the file count for the target size, using smaller files if cores would be idle."""
    size_bytes = table.size_in_bytes()
    parallelism = min(
        table.spark.sparkContext.defaultParallelism, size_bytes // MIN_FILE_BYTES
    )
    return max(1, parallelism, math.ceil(size_bytes / target_file_bytes))


def optimize_table(
    warehouse: Warehouse, spec: TableSpec, target_file_bytes: int = TARGET_FILE_BYTES
) -> tuple:
    """Compact a table, Z-order it by its clustering columns and return its maintenance report row.

    The new files replace the old only once they are complete and verified to hold identical rows.
    """
    table = warehouse.table(spec)

    def compact_and_cluster(df: DataFrame) -> DataFrame:
        file_count = min(
            estimate_file_count(table, target_file_bytes), len(df.inputFiles()) or 1
        )
        return z_ordered(
            df, [*map(col, spec.cluster_by)], file_count, spec.partition_by
        )

    def validate_rewrite(before: DataFrame, after: DataFrame) -> tuple[int, ...]:
        rows_before, rows_after, added, removed = row_changes(before, after).first()
        if changed := added + removed:
            raise RewriteError(f"rewriting {spec.name} would change {changed} rows")
        return (
            rows_before,
            rows_after,
            changed,
            len(before.inputFiles()),
            len(after.inputFiles()),
        )

    metrics = table.rewrite(compact_and_cluster, validate_rewrite)
    warehouse.register(spec)
    return spec.name, ",".join(spec.cluster_by), *metrics


def optimize_tables(
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = BUSINESS_TABLES,
    target_file_bytes: int = TARGET_FILE_BYTES,
    retry: Retry = Retry(),
) -> DataFrame:
    """Run weekly maintenance: :func:`optimize_table` on each table (silver and gold by default)."""
    steps = [
        partial(
            retry.run,
            spec.name,
            partial(optimize_table, warehouse, spec, target_file_bytes),
        )
        for spec in specs
    ]
    return create_literal_df(
        warehouse.spark, run_together(warehouse.spark, steps), OPTIMIZE_SCHEMA
    )


def arrange_by_month(lines: DataFrame, file_count: int) -> DataFrame:
    """Add the month column and Z-order the lines within each month by day, client and store."""
    date_col, *id_cols = MONTHLY_TRANSACTIONS.cluster_by
    dimensions = [dayofmonth(date_col), *map(col, id_cols)]
    return z_ordered(
        lines.withColumn(MONTH_COLUMN, month_start(date_col)),
        dimensions,
        file_count,
        [MONTH_COLUMN],
    )


def partition_transactions(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Publish and return bronze lines partitioned by month. Null dates get their own partition."""
    source = warehouse.table(BRONZE_TRANSACTIONS)
    clustered_df = arrange_by_month(
        source.read(), estimate_file_count(source, target_file_bytes)
    )
    return warehouse.publish(MONTHLY_TRANSACTIONS, clustered_df)


def filter_date_range(
    monthly_lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter lines to an inclusive date range, with partition pruning by month."""
    partition_filter = col(MONTH_COLUMN).between(start_date.replace(day=1), end_date)
    return monthly_lines.where(
        partition_filter & col("transaction_date").between(start_date, end_date)
    )


def year_over_year(
    monthly_lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compare each store's sales in a date range with a year earlier, reading only those months."""
    return compare_periods(
        filter_date_range(monthly_lines, start_date, end_date),
        filter_date_range(
            monthly_lines,
            same_day_previous_year(start_date),
            same_day_previous_year(end_date),
        ),
    )


def summarise_partitions(monthly_lines: DataFrame) -> DataFrame:
    """Return the counts, sales totals and date range of each monthly partition."""
    return monthly_lines.groupBy(MONTH_COLUMN).agg(
        count("*").alias("line_count"),
        count_distinct("transaction_id").alias("transaction_count"),
        *sales_totals(),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
