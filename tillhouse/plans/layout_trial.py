"""Benchmark partitioning and clustering on copies of the published tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when

from tillhouse.functions.scoring import CURRENT_RULES
from tillhouse.operators.joins import union_all
from tillhouse.operators.layout import skipping_profile, z_ordered
from tillhouse.plans import upkeep
from tillhouse.plans.benchmark import milliseconds_to_run
from tillhouse.session import run_together, new_scratch_path
from tillhouse.sources.dictionary import (
    BRONZE_TRANSACTIONS,
    GOLD_PRODUCT_TREND,
    SILVER_CUSTOMER,
)
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import TableSpec, Warehouse

BASELINE_LAYOUT = "unarranged"

# Split even small tables into this many files so that data skipping can be measured.
MIN_FILES = 16

FILTER_COLUMNS = {
    BRONZE_TRANSACTIONS: ("transaction_date", "client_id", "store_id"),
    SILVER_CUSTOMER: ("client_id", "rfm_segment"),
    GOLD_PRODUCT_TREND: ("store_id",),
}


@dataclass(frozen=True)
class Layout:
    """A physical table layout; ``arrange`` takes a DataFrame and a file count."""

    spec: TableSpec
    name: str
    arrange: Callable[[DataFrame, int], DataFrame]
    partition_by: tuple[str, ...] = ()

    def write_copy(self, warehouse: Warehouse) -> DataFrame:
        spark = warehouse.spark
        source = warehouse.table(self.spec)
        copy = Table(
            spark, new_scratch_path(spark, "layout"), partition_by=self.partition_by
        )
        copy.replace(
            self.arrange(
                source.read(), max(MIN_FILES, upkeep.estimate_file_count(source))
            )
        )
        return copy.read()


def _make_clustered_layout(spec: TableSpec, columns: tuple[str, ...]) -> Layout:
    return Layout(
        spec, "clustered", lambda df, n: z_ordered(df, [*map(col, columns)], n)
    )


LAYOUTS = (
    *(
        Layout(spec, BASELINE_LAYOUT, lambda df, n: df.repartition(n))
        for spec in FILTER_COLUMNS
    ),
    _make_clustered_layout(BRONZE_TRANSACTIONS, upkeep.MONTHLY_TRANSACTIONS.cluster_by),
    Layout(
        BRONZE_TRANSACTIONS,
        "partitioned",
        upkeep.arrange_by_month,
        (upkeep.MONTH_COLUMN,),
    ),
    _make_clustered_layout(SILVER_CUSTOMER, SILVER_CUSTOMER.cluster_by),
    _make_clustered_layout(GOLD_PRODUCT_TREND, GOLD_PRODUCT_TREND.cluster_by),
)


def _get_typical_filters(lines: DataFrame, as_of: date) -> dict[str, tuple]:
    """Return filter bounds for the last 30 days, median client and store ids, and top segment."""
    medians = (
        coalesce(percentile_approx(c, 0.5), lit(0)) for c in ("client_id", "store_id")
    )
    client_id, store_id = lines.agg(*medians).first()
    segment = CURRENT_RULES.labels[0]
    return {
        "transaction_date": (as_of - timedelta(days=30), as_of),
        "client_id": (client_id, client_id),
        "store_id": (store_id, store_id),
        "rfm_segment": (segment, segment),
    }


def benchmark_layouts(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Report files and bytes scanned, elapsed seconds and savings per table, filter and layout.

    The baseline is the same rows, unclustered, in the same number of files.
    """
    bounds = _get_typical_filters(warehouse.read(BRONZE_TRANSACTIONS), as_of)
    writes = [partial(layout.write_copy, warehouse) for layout in LAYOUTS]
    copies = run_together(warehouse.spark, writes)

    def benchmark_filter(layout: Layout, df: DataFrame, column: str) -> DataFrame:
        elapsed_ms = milliseconds_to_run(
            lambda: df.where(col(column).between(*bounds[column]))
        )
        return skipping_profile(df, column, *bounds[column]).select(
            lit(layout.spec.name).alias("table_name"),
            lit(column).alias("filter_column"),
            lit(layout.name).alias("layout"),
            "*",
            lit(elapsed_ms / 1000).alias("seconds"),
        )

    results_df = union_all(
        benchmark_filter(layout, df, column)
        for layout, df in zip(LAYOUTS, copies)
        for column in FILTER_COLUMNS[layout.spec]
    )
    filter_window = Window.partitionBy("table_name", "filter_column")
    costs = {
        "files_saved": "files_read",
        "bytes_saved": "bytes_read",
        "seconds_saved": "seconds",
    }
    return results_df.withColumns(
        {
            saving: F.max(when(col("layout") == BASELINE_LAYOUT, col(cost))).over(
                filter_window
            )
            - col(cost)
            for saving, cost in costs.items()
        }
    )
