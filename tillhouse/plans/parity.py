"""Compare dashboard metrics under the current and legacy rules, using the same cleaned data.

The legacy KPI layer runs on typed Parquet copies of the cleaned rows, so any remaining
differences come from its formulas rather than from cleaning.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.measures import round_to_sum_precision
from tillhouse.operators import masters
from tillhouse.operators.joins import union_all
from tillhouse.plans import legacy_run
from tillhouse.plans.intake import Source
from tillhouse.plans.layers import Bronze
from tillhouse.session import run_together, new_scratch_path
from tillhouse.sources import dictionary
from tillhouse.sources.feeds import TRANSACTIONS, Feed
from tillhouse.sources.warehouse import TableSpec

TOLERANCE = 0.01

LEGACY_OUTPUTS = {
    dictionary.GOLD_BASKET_ANALYSIS: legacy_run.BASKET_ANALYSIS,
    dictionary.GOLD_PRODUCT_TREND: legacy_run.PRODUCT_TREND,
    dictionary.GOLD_STORE_CLIENTS: legacy_run.STORE_CLIENTS,
}
# Maps gold column names to their legacy names, where they differ.
LEGACY_COLUMN_NAMES = {
    "store_type": "type",
    "trend_30d_vs_60d_pct": "trend_30d_vs_60d",
    "total_quantity": "total_quantity_sold",
    "avg_quantity": "avg_quantity_per_transaction",
}


def write_typed_sources(bronze: Bronze, folder: str) -> Source:
    """Write sales lines and current stores and products as typed Parquet with raw column names."""
    source = Source(folder, "parquet")

    def write_feed(feed: Feed) -> None:
        df = bronze.records(feed)
        df = df if feed is TRANSACTIONS else masters.current(df, feed.key)
        renamed_df = df.select(*map(feed.cleaned_name, feed.columns)).toDF(
            *feed.columns
        )
        renamed_df.write.parquet(source.path_of(feed))

    writes = [partial(write_feed, feed) for feed in legacy_run.LAYER_FEEDS["gold"]]
    run_together(bronze.lines.sparkSession, writes)
    return source


def compare_columns(gold_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Return the number of mismatched rows and the maximum difference for each non-key column."""
    join_keys = [name for name in ("store_id", "product_id") if name in gold_df.columns]

    def compare_column(name: str, data_type: str) -> Column:
        gold_col = col(f"gold.{name}")
        legacy_col = col(
            f"older.{name if name in legacy_df.columns else LEGACY_COLUMN_NAMES[name]}"
        )
        if data_type == "string":
            significant_diff = lit(None).cast("double")
            differs = ~gold_col.eqNullSafe(legacy_col)
        else:
            # Skip rounding for differences within tolerance: it is slow and cannot push them over.
            abs_diff = F.abs(gold_col - legacy_col)
            rounded_diff = when(abs_diff > TOLERANCE, round_to_sum_precision(abs_diff))
            significant_diff = when(rounded_diff > TOLERANCE, rounded_diff)
            differs = (
                gold_col.isNull() != legacy_col.isNull()
            ) | significant_diff.isNotNull()
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("compared_rows"),
            count_if(differs).alias("differing_rows"),
            F.max(significant_diff).alias("max_difference"),
        )

    join_condition = expr(
        " AND ".join(f"gold.{name} <=> older.{name}" for name in join_keys)
    )
    joined_df = gold_df.alias("gold").join(legacy_df.alias("older"), join_condition)
    column_stats = array(
        *(compare_column(*column) for column in gold_df.drop(*join_keys).dtypes)
    )
    return joined_df.agg(column_stats.alias("columns")).select(inline("columns"))


def check_kpi_parity(
    bronze: Bronze, get_table: Callable[[TableSpec], DataFrame], as_of: date
) -> DataFrame:
    """Compare each gold table, read or built by ``get_table``, with its legacy counterpart."""
    spark = bronze.lines.sparkSession
    folder = new_scratch_path(spark, "parity")
    source = write_typed_sources(bronze, f"{folder}/typed")
    legacy_run.run_legacy_job(spark, source, folder, as_of, skip_silver=True)

    def compare_table(spec: TableSpec, output: legacy_run.OutputSpec) -> DataFrame:
        diff_df = compare_columns(
            get_table(spec), spark.read.parquet(output.path(folder))
        )
        return diff_df.select(lit(spec.name).alias("table_name"), "*")

    return union_all(compare_table(*pair) for pair in LEGACY_OUTPUTS.items())
