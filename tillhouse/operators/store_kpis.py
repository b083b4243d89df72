"""Gold layer KPIs: basket, trend and client metrics per store.

Lines are aggregated before store or product details are joined, so the joins process one row per
group. ``stores`` and ``products`` are current records: one row per id.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tillhouse.functions.measures import (
    rounded_mean,
    rounded_ratio,
    rounded_stddev,
    total,
)
from tillhouse.functions.trends import WINDOW_DAYS, trend_columns
from tillhouse.operators.baskets import baskets
from tillhouse.operators.joins import lookup_join

STORE_DETAIL_COLUMNS = ("store_type", "latitude", "longitude", "opening", "closing")


def _with_store_details(store_metrics: DataFrame, stores: DataFrame) -> DataFrame:
    return store_metrics.join(
        stores.select("store_id", *STORE_DETAIL_COLUMNS), "store_id", "left"
    )


def build_basket_analysis(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute basket size statistics per store."""
    store_metrics = (
        baskets(lines)
        .groupBy("store_id")
        .agg(
            rounded_mean("basket_size").alias("avg_basket_size"),
            rounded_mean("basket_item_count").alias("avg_basket_item_count"),
            rounded_stddev("basket_size").alias("stddev_basket_size"),
            F.min("basket_size").alias("min_basket_size"),
            F.max("basket_size").alias("max_basket_size"),
            count("*").alias("total_transactions"),
        )
    )
    return _with_store_details(store_metrics, stores)


def build_store_clients(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute exact distinct client and transaction counts and quantity sold per store."""
    client_count = count_distinct("client_id")
    transaction_count = count_distinct("transaction_id")
    store_metrics = lines.groupBy("store_id").agg(
        client_count.alias("nb_clients"),
        transaction_count.alias("total_transactions"),
        total("quantity").alias("total_quantity"),
        rounded_mean("quantity").alias("avg_quantity"),
        rounded_ratio(transaction_count, client_count, 2).alias(
            "avg_transactions_per_client"
        ),
    )
    return _with_store_details(store_metrics, stores)


def aggregate_sales_windows(lines: DataFrame, as_of: date) -> DataFrame:
    """Sum quantity per store and product over the last 30, 60 and 90 days, and over all time.

    Future-dated lines count towards every window; undated lines count only towards all-time totals.
    """

    def sum_recent_quantity(days: int) -> Column:
        is_recent = col("transaction_date") >= as_of - timedelta(days)
        return total(when(is_recent, col("quantity")).otherwise(0.0))

    return lines.groupBy("store_id", "product_id").agg(
        *(sum_recent_quantity(days).alias(name) for name, days in WINDOW_DAYS.items()),
        total("quantity").alias("total_sales_all_time"),
        count("transaction_id").alias("transaction_count"),
    )


def _trend_metrics() -> dict[str, Column]:
    velocity = rounded_ratio("sales_30d", lit(WINDOW_DAYS["sales_30d"]), 4)
    return {**trend_columns(), "sales_velocity_30d": velocity}


def compute_sales_trends(lines: DataFrame, as_of: date) -> DataFrame:
    """Extend :func:`aggregate_sales_windows` with trend direction, magnitude and daily velocity."""
    return aggregate_sales_windows(lines, as_of).withColumns(_trend_metrics())


def with_product_details(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's brand and barcode, or nulls for an unknown product."""
    return lookup_join(df, products.select("product_id", "brand", "ean"), "product_id")


def with_store_type(df: DataFrame, stores: DataFrame, how: str = "left") -> DataFrame:
    """Add each store's type; ``how="inner"`` drops rows with no matching store."""
    return lookup_join(df, stores.select("store_id", "store_type"), "store_id", how=how)


def product_trend(
    lines: DataFrame, products: DataFrame, stores: DataFrame, as_of: date
) -> DataFrame:
    """Return the :func:`compute_sales_trends` metrics enriched with brand, barcode and store type.

    Trend metrics are computed after the lookup joins, so only the underlying sums are shuffled.
    """
    window_totals = aggregate_sales_windows(lines, as_of)
    metrics = _trend_metrics()
    enriched = with_store_type(with_product_details(window_totals, products), stores)
    detail_cols = enriched.drop(*window_totals.columns).columns
    return enriched.withColumns(metrics).select(
        *window_totals.columns, *metrics, *detail_cols
    )
