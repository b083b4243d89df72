"""Customer and store tables built with the legacy rules, kept for backward compatibility.

The legacy rules use records as delivered: nothing is rejected, corrected or trimmed, only one date
format is supported, every line with a transaction id counts as a transaction, and monetary value
is based on quantity. Scoring, store ranking and sales windows are shared with the current tables.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.measures import mean, total
from tillhouse.functions.parsing import read_strict_date
from tillhouse.functions.scoring import LEGACY_RULES
from tillhouse.functions.trends import WINDOW_DAYS, direction, prior_sales
from tillhouse.operators import cleaning, customers, store_kpis
from tillhouse.sources.feeds import TRANSACTIONS, Feed


def parse_uncleaned_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed as the legacy jobs do, casting types but leaving text values unchanged."""
    if feed is TRANSACTIONS:
        return cleaning.parse_sales_lines(raw, read_strict_date)
    return cleaning.cast_and_filter_valid_ids(raw, feed)


def _with_store_details(store_metrics: DataFrame, stores: DataFrame) -> DataFrame:
    details = stores.select("store_id", *store_kpis.STORE_DETAIL_COLUMNS)
    return details.withColumnRenamed("store_type", "type").join(
        store_metrics, "store_id", "right"
    )


def customer_profiles(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute legacy metrics, scores, labels and the primary store for each client."""
    visits = customers.store_visits(lines)
    metrics = visits.groupBy("client_id").agg(
        F.sum("line_count").alias("frequency"),
        when(isnotnull("client_id"), F.sum("line_count")).alias("total_transactions"),
        total("quantity").alias("monetary_value"),
        try_divide(total("quantity"), F.sum("quantities")).alias(
            "avg_quantity_per_transaction"
        ),
        *customers.purchase_date_aggs(as_of),
        *customers.primary_store_aggs(),
    )
    return customers.with_labels(metrics, LEGACY_RULES)


def build_customer_table(
    lines: DataFrame, clients: DataFrame, stores: DataFrame, as_of: date
) -> DataFrame:
    """Build the wide customer table using the legacy rules."""
    table = customers.with_customer_details(
        customer_profiles(lines, as_of), clients, stores
    )
    loyalty_score = col("store_loyalty_score").cast("decimal(5,2)")
    return table.withColumn("store_loyalty_score", loyalty_score)


def build_basket_analysis(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute unrounded basket statistics per store. Each line with a product counts as an item."""
    baskets = lines.groupBy("store_id", "transaction_id", "transaction_date").agg(
        total("quantity").alias("size"), count("product_id").alias("items")
    )
    store_metrics = baskets.groupBy("store_id").agg(
        mean("size").alias("avg_basket_size"),
        avg("items").alias("avg_basket_item_count"),
        stddev_samp("size").alias("stddev_basket_size"),
        F.min("size").alias("min_basket_size"),
        F.max("size").alias("max_basket_size"),
        count("transaction_id").alias("total_transactions"),
        avg("items").alias("avg_unique_items_per_basket"),
    )
    return _with_store_details(store_metrics, stores)


def build_product_trend(
    lines: DataFrame, products: DataFrame, stores: DataFrame, as_of: date
) -> DataFrame:
    """Compute unrounded trends per store and product. Growth from zero counts as an increase."""
    sales_windows = store_kpis.aggregate_sales_windows(lines, as_of)
    product_sales = store_kpis.with_product_details(sales_windows, products)
    change = col("sales_30d") - prior_sales()
    pct_change = when(col("sales_60d") > 0, try_divide(change, prior_sales()) * 100)
    return store_kpis.with_store_type(product_sales, stores).select(
        "store_id",
        "store_type",
        "product_id",
        "brand",
        "ean",
        *WINDOW_DAYS,
        "total_sales_all_time",
        "transaction_count",
        direction(change).alias("trend_direction"),
        pct_change.alias("trend_30d_vs_60d"),
        (col("sales_30d") / WINDOW_DAYS["sales_30d"]).alias("sales_velocity_30d"),
    )


def build_store_clients(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute unrounded client, line and quantity metrics per store."""
    client_count = count_distinct("client_id")
    transaction_count = count("transaction_id")
    store_metrics = lines.groupBy("store_id").agg(
        client_count.alias("nb_clients"),
        transaction_count.alias("total_transactions"),
        total("quantity").alias("total_quantity_sold"),
        mean("quantity").alias("avg_quantity_per_transaction"),
        try_divide(transaction_count, client_count).alias(
            "avg_transactions_per_client"
        ),
    )
    return _with_store_details(store_metrics, stores)


def compute_migration_diff(
    uncleaned_lines: DataFrame, cleaned_lines: DataFrame, as_of: date
) -> DataFrame:
    """Count known clients and their status and primary store changes by legacy/current segment."""

    def select_for_comparison(alias: str, profiles: DataFrame) -> DataFrame:
        attributes = struct("rfm_segment", "customer_status", "primary_store_id").alias(
            alias
        )
        return profiles.where(isnotnull("client_id")).select("client_id", attributes)

    def count_changes(column: str) -> Column:
        in_both = col("older").isNotNull() & col("newer").isNotNull()
        return count_if(
            in_both & ~col("older")[column].eqNullSafe(col("newer")[column])
        )

    legacy_profiles = select_for_comparison(
        "older", customer_profiles(uncleaned_lines, as_of)
    )
    current_profiles = select_for_comparison(
        "newer", customers.build_customer_profiles(cleaned_lines, as_of)
    )
    return (
        legacy_profiles.join(current_profiles, "client_id", "full")
        .groupBy(
            coalesce("older.rfm_segment", lit("absent")).alias("legacy_segment"),
            coalesce("newer.rfm_segment", lit("absent")).alias("current_segment"),
        )
        .agg(
            count("*").alias("client_count"),
            count_changes("customer_status").alias("status_changes"),
            count_changes("primary_store_id").alias("primary_store_changes"),
        )
    )
