"""Reports on the sales lines and on the customer and store tables.

``clients``, ``stores`` and ``products`` are current records: one row per id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping,
    lit,
    row_number,
    try_divide,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import (
    SUM_DECIMALS,
    mean,
    rounded_mean,
    sales_totals,
    total,
)
from tillhouse.functions.trends import WINDOW_DAYS, trend_columns
from tillhouse.operators.baskets import BASKET_KEY, baskets, get_distinct_ids_per_cell
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.store_kpis import with_product_details, with_store_type
from tillhouse.operators.subtotals import build_sales_cube


def _with_brand_and_store_type(
    lines: DataFrame, products: DataFrame, stores: DataFrame, how: str
) -> DataFrame:
    with_brand = lookup_join(
        lines, products.select("product_id", "brand"), "product_id", how=how
    )
    return with_store_type(with_brand, stores, how)


def product_sales_by_day(
    lines: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return daily sales by brand and store type for known products and stores, latest day first.

    Each line expands to two rows; two distinct counts alongside the sums would need three. Few
    lines share both a group and a transaction, so they are shuffled once by the grouping columns,
    without partial aggregation.
    """
    group_cols = ("transaction_date", "brand", "store_type")
    enriched = _with_brand_and_store_type(lines, products, stores, "inner")
    return (
        get_distinct_ids_per_cell(enriched.repartition(*group_cols), *group_cols)
        .groupBy(*group_cols)
        .agg(
            count_if(~col("is_client")).alias("num_transactions"),
            *sales_totals(),
            count_if("is_client").alias("unique_clients"),
        )
        # The sort reads its input twice; rebalance to avoid recomputing the aggregation.
        .hint("rebalance")
        .orderBy(desc("transaction_date"), desc("total_spend"))
    )


def store_revenue(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank known stores by revenue. ``avg_transaction_value`` is the mean spend per line."""
    store_metrics = lines.groupBy("store_id").agg(
        count_distinct("transaction_id").alias("total_transactions"),
        count_distinct("client_id").alias("unique_clients"),
        total("spend").alias("total_revenue"),
        mean("spend").alias("avg_transaction_value"),
        total("quantity").alias("total_items_sold"),
    )
    return (
        stores.select("store_id", "store_type", "latitude", "longitude")
        .join(store_metrics, "store_id")
        .withColumn("revenue_per_client", try_divide("total_revenue", "unique_clients"))
        .orderBy(desc("total_revenue"), "store_id")
    )


def compare_periods(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Compare each store's transactions, clients and spend in two periods; count retained clients.

    Two grouping sets produce each store's distinct clients and transactions, flagged by period.
    """
    periods = {"current": col("is_current"), "prior": ~col("is_current")}
    lines = current.withColumn("is_current", lit(True))
    lines = lines.unionByName(prior.withColumn("is_current", lit(False)))
    is_client = grouping("client_id") == 0
    clients_and_transactions = lines.groupingSets(
        [["store_id", "client_id"], ["store_id", "transaction_id"]],
        *("store_id", "client_id", "transaction_id"),
    ).agg(
        *(
            bool_or(in_period).alias(f"in_{period}")
            for period, in_period in periods.items()
        ),
        *(
            when(is_client, F.sum(when(in_period, col("spend")))).alias(
                f"{period}_spend"
            )
            for period, in_period in periods.items()
        ),
    )

    def count_where(column: str, condition: str) -> Column:
        return F.count(when(expr(condition), col(column)))

    growth = expr(
        "if(prior_spend > 0, (current_spend - prior_spend) * 100 / prior_spend, NULL)"
    )
    store_metrics = clients_and_transactions.groupBy("store_id").agg(
        *(
            count_where("transaction_id", f"in_{p}").alias(f"{p}_transactions")
            for p in periods
        ),
        *(count_where("client_id", f"in_{p}").alias(f"{p}_clients") for p in periods),
        count_where("client_id", "in_current AND in_prior").alias("retained_clients"),
        *(total(f"{p}_spend").alias(f"{p}_spend") for p in periods),
    )
    return store_metrics.withColumn("spend_growth_pct", growth)


def top_client_baskets(
    lines: DataFrame, clients: DataFrame, stores: DataFrame, limit: int = 1000
) -> DataFrame:
    """Return the top (client, store type) pairs with repeat purchases, by mean basket value."""
    sort_order = (desc("merit"), "client_id", asc_nulls_last("store_type"))
    basket_stats = (
        with_store_type(baskets(lines, ("client_id", *BASKET_KEY)), stores, "inner")
        .groupBy("client_id", "store_type")
        .agg(
            count_distinct("transaction_id").alias("num_baskets"),
            mean("basket_size").alias("avg_basket_size"),
            mean("basket_value").alias("avg_basket_value"),
            F.max("basket_value").alias("max_basket_value"),
            avg("basket_item_count").alias("avg_items_per_basket"),
            rounded_mean("basket_value", SUM_DECIMALS).alias("merit"),
        )
        .where(col("num_baskets") > 1)
    )
    enriched = clients.select("client_id", "name", "job").join(
        basket_stats, "client_id"
    )
    return enriched.orderBy(*sort_order).limit(limit).drop("merit")


def compute_sales_subtotals(
    lines: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build a sales cube over month, store type and brand, with exact distinct counts.

    ``total_level`` is a bitmask of rolled-up dimensions: 4 for month, 2 for store type, 1 for brand.
    """
    enriched = _with_brand_and_store_type(lines, products, stores, "left")
    with_month = enriched.withColumn("sale_month", month_start("transaction_date"))
    return build_sales_cube(with_month, ("sale_month", "store_type", "brand"))


def rfm_by_store_type(customers: DataFrame) -> DataFrame:
    """Aggregate RFM metrics by segment, primary store type and status, largest group first."""
    return (
        customers.groupBy("rfm_segment", "primary_store_type", "customer_status")
        .agg(
            F.count("*").alias("client_count"),
            avg("frequency").alias("avg_frequency"),
            mean("monetary_value").alias("avg_monetary"),
            avg("recency_days").alias("avg_recency_days"),
            mean("store_loyalty_score").alias("avg_loyalty_score"),
        )
        .orderBy(desc("client_count"))
    )


def customer_distributions(customers: DataFrame) -> DataFrame:
    """Count customers by segment, by status and by primary store type in a single pass."""
    dimensions = ["rfm_segment", "customer_status", "primary_store_type"]
    return (
        customers.unpivot([], dimensions, "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(F.count("*").alias("client_count"))
        .orderBy("dimension", desc("client_count"))
    )


def summarise_baskets_by_store_type(basket_analysis: DataFrame) -> DataFrame:
    """Average basket metrics by store type, weighting stores equally regardless of traffic."""
    return basket_analysis.groupBy("store_type").agg(
        mean("avg_basket_size").alias("avg_basket_size"),
        mean("avg_basket_item_count").alias("avg_items_per_basket"),
        F.sum("total_transactions").alias("total_transactions"),
    )


def top_stores_by_clients(store_clients: DataFrame, limit: int = 10) -> DataFrame:
    """Return the stores with the most clients, breaking ties by the smallest store id."""
    return store_clients.orderBy(desc("nb_clients"), asc_nulls_last("store_id")).limit(
        limit
    )


def compute_trend_distribution(trends: DataFrame) -> DataFrame:
    """Count (store, product) pairs by trend direction."""
    return trends.groupBy("trend_direction").agg(F.count("*").alias("pair_count"))


def compute_brand_trend_by_store_type(product_trend: DataFrame) -> DataFrame:
    """Roll up product sales by brand and store type, and recompute the trend from the totals.

    Each store is counted on its first row per brand. This avoids a second distinct count, which
    would triple the rows in the aggregation task and add nearly two hash entries per input row.
    """
    direction = col("trend_direction")
    window = Window.partitionBy("store_id", "brand", "store_type").orderBy("product_id")
    first_row_store_id = when(row_number().over(window) == 1, col("store_id"))
    counts = {
        "product_count": count_distinct("product_id"),
        "store_count": F.count("store_once"),
        "increasing_pairs": count_if(direction == "Increasing"),
        "decreasing_pairs": count_if(direction == "Decreasing"),
    }
    trend_cols = trend_columns()
    return (
        product_trend.withColumn("store_once", first_row_store_id)
        .groupBy("brand", "store_type")
        .agg(
            *(total(name).alias(name) for name in WINDOW_DAYS),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumns(trend_cols)
        .select("brand", "store_type", *WINDOW_DAYS, *trend_cols, *counts)
    )


def find_reorder_candidates(
    trends: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each store's ``top_n`` products by 30-day sales, excluding decreasing trends.

    Each task keeps only its local top N rows per store before the shuffle.
    """
    rank_window = Window.partitionBy("store_id").orderBy(
        desc("sales_30d"), "product_id"
    )
    ranked = (
        trends.dropna(subset=["store_id", "product_id"])
        .where((col("sales_30d") > 0) & (col("trend_direction") != "Decreasing"))
        .select(
            "store_id",
            "product_id",
            row_number().over(rank_window).alias("reorder_rank"),
            "sales_30d",
            "sales_velocity_30d",
            "trend_direction",
        )
    )
    return with_product_details(ranked.where(col("reorder_rank") <= top_n), products)
