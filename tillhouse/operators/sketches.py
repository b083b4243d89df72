"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tillhouse.functions.dates import month_start
from tillhouse.operators.baskets import baskets
from tillhouse.operators.store_kpis import with_store_type

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error of 0.8%.
CLIENT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Enough counters to keep the error in a product's line count below 0.04% of the month's lines.
MAX_TRACKED_PRODUCTS = 10_000
SHARE_MARGIN = 0.0005


def build_monthly_client_sketches(lines: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of client ids for each store and month."""
    return (
        lines.dropna(subset=["store_id", "client_id", "transaction_date"])
        .groupBy("store_id", month_start("transaction_date").alias("sale_month"))
        .agg(hll_sketch_agg("client_id", CLIENT_SKETCH_BITS).alias("clients"))
    )


def estimate_distinct_clients(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Estimate distinct clients per group from any subset of :func:`build_monthly_client_sketches`."""
    estimate = hll_sketch_estimate(hll_union_agg("clients"))
    return sketches.groupBy(*group_cols).agg(estimate.alias("approx_clients"))


def estimate_clients_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per store by month, by calendar quarter and over all time."""
    labels = [
        date_format("sale_month", pattern) for pattern in ("yyyy-MM", "yyyy-'Q'Q")
    ]
    period_sketches = sketches.withColumn(
        "period_name", explode(array(*labels, lit("all")))
    )
    return estimate_distinct_clients(period_sketches, "store_id", "period_name")


def estimate_basket_value_quantiles(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of basket value per store type and month."""
    quantiles = percentile_approx(
        "basket_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_store_type(baskets(lines).dropna(subset="basket_value"), stores)
        .groupBy("store_type", month_start("transaction_date").alias("sale_month"))
        .agg(
            count("*").alias("basket_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_best_sellers(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products with at least ``min_share`` of each month's purchase lines in a single pass.

    Only one frequent-items sketch per month and task is shuffled, regardless of catalog size.
    Results may include products up to 0.1 percentage points below the threshold.
    """
    if min_share < 3 * SHARE_MARGIN:
        raise ValueError(
            f"the sketch cannot tell shares below {3 * SHARE_MARGIN} apart"
        )
    top_k = int(1 / (min_share - 2 * SHARE_MARGIN))
    top_products = expr(f"approx_top_k(product_id, {top_k}, {MAX_TRACKED_PRODUCTS})")
    return (
        lines.where(col("quantity") > 0)
        .dropna(subset=["product_id", "transaction_date"])
        .groupBy(month_start("transaction_date").alias("sale_month"))
        .agg(top_products.alias("leaders"), count("*").alias("month_lines"))
        .selectExpr(
            "sale_month", "inline(leaders) AS (product_id, approx_lines)", "month_lines"
        )
        .where(col("approx_lines") >= (min_share - SHARE_MARGIN) * col("month_lines"))
    )
