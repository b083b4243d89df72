"""Basket queries: contents, product affinity and returns."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import affinity, baskets, reports
from tillhouse.queries.archive import Archive


def basket_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per basket with its size, value and products."""
    return baskets.collect_basket_items(Archive(spark, data_dir).lines)


def top_client_baskets(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return the top (repeat client, store type) pairs by average basket value."""
    archive = Archive(spark, data_dir)
    return reports.top_client_baskets(
        archive.lines, archive.clients, archive.stores, limit
    )


def returns_matched_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to its most likely original purchase, keeping unmatched returns."""
    return baskets.match_returns(Archive(spark, data_dir).lines)


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Compute confidence and lift for pairs of products bought together."""
    return affinity.compute_pair_affinity(
        affinity.BasketItems(Archive(spark, data_dir).lines), min_baskets
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 10,
    min_support: float = 0.001,
) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    basket_items = affinity.BasketItems(Archive(spark, data_dir).lines)
    return affinity.frequent_sets(basket_items, min_baskets, min_support)
