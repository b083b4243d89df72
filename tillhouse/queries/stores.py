"""Store queries: revenue, traffic, client counts and client overlap."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import reports, store_activity, store_kpis
from tillhouse.queries.archive import Archive


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by revenue, with transaction, client and item counts and revenue per client."""
    archive = Archive(spark, data_dir)
    return reports.store_revenue(archive.lines, archive.stores)


def top_stores_by_clients(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the stores with the most distinct clients."""
    archive = Archive(spark, data_dir)
    store_clients_df = store_kpis.build_store_clients(archive.lines, archive.stores)
    return reports.top_stores_by_clients(store_clients_df, limit)


def basket_summary_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise average basket metrics by store type."""
    archive = Archive(spark, data_dir)
    basket_stats_df = store_kpis.build_basket_analysis(archive.lines, archive.stores)
    return reports.summarise_baskets_by_store_type(basket_stats_df)


def store_rolling_30d(
    spark: SparkSession, data_dir: str, look_back_days: int = 30
) -> DataFrame:
    """Compute active clients, transactions and revenue per store over a rolling window."""
    return store_activity.compute_rolling_activity(
        Archive(spark, data_dir).lines, look_back_days
    )


def store_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store and hour of day, with a count of lines outside opening hours."""
    archive = Archive(spark, data_dir)
    return store_activity.compute_hourly_traffic(archive.lines, archive.stores)


def store_cross_shopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client counts and spend at other stores, grouped by the clients' primary store."""
    return store_activity.compute_cross_shopping(Archive(spark, data_dir).lines)


def nearest_store_overlap(
    spark: SparkSession, data_dir: str, reach_km: float = 25.0
) -> DataFrame:
    """Count the clients each store shares with its nearest neighbour to detect cannibalisation."""
    archive = Archive(spark, data_dir)
    return store_activity.compute_nearest_store_overlap(
        archive.lines, archive.stores, reach_km
    )
