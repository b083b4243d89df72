"""Queries that build, publish and read back the bronze, silver and gold tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning
from tillhouse.plans.layers import build, publish_all
from tillhouse.queries.archive import AS_OF, Archive
from tillhouse.sources import dictionary
from tillhouse.sources.feeds import CLIENTS, PRODUCTS, STORES, TRANSACTIONS, Feed
from tillhouse.sources.warehouse import TableSpec, Warehouse


def _build_bronze_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    archive = Archive(spark, data_dir)
    tables = {
        dictionary.BRONZE[feed]: archive.records(feed),
        dictionary.QUARANTINE[feed]: cleaning.rejected(archive.raw(feed), feed),
    }
    bronze_df, _ = publish_all(Warehouse.scratch(spark), tables)
    return bronze_df


def _publish_business_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, as_of: date
) -> DataFrame:
    return Warehouse.scratch(spark).publish(
        spec, build(spec, Archive(spark, data_dir), as_of)
    )


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sales lines with typed columns and corrected signs, quarantining invalid rows."""
    return _build_bronze_table(spark, data_dir, TRANSACTIONS)


def bronze_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build client records with typed IDs and trimmed strings."""
    return _build_bronze_table(spark, data_dir, CLIENTS)


def bronze_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build store records with normalised types, filling missing coordinates from ``latlng``."""
    return _build_bronze_table(spark, data_dir, STORES)


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product records with canonical brand names."""
    return _build_bronze_table(spark, data_dir, PRODUCTS)


def silver_customer(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build one row per client: identity, RFM scores, segment, status, primary store, loyalty."""
    return _publish_business_table(spark, data_dir, dictionary.SILVER_CUSTOMER, as_of)


def gold_basket_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basket size statistics per store."""
    return _publish_business_table(
        spark, data_dir, dictionary.GOLD_BASKET_ANALYSIS, AS_OF
    )


def gold_product_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute 30-, 60- and 90-day sales per store and product, with trend and velocity."""
    return _publish_business_table(
        spark, data_dir, dictionary.GOLD_PRODUCT_TREND, as_of
    )


def gold_store_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct client counts, transaction counts and quantities per store."""
    return _publish_business_table(
        spark, data_dir, dictionary.GOLD_STORE_CLIENTS, AS_OF
    )
