"""Product and brand queries: sales trends, reorder candidates and brand attribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import brands, reports, store_kpis
from tillhouse.queries.archive import AS_OF, Archive
from tillhouse.sources.feeds import PRODUCTS
from tillhouse.sources.warehouse import TableSpec, Warehouse

BRAND_HISTORY = TableSpec.of(
    "silver", "brand_history", "The periods of each product's brands."
)


def product_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily transactions, quantity, spend and clients by brand and store type."""
    archive = Archive(spark, data_dir)
    return reports.product_sales_by_day(archive.lines, archive.products, archive.stores)


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over month, store type and brand for dashboards."""
    archive = Archive(spark, data_dir)
    return reports.compute_sales_subtotals(
        archive.lines, archive.products, archive.stores
    )


def trend_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count store-product pairs by sales trend direction."""
    trends = store_kpis.compute_sales_trends(Archive(spark, data_dir).lines, as_of)
    return reports.compute_trend_distribution(trends)


def brand_trend_by_store_type(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute sales trends by brand and store type."""
    archive = Archive(spark, data_dir)
    trends = store_kpis.product_trend(
        archive.lines, archive.products, archive.stores, as_of
    )
    return reports.compute_brand_trend_by_store_type(trends)


def reorder_candidates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, per_store: int = 10
) -> DataFrame:
    """Return each store's fastest-selling products, excluding those with decreasing sales."""
    archive = Archive(spark, data_dir)
    trends = store_kpis.compute_sales_trends(archive.lines, as_of)
    return reports.find_reorder_candidates(trends, archive.products, per_store)


def brand_alias_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest known brand for each spelling missing from the brand mapping."""
    archive = Archive(spark, data_dir)
    return brands.suggest_aliases(
        archive.raw(PRODUCTS), archive.brand_mapping, max_edits
    )


def brand_merger_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product's final brand after all renames and mergers."""
    archive = Archive(spark, data_dir)
    return brands.resolve_mergers(archive.products, archive.brand_mapping)


def product_brand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each product's brand history as an SCD Type 2 table."""
    history = brands.brand_history(Archive(spark, data_dir).records(PRODUCTS))
    return Warehouse.scratch(spark).publish(BRAND_HISTORY, history)


def brand_sales_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by brand at the time of sale and current brand."""
    archive = Archive(spark, data_dir)
    return brands.aggregate_sales_by_historical_brand(
        archive.lines, brands.brand_history(archive.records(PRODUCTS))
    )
