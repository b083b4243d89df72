"""Data quality suites for each layer, plus queries for investigating failed checks."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import (
    checks,
    expectations,
    master_audits,
    store_kpis,
    table_audits,
)
from tillhouse.operators.joins import union_all
from tillhouse.plans import quality
from tillhouse.plans.layers import build, publish_business_tables
from tillhouse.queries.archive import AS_OF, Archive
from tillhouse.session import materialize, materialize_all
from tillhouse.sources import dictionary
from tillhouse.sources.feeds import FEEDS, STORES, TRANSACTIONS
from tillhouse.sources.warehouse import Warehouse


def quality_suite_bronze(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, stop_on_error: bool = False
) -> DataFrame:
    """Run the data quality checks on the four cleaned feeds and return the results."""
    report = quality.bronze_report(Archive(spark, data_dir), as_of)
    return quality.store_report(
        Warehouse.scratch(spark), "bronze", report, stop_on_error
    )


def quality_suite_silver(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, stop_on_error: bool = False
) -> DataFrame:
    """Publish the silver customer table and return its data quality results."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    publish_business_tables(warehouse, archive, [dictionary.SILVER_CUSTOMER], as_of)
    report = quality.silver_report(warehouse, as_of)
    return quality.store_report(warehouse, "silver", report, stop_on_error)


def quality_suite_gold(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, stop_on_error: bool = False
) -> DataFrame:
    """Publish the three gold store tables and return their data quality results."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    publish_business_tables(warehouse, archive, dictionary.GOLD_TABLES, as_of)
    report = quality.gold_report(warehouse, archive)
    return quality.store_report(warehouse, "gold", report, stop_on_error)


def gold_invariant_violations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find gold table rows that violate a business invariant or reference an unknown store."""
    archive = Archive(spark, data_dir)
    gold_dfs = materialize_all(
        basket_analysis=store_kpis.build_basket_analysis(archive.lines, archive.stores),
        trends=store_kpis.aggregate_sales_windows(archive.lines, as_of),
        store_clients=store_kpis.build_store_clients(archive.lines, archive.stores),
    )
    return expectations.gold_invariant_violations(*gold_dfs, archive.records(STORES))


def line_violations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return sales lines with missing values or implausible dates or times, and the rules failed."""
    lines = Archive(spark, data_dir).lines.drop("dropped_at")
    return checks.with_broken_rules(lines, expectations.line_rules(as_of))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the cleaned tables, distinguishing exact duplicates from conflicts."""
    archive = Archive(spark, data_dir)
    return union_all(
        table_audits.find_duplicate_keys(archive.records(feed), feed) for feed in FEEDS
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales foreign keys missing from the master data, with the revenue for each key."""
    archive = Archive(spark, data_dir)
    return table_audits.find_orphan_keys(archive.lines, archive.known_ids())


def layer_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile control totals from raw sales through to the reports to locate data loss."""
    archive = Archive(spark, data_dir)
    unused_columns = (
        "hour",
        "minute",
        "is_sign_corrected",
        *TRANSACTIONS.delivery_columns,
    )
    archive.lines = materialize(archive.lines.drop(*unused_columns), "lines")
    build_table = partial(build, bronze=archive, as_of=as_of)
    return quality.reconciliation(archive.raw(TRANSACTIONS), archive, build_table)


def barcode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a missing, malformed or duplicate barcode, or an invalid check digit."""
    return master_audits.find_barcode_issues(Archive(spark, data_dir).products)


def store_location_audit(
    spark: SparkSession, data_dir: str, tolerance_km: float = 1.0
) -> DataFrame:
    """Find stores with missing, invalid or inconsistent coordinates."""
    return master_audits.find_location_issues(
        Archive(spark, data_dir).stores, tolerance_km
    )
