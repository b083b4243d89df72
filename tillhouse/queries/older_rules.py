"""Outputs of the legacy nightly job and migration comparisons against the current rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.scoring import SCORE_COLUMNS
from tillhouse.operators import customers, legacy
from tillhouse.plans import legacy_run
from tillhouse.plans.layers import Bronze, build
from tillhouse.plans.parity import check_kpi_parity
from tillhouse.queries.archive import AS_OF, Archive
from tillhouse.session import materialize, new_scratch_path


def _write_legacy_output(
    spark: SparkSession, data_dir: str, output: legacy_run.OutputSpec, as_of: date
) -> DataFrame:
    bronze = legacy_run.build_uncleaned_bronze(Archive(spark, data_dir).raw)
    return legacy_run.write_output(
        output, bronze, new_scratch_path(spark, "legacy"), as_of
    )


def legacy_silver_gold_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the legacy job on CSV drops and return row and file counts per output directory."""
    drops = Archive(spark, data_dir).export_csv()
    return legacy_run.run_legacy_job(
        spark, drops, new_scratch_path(spark, "legacy"), as_of
    )


def legacy_rfm_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score and segment clients using line count as frequency and quantity as monetary value."""
    lines = legacy_run.build_uncleaned_bronze(Archive(spark, data_dir).raw).lines
    return legacy.customer_profiles(lines, as_of).select(
        "client_id", *customers.RFM_MEASURES, *SCORE_COLUMNS, "rfm_segment"
    )


def legacy_silver_customer(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the customer table using the legacy rules."""
    return _write_legacy_output(spark, data_dir, legacy_run.CUSTOMER, as_of)


def legacy_basket_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basket statistics per store using the legacy rules."""
    return _write_legacy_output(spark, data_dir, legacy_run.BASKET_ANALYSIS, AS_OF)


def legacy_product_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute sales trends per store and product using the legacy rules."""
    return _write_legacy_output(spark, data_dir, legacy_run.PRODUCT_TREND, as_of)


def legacy_store_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients per store using the legacy rules."""
    return _write_legacy_output(spark, data_dir, legacy_run.STORE_CLIENTS, AS_OF)


def migration_customer_diff(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count clients whose segment, status or primary store changes under the current rules."""
    archive = Archive(spark, data_dir)
    return legacy.compute_migration_diff(
        legacy_run.build_uncleaned_bronze(archive.raw).lines, archive.lines, as_of
    )


def migration_kpi_parity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the count and magnitude of legacy KPI mismatches per gold column on cleaned data."""
    archive = Archive(spark, data_dir)
    bronze = Bronze(lambda feed: materialize(archive.records(feed), feed.entity))
    return check_kpi_parity(bronze, lambda spec: build(spec, bronze, as_of), as_of)
