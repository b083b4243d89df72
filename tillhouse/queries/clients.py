"""Client queries: RFM scores, segments, store loyalty, history and identity resolution."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import customer_history, customers, reports
from tillhouse.operators.expectations import EARLIEST_PLAUSIBLE_DATE
from tillhouse.operators.identity import resolve_identities
from tillhouse.queries.archive import AS_OF, Archive


def _load_rfm_metrics(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return customers.compute_rfm_metrics(Archive(spark, data_dir).lines, as_of)


def _load_profiles(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    archive = Archive(spark, data_dir)
    profiles = customers.build_customer_profiles(archive.lines, as_of)
    return customers.with_primary_store_type(profiles, archive.stores)


def rfm_scores(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score each client's recency, frequency and spend from 1 to 5 using fixed thresholds."""
    return customers.with_scores(_load_rfm_metrics(spark, data_dir, as_of))


def rfm_quintile_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score RFM metrics by quintile, for data that the fixed thresholds do not fit."""
    return customers.compute_quintile_scores(_load_rfm_metrics(spark, data_dir, as_of))


def rfm_segments(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each client's RFM segment, status and lifecycle stage."""
    labelled = customers.with_labels(_load_rfm_metrics(spark, data_dir, as_of))
    return labelled.select("client_id", *customers.LABEL_COLUMNS)


def primary_store_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's primary store and its share of their transactions."""
    archive = Archive(spark, data_dir)
    return customers.compute_store_loyalty(archive.lines, archive.stores)


def rfm_by_store_type(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute average customer metrics by segment, primary store type and status."""
    return reports.rfm_by_store_type(_load_profiles(spark, data_dir, as_of))


def customer_distributions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count customers by segment, by status and by primary store type."""
    return reports.customer_distributions(_load_profiles(spark, data_dir, as_of))


def segment_transitions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 90
) -> DataFrame:
    """Count client transitions between segments over the last ``days`` days."""
    lines = Archive(spark, data_dir).lines
    return customer_history.compute_segment_transitions(
        lines, as_of - timedelta(days), as_of
    )


def customer_status_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 1, 31),
    last_month: date = date(2026, 3, 31),
) -> DataFrame:
    """Backfill month-end status and lifecycle history, which the daily snapshot overwrites."""
    return customer_history.backfill_status(
        Archive(spark, data_dir).lines, first_month, last_month
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first purchase month."""
    lines = Archive(spark, data_dir).lines
    return customer_history.compute_cohort_retention(
        lines, EARLIEST_PLAUSIBLE_DATE, as_of
    )


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client IDs into people or households by shared emails and loyalty cards."""
    return resolve_identities(Archive(spark, data_dir).clients)
