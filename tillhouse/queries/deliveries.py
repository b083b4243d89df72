"""Feed delivery audits: rejected rows, schema drift, and duplicate, late or missing drops."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, feed_audits, table_audits
from tillhouse.operators.joins import union_all
from tillhouse.plans.layers import publish_all
from tillhouse.queries.archive import Archive
from tillhouse.sources.dictionary import QUARANTINE
from tillhouse.sources.feeds import FEEDS, STORES, TRANSACTIONS
from tillhouse.sources.warehouse import Warehouse


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected raw rows to the quarantine tables and report each rejection reason."""
    archive = Archive(spark, data_dir)
    rejected = {
        QUARANTINE[feed]: cleaning.rejected(archive.raw(feed), feed) for feed in FEEDS
    }
    quarantine_dfs = publish_all(Warehouse.scratch(spark), rejected)
    return feed_audits.build_rejection_report(dict(zip(FEEDS, quarantine_dfs)))


def type_drift_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drops where some or all values in a numeric column fail to parse."""
    archive = Archive(spark, data_dir)
    return union_all(
        feed_audits.detect_type_drift(archive.raw(feed), feed) for feed in FEEDS
    )


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats used in the sales files by month."""
    return feed_audits.profile_date_formats(Archive(spark, data_dir).raw(TRANSACTIONS))


def sign_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend sign corrections and their revenue impact per store and month."""
    return feed_audits.audit_sign_corrections(
        Archive(spark, data_dir).raw(TRANSACTIONS)
    )


def redelivered_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales files that duplicate an earlier file and would be double-counted."""
    return feed_audits.find_duplicate_drops(Archive(spark, data_dir).raw(TRANSACTIONS))


def drop_arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in the hourly sales feed and the backlog delivered after each."""
    return feed_audits.find_arrival_gaps(Archive(spark, data_dir).raw(TRANSACTIONS))


def store_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw store type and whether it normalizes to an accepted value."""
    return feed_audits.profile_store_types(Archive(spark, data_dir).raw(STORES))


def drop_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines and spend duplicated from earlier drops, including partial overlaps."""
    return table_audits.find_drop_overlaps(Archive(spark, data_dir).lines)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay between transaction date and file arrival by month."""
    return table_audits.profile_arrival_delays(Archive(spark, data_dir).lines)


def late_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients, products and stores whose sales arrived before their master record."""
    archive = Archive(spark, data_dir)
    return table_audits.find_late_master_records(archive.lines, archive.known_ids())
