"""Queries that inspect, load and merge manually uploaded landing files awaiting ingestion."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import masters
from tillhouse.operators.joins import union_all
from tillhouse.plans import intake, master_merge
from tillhouse.queries.archive import Archive
from tillhouse.session import new_scratch_path
from tillhouse.sources import landing
from tillhouse.sources.feeds import CLIENTS, PRODUCTS, STORES, TRANSACTIONS, Feed
from tillhouse.sources.warehouse import Warehouse


def _load(archive: Archive, feed: Feed) -> DataFrame:
    source = intake.Source(new_scratch_path(archive.spark, "landing"))
    landing.write_landing_files(archive.landing_files, feed, source.path_of(feed))
    return intake.load_feed(
        Warehouse.scratch(archive.spark), source, feed, archive.brand_mapping
    )


def _merge_landing_files(
    archive: Archive, feed: Feed, *extra_files: DataFrame
) -> DataFrame:
    warehouse = Warehouse.scratch(archive.spark)
    master_merge.init_master(
        warehouse, feed, masters.current(archive.records(feed), feed.key)
    )
    records = landing.read_records(
        union_all([archive.landing_files, *extra_files]), feed
    )
    return master_merge.merge_records(
        warehouse, feed, records, "landing", archive.brand_mapping
    )


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unknown and reordered columns and malformed records per pending file."""
    return landing.detect_header_drift(Archive(spark, data_dir).landing_files)


def landing_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the sales files, allowing their columns and column order to vary."""
    return _load(Archive(spark, data_dir), TRANSACTIONS).drop("dropped_at")


def landing_clients_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the client files, including those without a card number column."""
    return _load(Archive(spark, data_dir), CLIENTS).drop("line_no", "dropped_at")


def landing_stores_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the store files, including those without coordinate columns."""
    return _load(Archive(spark, data_dir), STORES).drop("line_no", "dropped_at")


def landing_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the product files, preserving barcodes and descriptions."""
    return _load(Archive(spark, data_dir), PRODUCTS).drop("line_no", "dropped_at")


def client_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert client files into the master, keeping existing values for columns a file lacks."""
    return _merge_landing_files(Archive(spark, data_dir), CLIENTS)


def store_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert store files and corrections into the master, updating location fields as a unit."""
    archive = Archive(spark, data_dir)
    return _merge_landing_files(archive, STORES, archive.landing_corrections)


def product_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product files into the master, treating brand spelling variants as unchanged."""
    return _merge_landing_files(Archive(spark, data_dir), PRODUCTS)
