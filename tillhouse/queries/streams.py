"""Streaming jobs, each run by replaying archived sales in batches with restarts in between."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.queries.archive import AS_OF, Archive
from tillhouse.sources.feeds import TRANSACTIONS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import ingest, totals
from tillhouse.streaming.inbox import DropStream, replay


def _run_streaming_job(
    archive: Archive,
    job: Callable[[DropStream, Warehouse], StreamingQuery],
    file_format: str = "parquet",
) -> Warehouse:
    warehouse = Warehouse.scratch(archive.spark)
    replay(
        archive.raw(TRANSACTIONS), lambda stream: job(stream, warehouse), file_format
    )
    return warehouse


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV file drops into the bronze table exactly once and return the ingested lines."""
    warehouse = _run_streaming_job(
        Archive(spark, data_dir), ingest.ingest_lines, "export"
    )
    return warehouse.read(ingest.STREAMED_LINES)


def stream_redelivery_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fully or partially redelivered sales, keeping each line's first delivery."""
    warehouse = _run_streaming_job(Archive(spark, data_dir), ingest.filter_redeliveries)
    return warehouse.read(ingest.FIRST_DELIVERIES)


def stream_hourly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly sales per store, including late-arriving data."""
    warehouse = _run_streaming_job(Archive(spark, data_dir), totals.track_hourly_sales)
    return warehouse.read(totals.HOURLY_STORE_SALES).drop("transaction_date")


def stream_brand_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily sales per brand and store type."""
    archive = Archive(spark, data_dir)
    job = partial(
        totals.track_brand_sales, products=archive.products, stores=archive.stores
    )
    return _run_streaming_job(archive, job).read(totals.BRAND_DAILY_SALES)


def stream_customer_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return client metrics and segments, updated incrementally for the clients in each drop."""
    warehouse = _run_streaming_job(Archive(spark, data_dir), totals.track_customers)
    return totals.get_customer_segments(warehouse, as_of)


def stream_drop_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected and anomalous rows in each sales file drop as it arrives."""
    archive = Archive(spark, data_dir)
    job = partial(totals.monitor_drops, master_records=archive.known_ids())
    return _run_streaming_job(archive, job).read(totals.DROP_REPORT)
