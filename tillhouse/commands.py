"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.scoring import CHURN_DAYS
from tillhouse.models import churn, clusters, demand, recommendations
from tillhouse.operators import checks, customers, masters
from tillhouse.plans import (
    intake,
    master_merge,
    parity,
    quality,
    storage,
    store_days,
    upkeep,
)
from tillhouse.plans.benchmark import run_benchmark
from tillhouse.plans.catalog import write_catalog
from tillhouse.plans.daily_build import DailyBuild, TimeLimits
from tillhouse.plans.layers import Bronze
from tillhouse.plans.layout_trial import benchmark_layouts
from tillhouse.plans.legacy_run import run_legacy_job
from tillhouse.plans.refresh import refresh
from tillhouse.plans.repair import repair_lines
from tillhouse.plans.retries import Retry
from tillhouse.queries.index import get_all_queries
from tillhouse.session import materialize_all
from tillhouse.sources.dictionary import BUSINESS_TABLES, DAILY_TABLES
from tillhouse.sources.feeds import FEED_BY_ENTITY, MASTER_FEEDS, TRANSACTIONS
from tillhouse.sources.raw import read_brand_mapping
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import ingest, totals
from tillhouse.streaming.inbox import read_drops

STREAMS = (
    "lines",
    "first-deliveries",
    "hourly-sales",
    "brand-sales",
    "customers",
    "drop-report",
)
MODELS = ("clusters", "churn", "demand", "recommendations")
APPENDED_TABLES = (
    *ingest.APPENDED_TABLES,
    totals.CLIENT_RECEIPTS,
    store_days.RECEIPT_LEDGER,
)


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.catalog, options.schema_prefix)


def _create_source(options: Namespace) -> intake.Source:
    return intake.Source(options.data_path, options.source_format)


def _create_retry_policy(options: Namespace) -> Retry:
    return Retry(options.retries, options.retry_wait)


def _load_brand_mapping(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return (
        read_brand_mapping(spark, options.brand_mapping)
        if options.brand_mapping
        else None
    )


def _load_master_records(bronze: Bronze) -> dict[str, DataFrame]:
    return {feed.key: bronze.records(feed) for feed in MASTER_FEEDS}


def build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild, validate and document bronze, silver and gold from all source files (daily)."""
    job = DailyBuild(
        _create_warehouse(spark, options),
        _create_source(options),
        options.brand_mapping,
        options.as_of,
        options.stop_on_error,
        _create_retry_policy(options),
        options.run_id,
        TimeLimits(
            options.build_minutes, options.checks_minutes, options.catalog_minutes
        ),
    )
    return refresh(job) if options.changes else job.run()


def check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run data quality and gold invariant checks on the warehouse and save the reports."""
    report_df = quality.check_warehouse(
        _create_warehouse(spark, options), options.as_of
    )
    if options.stop_on_error:
        checks.raise_on_errors(report_df)
    return report_df.orderBy("table_name", "check_name")


def reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile line counts, quantity and spend between source files and warehouse tables."""
    source_df = _create_source(options).records(spark, TRANSACTIONS)
    return quality.reconcile_warehouse(_create_warehouse(spark, options), source_df)


def repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replay sales files into bronze, repairing IDs and amounts affected by type drift."""
    warehouse = _create_warehouse(spark, options)
    source_df = _create_source(options).records(spark, TRANSACTIONS)
    lines_df = repair_lines(
        warehouse, source_df, _load_master_records(Bronze.stored_in(warehouse))
    )
    return lines_df.groupBy("repaired_columns", "was_rejected").count()


def stale_storage(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report stale files and reclaimable bytes per table without deleting anything."""
    warehouse = _create_warehouse(spark, options)
    tables = {
        spec.name: warehouse.table(spec)
        for spec in warehouse.stored_specs(DAILY_TABLES)
    }
    return (storage.stale_locations if options.locations else storage.storage_report)(
        spark, tables
    )


def document(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the data catalog with each column's type, description, null count and lineage."""
    return write_catalog(_create_warehouse(spark, options))


def optimize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact the silver and gold tables and cluster each on its filter columns (weekly)."""
    warehouse = _create_warehouse(spark, options)
    specs = BUSINESS_TABLES
    if options.streamed:
        specs = [spec for spec in APPENDED_TABLES if warehouse.table(spec).version()]
    return upkeep.optimize_tables(
        warehouse, specs, options.target_file_mb * 2**20, _create_retry_policy(options)
    )


def partition(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write sales lines partitioned by month and clustered by date, client and store."""
    warehouse = _create_warehouse(spark, options)
    target_file_bytes = options.target_file_mb * 2**20
    return upkeep.summarise_partitions(
        upkeep.partition_transactions(warehouse, target_file_bytes)
    )


def sales(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read sales lines in a date range from the partition command's output, pruning by month."""
    partitioned_df = _create_warehouse(spark, options).read(upkeep.MONTHLY_TRANSACTIONS)
    return upkeep.filter_date_range(partitioned_df, options.first_day, options.last_day)


def year_over_year(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare each store's sales in a date range with the prior year, using partition pruning."""
    partitioned_df = _create_warehouse(spark, options).read(upkeep.MONTHLY_TRANSACTIONS)
    return upkeep.year_over_year(partitioned_df, options.first_day, options.last_day)


def compare_layouts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Benchmark partitioning and clustering on scratch copies of the warehouse tables."""
    return benchmark_layouts(_create_warehouse(spark, options), options.as_of)


def benchmark(spark: SparkSession, options: Namespace) -> DataFrame:
    """Benchmark the four analytical queries on the warehouse and save their query plans."""
    return run_benchmark(_create_warehouse(spark, options), options.timed_runs).drop(
        "plan"
    )


def legacy(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the legacy nightly job, which builds customer and store tables from raw records."""
    return run_legacy_job(
        spark,
        _create_source(options),
        options.output_path,
        options.as_of,
        options.skip_silver,
        options.skip_gold,
        _create_retry_policy(options),
    )


def compare_legacy(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report gold KPIs that differ under the legacy rules; use the build's as-of date."""
    warehouse = _create_warehouse(spark, options)
    return parity.check_kpi_parity(
        Bronze.stored_in(warehouse), warehouse.read, options.as_of
    )


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean and load one feed into the landed schema, quarantining invalid records."""
    warehouse = _create_warehouse(spark, options)
    feed = FEED_BY_ENTITY[options.entity]
    return intake.load_feed(
        warehouse, _create_source(options), feed, _load_brand_mapping(spark, options)
    )


def merge_master(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge client, store or product files into their master table, initialized from bronze."""
    warehouse = _create_warehouse(spark, options)
    feed = FEED_BY_ENTITY[options.entity]
    if not warehouse.table(master_merge.MASTER_TABLES[feed]).version():
        bronze_df = Bronze.stored_in(warehouse).records(feed)
        master_merge.init_master(warehouse, feed, masters.current(bronze_df, feed.key))
    source_df = _create_source(options).parsed(spark, feed)
    brand_mapping_df = _load_brand_mapping(spark, options)
    merged_df = master_merge.merge_records(
        warehouse, feed, source_df, options.merge_id, brand_mapping_df
    )
    return merged_df.groupBy("merge_action").count()


def merge_sales(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge one sales load into the daily store aggregates, recomputing the affected dates."""
    warehouse = _create_warehouse(spark, options)
    store_days.merge_files(warehouse, _create_source(options), options.load)
    return warehouse.read(store_days.STORE_DAYS)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table from sales files in the inbox directory."""
    warehouse = _create_warehouse(spark, options)
    trigger_interval = options.every
    bronze = Bronze.stored_in(warehouse)
    stream_df = read_drops(spark, options.inbox, options.format)
    match options.job:
        case "lines":
            job = ingest.ingest_lines(stream_df, warehouse, trigger_interval)
        case "first-deliveries":
            job = ingest.filter_redeliveries(stream_df, warehouse, trigger_interval)
        case "hourly-sales":
            job = totals.track_hourly_sales(stream_df, warehouse, trigger_interval)
        case "brand-sales":
            products_df, stores_df = materialize_all(
                products=bronze.products, stores=bronze.stores
            )
            job = totals.track_brand_sales(
                stream_df, warehouse, products_df, stores_df, trigger_interval
            )
        case "customers":
            job = totals.track_customers(stream_df, warehouse, trigger_interval)
        case _:
            job = totals.monitor_drops(
                stream_df, warehouse, _load_master_records(bronze), trigger_interval
            )
    job.awaitTermination()


def standings(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report recency, segment and status on the as-of date from the streaming customer table."""
    return totals.get_customer_segments(
        _create_warehouse(spark, options), options.as_of
    )


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a model on sales lines, evaluate on the latest period, and save model and metrics."""
    warehouse = _create_warehouse(spark, options)
    as_of = options.as_of
    lines_df = Bronze.stored_in(warehouse).lines
    match options.model:
        case "clusters":
            return clusters.run_cluster_job(
                warehouse, customers.compute_rfm_metrics(lines_df, as_of)
            )
        case "churn":
            return churn.run_churn_job(
                warehouse, lines_df, as_of - timedelta(CHURN_DAYS)
            )
        case "demand":
            return demand.run_demand_job(
                warehouse, lines_df, as_of - timedelta(demand.HORIZON_DAYS)
            )
        case _:
            cutoff = as_of - timedelta(recommendations.HELD_OUT_DAYS)
            return recommendations.run_recommendation_job(
                warehouse, lines_df, cutoff, as_of
            )


def predict(spark: SparkSession, options: Namespace) -> DataFrame:
    """Generate predictions from a trained model for the period after the as-of date."""
    warehouse = _create_warehouse(spark, options)
    as_of = options.as_of
    lines_df = Bronze.stored_in(warehouse).lines
    match options.model:
        case "clusters":
            return clusters.apply_stored_model(
                warehouse, customers.compute_rfm_metrics(lines_df, as_of)
            )
        case "churn":
            return churn.apply_stored_model(warehouse, lines_df, as_of)
        case "demand":
            return demand.apply_stored_model(warehouse, lines_df, as_of)
        case _:
            return recommendations.recommend(
                recommendations.filter_purchases_up_to(lines_df, as_of)
            )


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL against warehouse tables, such as silver.customer or live.drop_report."""
    warehouse = _create_warehouse(spark, options)
    for spec in warehouse.stored_specs(DAILY_TABLES):
        warehouse.register(spec)
    return spark.sql(options.statement)


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on a directory of raw Parquet tables; no warehouse is needed."""
    return get_all_queries()[options.name](spark, options.data_dir)
