"""Incremental aggregations over streaming sales, and their target tables.

Watermarks are deliberately not used: uploads can arrive months late and must still be counted, and
one incorrect future date would make all subsequent rows look late. Each micro-batch is aggregated
and merged into the affected date or client-bucket partitions.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import age_in_days, make_hour_timestamp
from tillhouse.functions.measures import sales_totals, total
from tillhouse.operators import cleaning
from tillhouse.operators.customers import with_labels
from tillhouse.operators.joins import lookup_join
from tillhouse.session import cached
from tillhouse.sources.tables import Batch
from tillhouse.sources.warehouse import TableSpec, Warehouse, add_audit_timestamps
from tillhouse.streaming import sinks
from tillhouse.streaming.inbox import DropStream

LATE_ARRIVAL_THRESHOLD = "interval 24 hours"

# Consecutive client IDs share a bucket, so a batch of recent clients rewrites few partitions.
CLIENTS_PER_RANGE = 4096
CLIENT_BUCKETS = 256

HOURLY_STORE_SALES = TableSpec.of(
    "live",
    "hourly_store_sales",
    "Sales per store and hour.",
    key=("store_id", "hour_start"),
    partition_by=("transaction_date",),
)
BRAND_DAILY_SALES = TableSpec.of(
    "live",
    "brand_daily_sales",
    "Sales per day, brand and store type.",
    key=("transaction_date", "brand", "store_type"),
    partition_by=("transaction_date",),
)
LIVE_CUSTOMERS = TableSpec.of(
    "live",
    "customer",
    "Receipts, spend and purchase dates per client; nothing in it depends on the day.",
    key=("client_id",),
    partition_by=("client_bucket",),
    stamps=("created_at", "updated_at"),
)
CLIENT_RECEIPTS = TableSpec.of(
    "live",
    "client_receipts",
    "The receipts that each client's frequency includes.",
    partition_by=("client_bucket",),
    cluster_by=("transaction_id",),
)
DROP_REPORT = TableSpec.of(
    "live", "drop_report", "Problems per sales drop.", key=("drop_id",)
)

_TOTAL_COMBINERS = {"total_quantity": total, "total_spend": total}


def hourly_store_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales by store and hour, with a count of lines that arrived over a day late."""
    is_late = col("dropped_at") > col("hour_start") + expr(LATE_ARRIVAL_THRESHOLD)
    return (
        lines.where("transaction_date IS NOT NULL AND hour BETWEEN 0 AND 23")
        .withColumn(
            "hour_start", make_hour_timestamp(col("transaction_date"), col("hour"))
        )
        .groupBy(*HOURLY_STORE_SALES.key)
        .agg(
            count("*").alias("line_count"),
            *sales_totals(),
            count_if(is_late).alias("late_lines"),
        )
        .withColumn("transaction_date", to_date("hour_start"))
    )


def track_hourly_sales(
    drops: DropStream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep :func:`hourly_store_sales` current."""

    def aggregate(raw: DataFrame) -> DataFrame:
        return hourly_store_sales(cleaning.clean_transactions(raw))

    return sinks.start_aggregation_stream(
        drops, warehouse, HOURLY_STORE_SALES, aggregate, _TOTAL_COMBINERS, every
    )


def _aggregate_client_receipts(raw: DataFrame) -> DataFrame:
    bucket = expr(f"int(pmod(client_id div {CLIENTS_PER_RANGE}, {CLIENT_BUCKETS}))")
    return (
        cleaning.clean_transactions(raw)
        .where(isnotnull("client_id"))
        .groupBy("client_id", "transaction_id", bucket.alias("client_bucket"))
        .agg(
            F.sum("spend").alias("spend"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def _summarize_clients(receipts: DataFrame) -> DataFrame:
    summary = receipts.groupBy("client_id", "client_bucket").agg(
        count_if(isnull("is_counted")).alias("frequency"),
        total("spend").alias("monetary_value"),
        F.min("first_date").alias("first_purchase_date"),
        F.max("last_date").alias("last_purchase_date"),
    )
    return add_audit_timestamps(summary, *LIVE_CUSTOMERS.stamps)


def track_customers(
    drops: DropStream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that incrementally updates metrics for the clients in each micro-batch.

    A ledger table records the receipts already counted. It is committed after the metrics, so a
    retried batch identifies the same receipts as new. Read the result with
    :func:`get_customer_segments`.
    """
    customers = warehouse.table(LIVE_CUSTOMERS)
    ledger = warehouse.table(CLIENT_RECEIPTS)
    keys = ("client_id", "transaction_id")
    combiners = {
        "monetary_value": total,
        "first_purchase_date": F.min,
        "created_at": F.min,
    }
    combiners |= {"last_purchase_date": F.max, "updated_at": F.max}

    def flag_counted(receipts: DataFrame, counted: DataFrame) -> DataFrame:
        matched = lookup_join(counted, receipts.select(*keys), *keys, how="left_semi")
        return lookup_join(
            receipts, matched.select(*keys, lit(True).alias("is_counted")), *keys
        )

    def write_batch(raw: DataFrame, batch: Batch) -> None:
        with cached(_aggregate_client_receipts(raw)) as incoming:
            min_id, max_id = incoming.agg(
                F.min("transaction_id"), F.max("transaction_id")
            ).first()
            in_range = col("transaction_id").between(min_id, max_id)
            with cached(
                flag_counted(
                    incoming, ledger.read_partitions_of(incoming).where(in_range)
                )
            ) as flagged:
                sinks.upsert_aggregates(
                    customers, _summarize_clients(flagged), combiners, batch
                )
                ledger.append(
                    flagged.where("is_counted IS NULL").select(*keys, "client_bucket"),
                    batch,
                )

    if not customers.version():
        empty_df = _aggregate_client_receipts(drops.no_rows())
        ledger.create_if_missing(empty_df.select(*keys, "client_bucket").schema)
        customers.create_if_missing(
            _summarize_clients(flag_counted(empty_df, ledger.read())).schema
        )
    return sinks.start(drops, warehouse, [LIVE_CUSTOMERS], write_batch, every)


def get_customer_segments(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return client metrics with recency, RFM segment and status as of the given date.

    These are computed at read time because they also change for clients with no new transactions.
    """
    metrics = warehouse.read(LIVE_CUSTOMERS).drop("client_bucket")
    rfm_df = metrics.withColumn(
        "recency_days", age_in_days("last_purchase_date", as_of)
    )
    return with_labels(rfm_df).select(*rfm_df.columns, "rfm_segment", "customer_status")


def brand_daily_sales(
    lines: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate sales by day, brand and store type, including unmatched products and stores."""
    brands = products.select("product_id", "brand", lit(True).alias("has_product"))
    store_types = stores.select("store_id", "store_type", lit(True).alias("has_store"))
    return (
        lookup_join(lookup_join(lines, brands, "product_id"), store_types, "store_id")
        .groupBy(*BRAND_DAILY_SALES.key)
        .agg(
            count("*").alias("line_count"),
            count_if(isnull("has_product") | isnull("has_store")).alias(
                "unmatched_lines"
            ),
            *sales_totals(),
        )
    )


def track_brand_sales(
    drops: DropStream,
    warehouse: Warehouse,
    products: DataFrame,
    stores: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates :func:`brand_daily_sales` using master data as of startup."""

    def aggregate(raw: DataFrame) -> DataFrame:
        return brand_daily_sales(cleaning.clean_transactions(raw), products, stores)

    return sinks.start_aggregation_stream(
        drops, warehouse, BRAND_DAILY_SALES, aggregate, _TOTAL_COMBINERS, every
    )


def drop_report(raw: DataFrame, master_records: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected rows and data quality issues per file drop.

    ``master_records`` maps each join key column to its master data table.
    """
    df = cleaning.parse_sales_lines(raw)
    is_orphan = lit(False)
    for key, master_df in master_records.items():
        df = lookup_join(
            df, master_df.select(key, lit(True).alias(f"has_{key}")).distinct(), key
        )
        is_orphan |= isnotnull(key) & isnull(f"has_{key}")

    is_valid = coalesce(cleaning.is_valid_line(), lit(False))
    delay_days = age_in_days("transaction_date", to_date("dropped_at"))

    def count_valid_lines(condition: Column) -> Column:
        return count_if(is_valid & condition)

    return df.groupBy(*DROP_REPORT.key).agg(
        F.min("dropped_at").alias("dropped_at"),
        count("*").alias("row_count"),
        count_if(~is_valid).alias("rejected_rows"),
        count_valid_lines(cleaning.has_wrong_sign()).alias("sign_corrected_lines"),
        count_valid_lines(isnull("transaction_date")).alias("undated_lines"),
        count_valid_lines(delay_days < 0).alias("future_lines"),
        count_valid_lines(delay_days > 1).alias("late_lines"),
        count_valid_lines(is_orphan).alias("orphan_lines"),
    )


def monitor_drops(
    drops: DropStream,
    warehouse: Warehouse,
    master_records: Mapping[str, DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates :func:`drop_report`, one row per drop even across batches."""
    aggregate = partial(drop_report, master_records=master_records)
    return sinks.start_aggregation_stream(
        drops, warehouse, DROP_REPORT, aggregate, {"dropped_at": F.min}, every
    )
