"""Data quality audits of feed drops, run on the raw tables before any rows are filtered out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hour,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
    xxhash64,
)

from tillhouse.functions.dates import make_hour_timestamp, month_start
from tillhouse.functions.measures import total
from tillhouse.functions.parsing import (
    date_format_name,
    is_missing,
    read_date,
    read_numeric,
    spelling,
)
from tillhouse.operators import cleaning
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.ranking import with_previous_value
from tillhouse.session import materialize
from tillhouse.sources.feeds import STORE_TYPES, STORES, TRANSACTIONS, Feed


def build_rejection_report(rejected_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the rejected rows of all feeds, with the raw values that caused each rejection."""
    return union_all(
        rejected_rows.select(
            lit(feed.raw_table).alias("source_table"),
            "drop_id",
            col(feed.id_column).alias("raw_id"),
            (col("quantity") if feed is TRANSACTIONS else lit(None))
            .cast("string")
            .alias("raw_quantity"),
            "reason",
        )
        for feed, rejected_rows in rejected_by_feed.items()
    )


def detect_type_drift(raw: DataFrame, feed: Feed) -> DataFrame:
    """Report parse failures per drop and numeric column; ``is_type_flip`` means no value parsed."""

    def flag_unparsed(name: str, data_type: str) -> Column:
        invalid_value = when(~is_missing(name), col(name)).alias("junk")
        failure = struct(lit(name).alias("column_name"), invalid_value)
        return when(read_numeric(name, data_type).isNull(), failure)

    failures = array(
        *(flag_unparsed(*column) for column in feed.numeric_columns.items())
    )
    column_stats = (
        raw.select("drop_id", inline(failures))
        .where(col("column_name").isNotNull())
        .groupBy("drop_id", "column_name")
        .agg(
            count_if(col("junk").isNull()).alias("missing_count"),
            count("junk").alias("unreadable_count"),
            F.min("junk").alias("example_value"),
        )
        .where(col("unreadable_count") > 0)
    )
    row_counts = raw.groupBy("drop_id").agg(count("*").alias("row_count"))
    unparsed_count = col("missing_count") + col("unreadable_count")
    return column_stats.join(row_counts, "drop_id").select(
        lit(feed.raw_table).alias("source_table"),
        "drop_id",
        "column_name",
        "row_count",
        "missing_count",
        "unreadable_count",
        "example_value",
        (unparsed_count == col("row_count")).alias("is_type_flip"),
    )


def profile_date_formats(raw_transactions: DataFrame) -> DataFrame:
    """Count rows and drops per arrival month and date format."""
    return (
        raw_transactions.withColumn("day", read_date("date"))
        .groupBy(
            month_start("dropped_at").alias("drop_month"),
            date_format_name("date", "day").alias("format_name"),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("drop_id").alias("drop_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def audit_sign_corrections(raw_transactions: DataFrame) -> DataFrame:
    """Count spend sign errors per store and month, with revenue before and after correction."""
    quantity = col("quantity")
    spend = col("spend")
    return (
        cleaning.parse_sales_lines(raw_transactions)
        .where(cleaning.is_valid_line())
        .groupBy("store_id", month_start("transaction_date").alias("sale_month"))
        .agg(
            count("*").alias("line_count"),
            count_if((quantity > 0) & (spend < 0)).alias("flipped_purchases"),
            count_if((quantity < 0) & (spend > 0)).alias("flipped_returns"),
            count_if(spend == 0).alias("zero_spend_lines"),
            total(spend).alias("spend_before"),
            total(cleaning.corrected_spend()).alias("spend_after"),
        )
    )


def _content_fingerprint() -> Column:
    """Build an order-independent fingerprint of a drop from two sums of record hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    fields = [
        part for name in TRANSACTIONS.columns for part in (isnull(name), col(name))
    ]
    hashes = (xxhash64(lit(seed), *fields).cast("decimal(20,0)") for seed in (1, 2))
    return array(*map(F.sum, hashes))


def find_duplicate_drops(raw_transactions: DataFrame) -> DataFrame:
    """Find drops that contain exactly the same records as an earlier drop, in any order.

    A fingerprint per drop identifies candidates without shuffling any records. Only the
    candidates' records are then compared with those of the original drop.
    """
    drops = materialize(
        raw_transactions.groupBy("drop_id").agg(
            F.min("dropped_at").alias("dropped_at"),
            count("*").alias("row_count"),
            _content_fingerprint().alias("fingerprint"),
        ),
        "drop-fingerprints",
    )
    content_keys = ("fingerprint", "row_count")
    originals = (
        drops.groupBy(*content_keys)
        .agg(
            min_by("drop_id", struct("dropped_at", "drop_id")).alias(
                "original_drop_id"
            ),
            count("*").alias("deliveries"),
        )
        .where("deliveries > 1")
    )
    candidates = lookup_join(drops, originals, *content_keys, how="inner").select(
        "drop_id", "original_drop_id", "row_count"
    )
    record_counts = materialize(
        lookup_join(raw_transactions, candidates, "drop_id", how="inner")
        .groupBy(*candidates.columns, struct(*TRANSACTIONS.columns).alias("record"))
        .count(),
        "suspect-records",
    )
    is_original = col("drop_id") == col("original_drop_id")
    join_keys = ("original_drop_id", "record", "count")
    return (
        lookup_join(
            record_counts.where(~is_original),
            record_counts.where(is_original),
            *join_keys,
            how="left_semi"
        )
        .groupBy(*candidates.columns)
        .agg(F.sum("count").alias("matched"))
        .where("matched = row_count")
        .drop("matched")
    )


def find_arrival_gaps(raw_transactions: DataFrame) -> DataFrame:
    """Find consecutive clock hours with no drops, and the backlog received in the next hour."""
    hourly_arrivals = raw_transactions.groupBy(
        make_hour_timestamp(to_date("dropped_at"), hour("dropped_at")).alias("gap_end")
    ).agg(
        count("*").alias("backlog_rows"),
        count_distinct("drop_id").alias("backlog_drops"),
    )
    return (
        with_previous_value(hourly_arrivals, "gap_end", "last_served")
        .withColumn("gap_start", expr("last_served + interval 1 hour"))
        .withColumn("missing_hours", expr("bigint(gap_end - gap_start) div 3600"))
        .where(col("missing_hours") > 0)
        .select(
            "gap_start", "gap_end", "missing_hours", "backlog_rows", "backlog_drops"
        )
    )


def profile_store_types(raw_stores: DataFrame) -> DataFrame:
    """List each raw store type with its normalized value and first and last arrival times."""
    store_type = spelling("raw_type")
    return (
        cleaning.cast_and_filter_valid_ids(raw_stores, STORES)
        .withColumnRenamed("store_type", "raw_type")
        .groupBy("raw_type")
        .agg(
            store_type.alias("store_type"),
            store_type.isin(*STORE_TYPES).alias("is_accepted"),
            count("*").alias("record_count"),
            count_distinct("store_id").alias("store_count"),
            F.min("dropped_at").alias("first_dropped_at"),
            F.max("dropped_at").alias("last_dropped_at"),
        )
    )
