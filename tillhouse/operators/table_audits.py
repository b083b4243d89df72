"""Data quality audits of cleaned tables: duplicates, orphan keys, late data and control totals."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date

from tillhouse.functions.dates import age_in_days, month_start
from tillhouse.functions.measures import total
from tillhouse.functions.scoring import first_match
from tillhouse.operators.cleaning import LINE_COLUMNS
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import materialize
from tillhouse.sources.feeds import TRANSACTIONS, Feed

RECEIPT_HEADER_COLUMNS = ("client_id", "store_id", "transaction_date")

# Inclusive upper bound of each bucket, in days from sale to arrival.
DELAY_BUCKETS = {
    "before_sale": -1,
    "same_day": 0,
    "next_day": 1,
    "within_7d": 7,
    "within_30d": 30,
}

_ID_COLUMNS = ("column_name", "key_value")


def find_duplicate_keys(cleaned_df: DataFrame, feed: Feed) -> DataFrame:
    """Return keys that occur in multiple rows, with their row and distinct variant counts.

    A single variant is harmless: a resent master record, or a multi-line basket with a consistent
    client, store and date.
    """
    if feed is TRANSACTIONS:
        compare_cols = RECEIPT_HEADER_COLUMNS
    else:
        compare_cols = cleaned_df.drop(feed.key, *feed.delivery_columns).columns
    return (
        cleaned_df.groupBy(feed.key, *compare_cols)
        .count()
        .groupBy(
            lit(feed.bronze_table).alias("table_name"), col(feed.key).alias("key_value")
        )
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .where(col("row_count") > 1)
    )


def _unpivot_foreign_keys(
    lines: DataFrame, key_cols: Iterable[str], *extra_cols: str
) -> DataFrame:
    return lines.unpivot(list(extra_cols), list(key_cols), *_ID_COLUMNS).dropna(
        subset="key_value"
    )


def _union_master_keys(
    master_records: Mapping[str, DataFrame], *extra_cols: str
) -> DataFrame:
    return union_all(
        master_df.select(lit(key_col), key_col, *extra_cols).toDF(
            *_ID_COLUMNS, *extra_cols
        )
        for key_col, master_df in master_records.items()
    )


def find_orphan_keys(
    lines: DataFrame, master_records: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign keys in sales lines that have no matching master record.

    ``master_records`` maps key columns to master tables.
    """
    return (
        _unpivot_foreign_keys(lines, master_records, "spend", "transaction_date")
        .groupBy(*_ID_COLUMNS)
        .agg(
            count("*").alias("line_count"),
            total("spend").alias("total_spend"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .join(
            _union_master_keys(master_records).distinct(),
            list(_ID_COLUMNS),
            "left_anti",
        )
    )


def find_late_master_records(
    lines: DataFrame, master_records: Mapping[str, DataFrame]
) -> DataFrame:
    """Return keys referenced by sales lines that arrived before the first matching master record.

    These ``early_lines`` were orphans in every intervening build and missing from its reports.
    """
    master_keys = _union_master_keys(master_records, "dropped_at")
    first_arrivals = master_keys.groupBy(*_ID_COLUMNS).agg(
        F.min("dropped_at").alias("first_known_at")
    )
    key_usage = (
        _unpivot_foreign_keys(lines, master_records, "dropped_at")
        .groupBy(*_ID_COLUMNS, "dropped_at")
        .count()
    )
    return (
        lookup_join(key_usage, first_arrivals, *_ID_COLUMNS)
        .where("dropped_at < first_known_at")
        .groupBy(*_ID_COLUMNS, "first_known_at")
        .agg(
            F.min("dropped_at").alias("first_used_at"),
            F.sum("count").alias("early_lines"),
        )
    )


def find_drop_overlaps(lines: DataFrame) -> DataFrame:
    """Report duplicate lines and double-counted spend for each (drop, original drop) pair.

    Lines that differ only in delivery metadata are duplicates, so this also detects truncated
    files and re-exports in another format. Only lines from transactions that occur in multiple
    drops are compared.
    """
    delivery_order = struct("dropped_at", "drop_id")
    in_multiple_drops = F.min("drop_id") != F.max("drop_id")
    transactions = lines.groupBy("transaction_id").agg(
        in_multiple_drops.alias("repeats")
    )
    candidates = lookup_join(
        lines, transactions.where("repeats"), "transaction_id", how="left_semi"
    )
    sales = materialize(candidates, "suspect-lines").withColumn(
        "sale", struct(*LINE_COLUMNS)
    )
    duplicates = (
        sales.groupBy("sale")
        .agg(
            F.min(delivery_order)["drop_id"].alias("first_drop_id"),
            in_multiple_drops.alias("repeats"),
        )
        .where("repeats")
    )
    return (
        lookup_join(sales, duplicates, "sale", how="inner")
        .where(~col("drop_id").eqNullSafe(col("first_drop_id")))
        .groupBy("drop_id", "first_drop_id")
        .agg(count("*").alias("repeated_lines"), total("spend").alias("repeated_spend"))
    )


def profile_arrival_delays(lines: DataFrame) -> DataFrame:
    """Compute the distribution of sale-to-arrival delays for each drop month.

    This shows how far back late-arriving data changes results, and so when a period can be closed.
    """
    delay = age_in_days("transaction_date", to_date("dropped_at"))
    bucket_rules = [(delay <= days, name) for name, days in DELAY_BUCKETS.items()]
    bucket = first_match([(delay.isNull(), "undated"), *bucket_rules], "later")
    monthly_line_count = F.sum("line_count").over(Window.partitionBy("drop_month"))
    return (
        lines.groupBy(
            month_start("dropped_at").alias("drop_month"), bucket.alias("delay")
        )
        .agg(count("*").alias("line_count"), total("spend").alias("total_spend"))
        .withColumn("share_of_lines", col("line_count") / monthly_line_count)
    )


def compute_control_totals(
    stage: str,
    df: DataFrame,
    quantity_col: str | None = None,
    spend_col: str | None = None,
    line_count: Column | None = None,
) -> DataFrame:
    """Return one row of control totals for a warehouse stage, with nulls for omitted measures."""
    null_value = lit(None)
    return df.agg(
        lit(stage).alias("stage"),
        (null_value if line_count is None else line_count)
        .cast("bigint")
        .alias("line_count"),
        (total(quantity_col) if quantity_col else null_value)
        .cast("double")
        .alias("total_quantity"),
        (total(spend_col) if spend_col else null_value)
        .cast("double")
        .alias("total_spend"),
    )
