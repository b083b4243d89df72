"""Daily store metrics, updated incrementally with each load.

Distinct counts are not additive across loads, so a separate ledger holds one row per receipt and
load. Each load appends to the ledger and recomputes the affected store days. Both tables are
partitioned by day, and only the affected partitions are read or written.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, struct

from tillhouse.functions.measures import sales_totals
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.intake import Source
from tillhouse.session import materialize
from tillhouse.sources.feeds import TRANSACTIONS
from tillhouse.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

STORE_DAY_KEY = ("store_id", "transaction_date")
_PARTITION_COLUMNS = ("transaction_date",)

STORE_DAYS = TableSpec.of(
    "gold",
    "store_days",
    "Figures per store and day.",
    key=STORE_DAY_KEY,
    partition_by=_PARTITION_COLUMNS,
)
RECEIPT_LEDGER = TableSpec.of(
    "silver",
    "receipt_ledger",
    "Totals per receipt and load.",
    partition_by=_PARTITION_COLUMNS,
    cluster_by=("store_id",),
)
UNMERGED_SALES = TableSpec.of(
    "quarantine", "unmerged_transactions", "Records that were not merged."
)


def get_applied_loads(warehouse: Warehouse) -> list[int]:
    """Return the ids of the loads included in the daily metrics, in merge order."""
    return [int(label) for label in warehouse.table(STORE_DAYS).labels()]


def _recompute_affected_store_days(
    ledger_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    # A struct join key is null-safe, so lines with a null store or date are recomputed too.
    store_day = struct(*STORE_DAY_KEY).alias("store_day")
    affected_keys_df = incoming_df.select(store_day).distinct()
    return (
        lookup_join(
            ledger_df.select("*", store_day),
            affected_keys_df,
            "store_day",
            how="left_semi",
        )
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("transaction_id").alias("num_transactions"),
            count_distinct("client_id").alias("unique_clients"),
            *sales_totals(),
            F.min("load").alias("first_load"),
            F.max("load").alias("last_load"),
        )
    )


def merge_load(warehouse: Warehouse, lines: DataFrame, load_id: int) -> None:
    """Merge one load of cleaned sales lines idempotently.

    Both tables record the load id on commit, so a retry after a failure completes the remaining
    writes, and a completed load is not reapplied.
    """
    if load_id in get_applied_loads(warehouse):
        return
    receipts_df = lines.groupBy(*STORE_DAY_KEY, "transaction_id", "client_id").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("spend").alias("spend"),
        lit(load_id).alias("load"),
    )
    incoming_df = materialize(receipts_df, "load")
    ledger = warehouse.table(RECEIPT_LEDGER)
    ledger.append(incoming_df, str(load_id))
    updates_df = _recompute_affected_store_days(
        ledger.read_partitions_of(incoming_df), incoming_df
    )
    warehouse.table(STORE_DAYS).upsert(updates_df, str(load_id))
    warehouse.register(STORE_DAYS)


def merge_files(warehouse: Warehouse, source: Source, load_id: int) -> None:
    """Merge a source's sales files as one load; malformed and rejected records are quarantined."""
    cleaned_df, rejected_df = source.sift(warehouse.spark, TRANSACTIONS, None)
    warehouse.table(UNMERGED_SALES).append(
        rejected_df.withColumn("load", lit(load_id)), str(load_id)
    )
    warehouse.register(UNMERGED_SALES)
    for reason, count in sorted(rejected_df.groupBy("reason").count().collect()):
        log.warning("load %d: %d records are set aside as %s", load_id, count, reason)
    merge_load(warehouse, cleaned_df, load_id)
