"""Streaming ingestion of sales line items into append-only bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import cleaning
from tillhouse.operators.joins import lookup_join
from tillhouse.session import cached, run_together
from tillhouse.sources.dictionary import LINE_FILTER_COLUMNS
from tillhouse.sources.feeds import TRANSACTIONS
from tillhouse.sources.tables import Batch
from tillhouse.sources.warehouse import TableSpec, Warehouse
from tillhouse.streaming import sinks
from tillhouse.streaming.inbox import DropStream

STREAMED_LINES = TableSpec.of(
    "bronze",
    "streamed_transactions",
    "Cleaned lines as they arrive.",
    cluster_by=LINE_FILTER_COLUMNS,
)
STREAMED_QUARANTINE = TableSpec.of(
    "quarantine", "streamed_transactions", "Rejected raw rows."
)
FIRST_DELIVERIES = TableSpec.of(
    "bronze",
    "first_delivered_transactions",
    "Cleaned lines as they arrive, without those that were delivered before.",
    partition_by=("transaction_date",),
    cluster_by=("client_id", "store_id"),
)
APPENDED_TABLES = (STREAMED_LINES, FIRST_DELIVERIES)


def ingest_lines(
    drops: DropStream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest each row exactly once, appending cleaned rows to bronze and raw rejects to quarantine."""
    bronze = warehouse.table(STREAMED_LINES)
    quarantine = warehouse.table(STREAMED_QUARANTINE)
    bronze.create_if_missing(cleaning.clean_transactions(drops.no_rows()).schema)

    def write_batch(raw: DataFrame, batch: Batch) -> None:
        append_tasks = [
            lambda: bronze.append(cleaning.clean_transactions(raw), batch),
            lambda: quarantine.append(cleaning.rejected(raw, TRANSACTIONS), batch),
        ]
        with cached(raw):
            run_together(raw.sparkSession, append_tasks)

    return sinks.start(
        drops, warehouse, [STREAMED_LINES, STREAMED_QUARANTINE], write_batch, every
    )


def _union_incoming_and_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    new = incoming.withColumn("is_new", lit(True))
    old = stored.withColumn("is_new", lit(False))
    return new.unionByName(old)


def _find_redelivered_receipts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    mismatches = [
        F.min(name) != F.max(name)
        for name in ("is_new", *TRANSACTIONS.delivery_columns)
    ]
    return (
        _union_incoming_and_stored(incoming, stored)
        .groupBy("transaction_id")
        .agg(greatest(*mismatches).alias("is_suspect"))
        .where("is_suspect")
    )


def _filter_first_deliveries(
    incoming: DataFrame, stored: DataFrame, redelivered: DataFrame
) -> DataFrame:
    """Return the ``incoming`` lines that belong to the first delivery of their sale.

    Lines that differ only in their delivery columns are the same sale. Duplicates within the first
    delivery are kept, even if it spans micro-batches, because a product can be scanned twice.
    Full rows are compared only for the small set of ``redelivered`` receipts.
    """
    sale_key = struct(*cleaning.LINE_COLUMNS).alias("sale")
    delivery = struct("dropped_at", "drop_id").alias("delivery")
    candidates = lookup_join(incoming, redelivered, "transaction_id", how="left_semi")
    earliest = (
        _union_incoming_and_stored(candidates, stored)
        .groupBy(*cleaning.LINE_COLUMNS)
        .agg(F.min(struct("is_new", delivery))["delivery"].alias("delivery"))
        .select(sale_key, "delivery")
    )
    deduped = lookup_join(
        candidates.select("*", sale_key, delivery),
        earliest,
        "sale",
        "delivery",
        how="left_semi",
    )
    delivered_once = lookup_join(
        incoming, redelivered, "transaction_id", how="left_anti"
    )
    return delivered_once.unionByName(deduped.drop("sale", "delivery"))


def filter_redeliveries(
    drops: DropStream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append incoming lines, deduplicating against all earlier deliveries regardless of age.

    The target table serves as the deduplication state, so nothing expires and no streaming state is
    held between micro-batches. Each batch reads only the matching date partitions and filters them
    to its own transaction IDs.
    """
    table = warehouse.table(FIRST_DELIVERIES)
    table.create_if_missing(cleaning.clean_transactions(drops.no_rows()).schema)

    def write_batch(raw: DataFrame, batch: Batch) -> None:
        with cached(cleaning.clean_transactions(raw)) as incoming:
            txn_ids = incoming.select("transaction_id")
            history = table.read_partitions_of(incoming)
            stored = lookup_join(
                history, txn_ids.distinct(), "transaction_id", how="left_semi"
            )
            with cached(stored), cached(
                _find_redelivered_receipts(incoming, stored)
            ) as redelivered:
                table.append(
                    _filter_first_deliveries(incoming, stored, redelivered), batch
                )

    return sinks.start(drops, warehouse, [FIRST_DELIVERIES], write_batch, every)
