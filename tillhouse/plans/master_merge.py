"""Upsert new files into master tables with one row per client, store or product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.operators import cleaning, masters
from tillhouse.plans.intake import get_invalid_records
from tillhouse.session import run_together
from tillhouse.sources.feeds import MASTER_FEEDS, Feed
from tillhouse.sources.warehouse import TableSpec, Warehouse

MASTER_TABLES = {
    feed: TableSpec.of("master", feed.entity, "One row per id.", key=(feed.key,))
    for feed in MASTER_FEEDS
}
QUARANTINE_TABLES = {
    feed: TableSpec.of(
        "quarantine", f"unmerged_{feed.entity}", "Records that were not merged."
    )
    for feed in MASTER_FEEDS
}


def init_master(warehouse: Warehouse, feed: Feed, current_records: DataFrame) -> None:
    """Initialize a feed's master table from its current records, as the target of later merges."""
    null_string = lit(None).cast("string")
    warehouse.table(MASTER_TABLES[feed]).replace(
        current_records.withColumns(
            {"merge_action": null_string, "merge_id": null_string}
        )
    )


def merge_records(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    merge_id: str,
    brand_mapping: DataFrame | None = None,
) -> DataFrame:
    """Upsert CSV records into a master table and return it with this merge's action per row.

    The master table is updated in a single commit. Repeating a ``merge_id`` is a no-op.
    """
    master = warehouse.table(MASTER_TABLES[feed])
    quarantine = warehouse.table(QUARANTINE_TABLES[feed])
    incoming_df = cleaning.clean(records.where("NOT is_malformed"), feed, brand_mapping)
    changes_df = masters.changes(master.read(), incoming_df, feed).withColumn(
        "merge_id", lit(merge_id)
    )
    writes = [
        lambda: master.upsert(changes_df, merge_id),
        lambda: quarantine.append(get_invalid_records(records, feed), merge_id),
    ]
    run_together(warehouse.spark, writes)
    for spec in (MASTER_TABLES[feed], QUARANTINE_TABLES[feed]):
        warehouse.register(spec)

    action = when(col("merge_id") == merge_id, col("merge_action")).otherwise(
        "unchanged"
    )
    return master.read().withColumn("merge_action", action).drop("merge_id")
