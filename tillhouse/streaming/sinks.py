"""Streaming sinks that write to warehouse tables with exactly-once semantics.

Spark may replay the last micro-batch after a restart. Every write is labelled with the stream ID
and batch ID, and tables skip a batch that is already committed, so replays are idempotent. The
checkpoint is stored in the table's directory because neither is valid without the other.

The queries are stateless: all state lives in the target tables. Each micro-batch therefore runs as
a regular batch job, in which adaptive query execution sizes the joins and handles skewed keys.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources import files
from tillhouse.sources.tables import Batch, ForeignCheckpointError, Table
from tillhouse.sources.warehouse import TableSpec, Warehouse
from tillhouse.streaming.inbox import DropStream

Combiners = Mapping[str, Callable[[str], Column]]


def checkpoint_of(table: Table) -> str:
    return f"{table.path}/_stream"


def _stream_id(table: Table) -> str | None:
    """Return the stream ID from the table's checkpoint, or None if there is no checkpoint."""
    metadata_path = f"{checkpoint_of(table)}/metadata"
    if not files.exists(table.spark, metadata_path):
        return None
    return json.loads(files.read_text(table.spark, metadata_path))["id"]


def start(
    drops: DropStream,
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    write_batch: Callable[[DataFrame, Batch], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's raw rows and commit label.

    The tables' catalog views are refreshed after each batch. The first table in ``specs`` holds the
    checkpoint. Startup fails if a table was written from a different checkpoint, since files could
    then be ingested twice or skipped. With a trigger interval in ``every`` (such as "5 minutes")
    the query keeps running; otherwise it stops after processing all available data.
    """
    primary = warehouse.table(specs[0])
    for table in map(warehouse.table, specs):
        if table.stream() not in (None, _stream_id(primary)):
            raise ForeignCheckpointError(
                f"{table.path} was not written by {checkpoint_of(primary)}"
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(drops.raw_rows(batch_df), Batch(_stream_id(primary), batch_id))
        for spec in specs:
            warehouse.register(spec)

    writer = drops.stream.writeStream.foreachBatch(process_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_of(primary))
        .trigger(**trigger)
        .start()
    )


def upsert_aggregates(
    table: Table, agg_df: DataFrame, combiners: Combiners, batch: Batch
) -> None:
    """Merge partial aggregates, one row per key, into the affected table partitions.

    Columns are summed unless ``combiners`` specifies a different aggregate function.
    """
    keys = list(dict.fromkeys([*table.key, *table.partition_by]))
    agg_exprs = [
        combiners.get(name, F.sum)(name).alias(name)
        for name in agg_df.drop(*keys).columns
    ]

    def merge_aggregates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            stored.unionByName(incoming)
            .groupBy(*keys)
            .agg(*agg_exprs)
            .select(*agg_df.columns)
        )

    table.merge(agg_df, merge_aggregates, batch)


def start_aggregation_stream(
    drops: DropStream,
    warehouse: Warehouse,
    spec: TableSpec,
    aggregate: Callable[[DataFrame], DataFrame],
    combiners: Combiners,
    every: str | None,
) -> StreamingQuery:
    """Aggregate each micro-batch by the table's key and merge it with :func:`upsert_aggregates`."""
    table = warehouse.table(spec)

    def write_batch(raw: DataFrame, batch: Batch) -> None:
        upsert_aggregates(table, aggregate(raw), combiners, batch)

    if not table.version():
        table.create_if_missing(aggregate(drops.no_rows()).schema)
    return start(drops, warehouse, [spec], write_batch, every)
