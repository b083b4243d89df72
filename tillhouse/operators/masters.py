"""Master data: deduplicate records by id and compute upserts from incoming records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    desc,
    greatest,
    isnotnull,
    max_by,
    row_number,
    struct,
    when,
)

from tillhouse.sources.feeds import STORES, Feed

DELIVERY_ORDER = ("dropped_at", "drop_id", "line_no")
LOCATION = ("latlng", "latitude", "longitude")


def get_latest_records(records: DataFrame, *keys: str) -> DataFrame:
    """Return the latest record per key. Each task deduplicates locally before the shuffle."""
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, DELIVERY_ORDER))
    ranked = records.withColumn("_age", row_number().over(latest_first))
    return ranked.where(col("_age") == 1).drop("_age")


def current(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record per id, nulls included. Joining facts to it cannot fan out."""
    return get_latest_records(records, key).drop(*DELIVERY_ORDER)


def _value_column_mapping(feed: Feed) -> dict[str, str]:
    """Map the cleaned name of each non-key column to its raw name."""
    return {
        feed.cleaned_name(name): name for name in feed.columns if name != feed.id_column
    }


def _is_column_present(column: str) -> Column:
    return ~array_contains("absent_columns", column)


def _merge_latest_records(
    existing: DataFrame, incoming: DataFrame, feed: Feed
) -> DataFrame:
    merged = {
        name: when(_is_column_present(raw_name), col(name)).otherwise(
            col("before")[name]
        )
        for name, raw_name in _value_column_mapping(feed).items()
    }
    return (
        current(incoming, feed.key).join(existing, feed.key, "left").withColumns(merged)
    )


def _merge_store_corrections(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    def get_latest_values(
        columns: tuple[str, ...], is_present: Column, *priority: Column
    ) -> Column:
        return max_by(
            struct(*columns), when(is_present, struct(*priority, *DELIVERY_ORDER))
        )

    def is_complete(location: Column) -> Column:
        return location["latitude"].isNotNull() & location["longitude"].isNotNull()

    non_location_columns = {
        name: raw_name
        for name, raw_name in _value_column_mapping(STORES).items()
        if name not in LOCATION
    }
    has_location = greatest(*map(_is_column_present, LOCATION))
    latest = incoming.groupBy(STORES.key).agg(
        get_latest_values(LOCATION, has_location, is_complete(struct(*LOCATION))).alias(
            "place"
        ),
        *(
            get_latest_values((name,), _is_column_present(raw_name)).alias(name)
            for name, raw_name in non_location_columns.items()
        ),
    )
    new_location = col("place")
    existing_values = col("before")
    use_new_location = is_complete(new_location) | (
        new_location.isNotNull() & ~is_complete(existing_values)
    )
    updates = {name: when(use_new_location, new_location[name]) for name in LOCATION}
    updates |= {
        name: when(isnotnull(name), col(name)[name]) for name in non_location_columns
    }
    merged = {
        name: value.otherwise(existing_values[name]) for name, value in updates.items()
    }
    return latest.join(existing, STORES.key, "left").withColumns(merged)


def changes(target: DataFrame, incoming: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows to upsert into ``target``, with a ``merge_action`` of inserted or updated.

    Columns absent from a file keep their existing values. Otherwise, the latest incoming record
    for a client or product overwrites all its values, even with nulls.

    Store files often contain partial updates, so all of a store's records are applied in order.
    The ``LOCATION`` columns are updated together, and a location missing a coordinate never
    overwrites a complete one. A stored location therefore always comes from a single record.
    """
    values = struct(*_value_column_mapping(feed))
    existing = target.select(feed.key, values.alias("before"))
    if feed is STORES:
        merged = _merge_store_corrections(existing, incoming)
    else:
        merged = _merge_latest_records(existing, incoming, feed)
    action = when(col("before").isNull(), "inserted").otherwise("updated")
    changed = merged.where(~values.eqNullSafe(col("before")))
    return changed.select(
        feed.key, *_value_column_mapping(feed), action.alias("merge_action")
    )
