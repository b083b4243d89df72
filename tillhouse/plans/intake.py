"""Ingest feed files, routing each record to either the cleaned output or quarantine."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, isnotnull, isnull, when

from tillhouse.operators import cleaning
from tillhouse.plans.layers import publish_all
from tillhouse.session import materialize
from tillhouse.sources import bulk, landing
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.raw import RAW_FORMATS, read_raw, read_typed
from tillhouse.sources.warehouse import TableSpec, Warehouse

SOURCE_FORMATS = ("csv", *RAW_FORMATS)

LANDED = {
    feed: TableSpec.of(
        "landed", feed.entity, "Cleaned records of the hand-deposited files."
    )
    for feed in FEEDS
}
LANDED_QUARANTINE = {
    feed: TableSpec.of(
        "quarantine", f"landed_{feed.entity}", "Malformed and rejected records."
    )
    for feed in FEEDS
}

MALFORMED = "malformed_record"


class ValidationResult(NamedTuple):
    """A feed's records, split into cleaned and rejected rows."""

    cleaned: DataFrame
    rejected: DataFrame


def quarantine_reason(feed: Feed) -> Column:
    """Return the reason a record is quarantined, or null if it is valid."""
    return when(F.col("is_malformed"), MALFORMED).otherwise(
        cleaning.rejection_reason(feed)
    )


def _filter_quarantined(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.where(isnotnull("reason")).drop("is_malformed", "absent_columns")


def get_invalid_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the records that are malformed or rejected by cleaning, with their ``reason``."""
    return _filter_quarantined(records.withColumn("reason", quarantine_reason(feed)))


def _stage_records(flagged_df: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Return all records with parsed values and the quarantined ones as raw text, in one pass.

    Only quarantined records keep their raw text in scratch storage. This keeps the quarantine read
    small and avoids a per-task sort to separate valid from invalid records.
    """
    is_quarantined = isnotnull("reason")
    raw_columns = {"texts": array(*feed.columns), "record": F.col("record")}
    df = flagged_df.drop("is_malformed", "absent_columns")
    pruned_df = df.withColumns(
        {name: when(is_quarantined, col) for name, col in raw_columns.items()}
    )
    staged_df = materialize(
        cleaning.with_parsed_values(pruned_df, feed), f"typed-{feed.entity}"
    )
    raw_values = {name: get("texts", index) for index, name in enumerate(feed.columns)}
    return staged_df, _filter_quarantined(staged_df).withColumns(raw_values).drop(
        "texts"
    )


@dataclass(frozen=True)
class Source:
    """The location and format (one of ``SOURCE_FORMATS``) of the feed files.

    A feed is read from ``<path>/<entity>``, unless the path contains an ``{entity}`` placeholder,
    as in ``data/{entity}_*.csv``.
    """

    path: str
    file_format: str = "csv"

    def path_of(self, feed: Feed) -> str:
        if "{entity}" in self.path:
            return self.path.replace("{entity}", feed.entity)
        return f"{self.path}/{feed.entity}"

    def records(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read all of a feed's records as strings, keeping and flagging malformed ones."""
        path = self.path_of(feed)
        if self.file_format == "csv":
            return bulk.read_records(spark, path, feed)
        if self.file_format == "parquet":
            return landing.raw_rows_to_records(read_typed(spark, path, feed), feed)
        return landing.raw_rows_to_records(
            read_raw(spark, path, feed, self.file_format), feed
        )

    def parsed(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Return :meth:`records` with their quarantine ``reason``, suitable for repeated reads.

        CSV is parsed once into scratch storage and partitioned by ``reason``, so queries for
        quarantined records skip the valid ones.
        """
        flagged_df = self._judged(spark, feed)
        if self.file_format == "parquet":
            return flagged_df
        flagged_df = flagged_df.withColumn(
            "record", when(isnotnull("reason"), F.col("record"))
        )
        return materialize(flagged_df, f"parsed-{feed.entity}", partition_by=["reason"])

    def sift(
        self, spark: SparkSession, feed: Feed, brand_mapping: DataFrame | None
    ) -> ValidationResult:
        """Split a feed into cleaned and rejected records. CSV is parsed once for both."""
        flagged_df = self._judged(spark, feed)
        if self.file_format == "parquet":
            rejected_df = _filter_quarantined(flagged_df)
        else:
            flagged_df, rejected_df = _stage_records(flagged_df, feed)
        valid_df = flagged_df.where(isnull("reason")).select(*feed.raw_schema.names)
        return ValidationResult(
            cleaning.clean(valid_df, feed, brand_mapping), rejected_df
        )

    def _judged(self, spark: SparkSession, feed: Feed) -> DataFrame:
        return self.records(spark, feed).withColumn("reason", quarantine_reason(feed))


def load_feed(
    warehouse: Warehouse,
    source: Source,
    feed: Feed,
    brand_mapping: DataFrame | None = None,
) -> DataFrame:
    """Load one feed's files into the ``landed`` schema and read the cleaned rows back."""
    result = source.sift(warehouse.spark, feed, brand_mapping)
    loaded_df, _ = publish_all(
        warehouse,
        {LANDED[feed]: result.cleaned, LANDED_QUARANTINE[feed]: result.rejected},
    )
    return loaded_df
