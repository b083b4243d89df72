"""Input for all queries: a folder of raw tables, each stored as ``<table>.parquet``."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, masters
from tillhouse.plans.intake import Source
from tillhouse.plans.layers import Bronze
from tillhouse.session import (
    scale_shuffle_partitions,
    materialize,
    run_together,
    new_scratch_path,
    tune_session,
)
from tillhouse.sources.feeds import (
    FEEDS,
    LANDING_FILES_SCHEMA,
    MASTER_FEEDS,
    PRODUCTS,
    Feed,
)
from tillhouse.sources.raw import read_brand_mapping, read_raw, write_raw

# The last trading day in the archive. Date-dependent queries accept an override.
AS_OF = date(2026, 4, 15)


class Archive(Bronze):
    """The archived raw feeds, with a bronze layer derived by cleaning them on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(self._clean)
        self.spark = tune_session(spark)
        self.folder = folder

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def raw(self, feed: Feed) -> DataFrame:
        return scale_shuffle_partitions(
            read_raw(self.spark, self.path(feed.raw_table), feed)
        )

    @cached_property
    def brand_mapping(self) -> DataFrame:
        return read_brand_mapping(self.spark, self.path("brand_mapping"))

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.spark.read.schema(LANDING_FILES_SCHEMA).parquet(
            self.path("landing_files")
        )

    @cached_property
    def landing_corrections(self) -> DataFrame:
        reader = self.spark.read.schema(LANDING_FILES_SCHEMA)
        return reader.parquet(self.path("landing_corrections"))

    @cached_property
    def products(self) -> DataFrame:
        """Current products, materialized as Spark cannot estimate their size after the brand join."""
        current_df = masters.current(self.records(PRODUCTS), PRODUCTS.key)
        return materialize(current_df.drop("description"), "products")

    def known_ids(self) -> dict[str, DataFrame]:
        """Return each master table's ids and their delivery times, keyed by id column name."""
        return {
            feed.key: cleaning.cast_and_filter_valid_ids(self.raw(feed), feed).select(
                feed.key, "dropped_at"
            )
            for feed in MASTER_FEEDS
        }

    def export_csv(self) -> Source:
        """Export the four raw tables as CSV to a new scratch folder, one subfolder per table."""
        source = Source(new_scratch_path(self.spark, "csv"), "export")
        exports = [
            partial(write_raw, self.raw(feed), source.path_of(feed)) for feed in FEEDS
        ]
        run_together(self.spark, exports)
        return source

    def _clean(self, feed: Feed) -> DataFrame:
        brand_mapping = self.brand_mapping if feed is PRODUCTS else None
        return cleaning.clean(self.raw(feed), feed, brand_mapping)
