"""Legacy nightly job: write the customer layer, then the store KPIs, as plain Parquet folders."""

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators import legacy
from tillhouse.plans.intake import MALFORMED, Source
from tillhouse.plans.layers import Bronze
from tillhouse.plans.retries import Retry
from tillhouse.session import materialize, run_together, create_literal_df
from tillhouse.sources import files, landing
from tillhouse.sources.feeds import FEEDS, PRODUCTS, STORES, TRANSACTIONS, Feed
from tillhouse.sources.raw import read_typed
from tillhouse.sources.warehouse import add_audit_timestamps

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
SUMMARY_SCHEMA = "output_name string, layer string, row_count bigint, file_count bigint, is_valid boolean"


class MissingOutputError(RuntimeError):
    """Raised when a gold folder contains no data files after the run."""


@dataclass(frozen=True)
class OutputSpec:
    """A Parquet output of the job, written to ``<output_path>/<layer>/<folder>``."""

    name: str
    layer: str
    folder: str
    build: Callable[[Bronze, date], DataFrame]
    stamps: tuple[str, ...] = ("calculated_at",)

    def path(self, output_path: str) -> str:
        return f"{output_path}/{self.layer}/{self.folder}"


CUSTOMER = OutputSpec(
    "legacy_silver_customer",
    "silver",
    "customer_silver",
    lambda data, as_of: legacy.build_customer_table(
        data.lines, data.clients, data.stores, as_of
    ),
    stamps=("created_at", "updated_at"),
)
BASKET_ANALYSIS = OutputSpec(
    "legacy_basket_analysis",
    "gold",
    "basket_analysis_per_store",
    lambda data, _: legacy.build_basket_analysis(data.lines, data.stores),
)
PRODUCT_TREND = OutputSpec(
    "legacy_product_trend",
    "gold",
    "product_trend_per_store",
    lambda data, as_of: legacy.build_product_trend(
        data.lines, data.products, data.stores, as_of
    ),
)
STORE_CLIENTS = OutputSpec(
    "legacy_store_clients",
    "gold",
    "nb_clients_per_store",
    lambda data, _: legacy.build_store_clients(data.lines, data.stores),
)
LAYERS = {
    "silver": (CUSTOMER,),
    "gold": (BASKET_ANALYSIS, PRODUCT_TREND, STORE_CLIENTS),
}
LAYER_FEEDS = {"silver": FEEDS, "gold": (TRANSACTIONS, STORES, PRODUCTS)}


def build_uncleaned_bronze(raw: Callable[[Feed], DataFrame]) -> Bronze:
    """Build a substitute bronze layer from uncleaned feeds parsed with the legacy rules."""
    return Bronze(lambda feed: legacy.parse_uncleaned_records(raw(feed), feed))


def _replace_folder(rows: DataFrame, folder: str) -> None:
    """Write to a staging folder, then swap it in. The previous files are moved to ``_replaced``."""
    spark, (parent, _, name) = rows.sparkSession, folder.rpartition("/")
    attempt_id = f"{name}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{parent}/_{attempt_id}")
    if files.exists(spark, folder):
        files.move(spark, folder, f"{parent}/_replaced/{attempt_id}")
    files.move(spark, f"{parent}/_{attempt_id}", folder)


def _read_feed(
    spark: SparkSession, source: Source, feed: Feed, output_path: str
) -> DataFrame:
    """Read a feed as typed rows, writing malformed ones to ``<output_path>/quarantine/<entity>``.

    Text is parsed once into scratch storage. Parquet with the expected schema is read in place.
    """
    records = source.parsed(spark, feed)
    folder = f"{output_path}/quarantine/{feed.entity}"
    malformed_df = records.where(col("is_malformed") & (col("reason") == MALFORMED))
    if count := malformed_df.count():
        log.warning(
            "%d malformed %s records are set aside in %s", count, feed.entity, folder
        )
    if count or files.exists(spark, folder):
        _replace_folder(
            malformed_df.select("drop_id", "line_no", "record", "reason"), folder
        )
    if source.file_format == "parquet":
        source_df = read_typed(spark, source.path_of(feed), feed, keep_types=True)
        if feed.columns.items() <= set(source_df.dtypes):
            return legacy.parse_uncleaned_records(source_df, feed)
    typed_df = legacy.parse_uncleaned_records(
        landing.filter_well_formed(records, feed), feed
    )
    return materialize(typed_df, feed.entity)


def write_output(
    output: OutputSpec, data: Bronze, output_path: str, as_of: date
) -> DataFrame:
    """Overwrite an output's folder, log its row count and a preview, and read it back."""
    df = add_audit_timestamps(output.build(data, as_of), *output.stamps)
    observation = Observation()
    _replace_folder(
        df.observe(observation, F.count("*").alias("rows")), output.path(output_path)
    )
    log.info("%s has %d rows", output.name, observation.get["rows"])
    output_df = df.sparkSession.read.schema(df.schema).parquet(output.path(output_path))
    if log.isEnabledFor(logging.INFO):
        preview = "\n".join(str(row.asDict()) for row in output_df.take(PREVIEW_ROWS))
        log.info("%s starts with:\n%s", output.name, preview)
    return output_df.drop(*output.stamps)


def validate_outputs(
    spark: SparkSession, output_path: str, outputs: Iterable[OutputSpec]
) -> DataFrame:
    """Return row and data file counts per output. Raise if a gold folder has no data files."""
    summary = []
    for output in outputs:
        folder = output.path(output_path)
        file_count = len(files.list_names(spark, folder))
        if output.layer == "gold" and not file_count:
            raise MissingOutputError(f"{output.name} has no data file in {folder}")
        row_count = spark.read.parquet(folder).count() if file_count else 0
        summary.append(
            (output.name, output.layer, row_count, file_count, file_count > 0)
        )
    return create_literal_df(spark, summary, SUMMARY_SCHEMA)


def run_legacy_job(
    spark: SparkSession,
    source: Source,
    output_path: str,
    as_of: date,
    skip_silver: bool = False,
    skip_gold: bool = False,
    retry: Retry = Retry(),
) -> DataFrame:
    """Build the selected layers from the source files and validate their outputs."""
    skipped = {"silver": skip_silver, "gold": skip_gold}
    layers = {layer: outputs for layer, outputs in LAYERS.items() if not skipped[layer]}

    def read_sources() -> Bronze:
        feeds = [
            feed
            for feed in FEEDS
            if any(feed in LAYER_FEEDS[layer] for layer in layers)
        ]
        reads = [
            partial(_read_feed, spark, source, feed, output_path) for feed in feeds
        ]
        return Bronze(dict(zip(feeds, run_together(spark, reads))).get)

    data = retry.run("sources", read_sources)
    for layer, outputs in layers.items():
        writes = [
            partial(write_output, output, data, output_path, as_of)
            for output in outputs
        ]
        retry.run(layer, partial(run_together, spark, writes))
    return validate_outputs(spark, output_path, chain(*layers.values()))
