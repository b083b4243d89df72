"""Stream sales file drops from an inbox directory, and replay archived sales through one."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import from_micros, to_micros
from tillhouse.session import run_together, new_scratch_path, create_literal_df
from tillhouse.sources import bulk, files, landing
from tillhouse.sources.feeds import TRANSACTIONS
from tillhouse.sources.raw import RAW_FORMATS, READ_OPTIONS, ROWS_PER_FILE, write_raw

INBOX_FORMATS = ("csv", *RAW_FORMATS)

# Cap the micro-batch size so the backlog after an outage is not processed in a single batch.
MAX_BATCH_BYTES = 64 * 2**30

_MIN_ROWS_PER_FILE = 20_000
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class DropStream(NamedTuple):
    """A sales ``stream`` and the ``raw_rows`` function that converts a micro-batch to raw rows."""

    stream: DataFrame
    raw_rows: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df

    def no_rows(self) -> DataFrame:
        """Return an empty raw DataFrame for deriving table schemas before any data arrives."""
        return create_literal_df(self.stream.sparkSession, [], TRANSACTIONS.raw_schema)


def _read_listed_files(listing: DataFrame) -> DataFrame:
    paths = [bulk.as_path(uri) for (uri,) in listing.collect()]
    records = bulk.read_files(listing.sparkSession, paths, TRANSACTIONS)
    return landing.records_to_raw_rows(records, TRANSACTIONS)


def read_drops(
    spark: SparkSession,
    inbox: str,
    file_format: str = "csv",
    max_bytes: int = MAX_BATCH_BYTES,
) -> DropStream:
    """Stream sales from the files that arrive under ``inbox``, oldest file first.

    For CSV, only file paths are streamed, so each micro-batch can parse files by their own headers.
    """
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes, maxFileAge="36500d", recursiveFileLookup=True
    )
    if file_format == "csv":
        listing = reader.load(inbox, "binaryFile", _FILE_SCHEMA)
        return DropStream(listing.select("_metadata.file_path"), _read_listed_files)
    reader = reader.options(**READ_OPTIONS[file_format])
    return DropStream(
        reader.load(inbox, RAW_FORMATS[file_format], TRANSACTIONS.raw_schema)
    )


def _write_time_slices(
    raw: DataFrame, output_dir: str, file_format: str, num_slices: int
) -> None:
    """Write rows in roughly equal-sized ``dropped_at`` slices, each targeting one file per core.

    Each slice is filtered and written as it is read. A single partitioned write would first buffer
    and sort all the rows in each task.
    """
    drop_time = to_micros(col("dropped_at"))
    quantiles = percentile_approx(
        drop_time, [(n + 1) / num_slices for n in range(num_slices)], 100
    )
    row_count, bounds = raw.agg(count("*"), coalesce(quantiles, array())).first()
    rows_per_core = row_count // (
        num_slices * raw.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = min(max(rows_per_core, _MIN_ROWS_PER_FILE), ROWS_PER_FILE)

    def write_slice(index: int) -> None:
        slice_df = raw.where(col("dropped_at") <= from_micros(lit(bounds[index])))
        if index:
            slice_df = slice_df.where(
                col("dropped_at") > from_micros(lit(bounds[index - 1]))
            )
        write_raw(
            slice_df,
            f"{output_dir}/stretch={index}",
            file_format,
            rows_per_file=rows_per_file,
        )

    run_together(
        raw.sparkSession, [partial(write_slice, bounds.index(b)) for b in set(bounds)]
    )


def replay(
    raw: DataFrame,
    start_job: Callable[[DropStream], StreamingQuery],
    file_format: str = "parquet",
    num_batches: int = 3,
) -> None:
    """Replay archived sales through a streaming job in ``dropped_at`` order, e.g. for a backfill.

    Time slices are moved into a new inbox one at a time. After each, the job is started from its
    checkpoint and runs until it has processed all available data.
    """
    spark = raw.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    _write_time_slices(raw, f"{replay_dir}/waiting", file_format, num_batches)
    files.make_folder(spark, f"{replay_dir}/inbox")
    for index in range(num_batches):
        if files.exists(spark, staged_dir := f"{replay_dir}/waiting/stretch={index}"):
            files.move(spark, staged_dir, f"{replay_dir}/inbox/stretch-{index}")
        start_job(
            read_drops(spark, f"{replay_dir}/inbox", file_format)
        ).awaitTermination()
