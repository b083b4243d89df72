"""Read a feed's CSV files, which may vary in size and header.

A first pass over the lines finds each file's header and detects unclosed quotes. Files are then
grouped by read strategy, and the results are unioned by column name:

- Raw table exports are read back losslessly, including their delivery columns.
- Small files, whose headers may all differ, share one scan in :mod:`tillhouse.sources.landing`.
- Large files with a stray quote or a quoted line break are parsed in parallel by
  :mod:`tillhouse.sources.blocks`, using the same rules as small files.
- Other large files use Spark's CSV source, with one scan per header. They are split across tasks
  and never held in memory. That source skips whitespace-only lines, so the few files that contain
  them are scanned again to recover those lines.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_list,
    collect_set,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.operators.joins import union_all
from tillhouse.session import create_literal_df
from tillhouse.sources import blocks, deliveries, files, landing
from tillhouse.sources.feeds import Feed
from tillhouse.sources.raw import STANDARD_CSV, read_raw

SMALL_FILE_BYTES = 4 * 2**20

_MALFORMED = "_malformed"

_SOUND_FIELD = rf'(?:{landing.QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
_SOUND_LINE = rf"\A{_SOUND_FIELD}(?:,{_SOUND_FIELD})*+\z"


def as_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a decoded, glob-escaped path for its readers."""
    return files.escape_glob(unquote(uri))


def _is_blank(line: Column) -> Column:
    """Check whether a line is non-empty and contains only spaces and control characters."""
    return (line < "!") & line.rlike(r"\A[\x00- ]+\z")


def _group_files_by_layout(
    spark: SparkSession, paths: Sequence[str], feed: Feed
) -> list:
    """Group files with a header by read strategy. Collects their URIs, not their contents."""
    lines = spark.read.text(list(paths), recursiveFileLookup=True)
    line = col("value")
    is_header_candidate = (
        (col("_metadata.file_block_start") == 0) & (line != "") & ~_is_blank(line)
    )
    has_unclosed_quote = line.contains('"') & ~line.rlike(_SOUND_LINE)
    # Including collect_set makes Spark use hash-based rather than sort-based aggregation.
    file_profiles = lines.groupBy("_metadata.file_path", "_metadata.file_size").agg(
        first(when(is_header_candidate, line), ignorenulls=True).alias("header"),
        array_max(collect_set(has_unclosed_quote)).alias("has_open_quotes"),
        bool_or(_is_blank(line)).alias("has_blank_lines"),
    )
    is_export = col("header") == ",".join(feed.raw_schema.names)
    kind = (
        when(is_export & ~deliveries.is_in_drop_folder("file_path"), "export")
        .when(col("file_size") <= SMALL_FILE_BYTES, "small")
        .when(col("has_open_quotes"), "with_open_quotes")
        .when(col("has_blank_lines"), "with_blank_lines")
        .otherwise("splittable")
    )
    grouped = file_profiles.groupBy(
        kind.alias("kind"), when(kind != "small", col("header"))
    )
    return (
        grouped.agg(collect_list("file_path").alias("uris"))
        .select("kind", "uris")
        .collect()
    )


def _read_large_files(
    spark: SparkSession, paths: list[str], feed: Feed, kind: str
) -> DataFrame:
    """Read files that share a header and a ``kind`` with Spark's CSV source.

    ``line_no`` increases within a file but is not consecutive. It is null for the blank lines
    recovered by the second scan.
    """
    header = spark.read.csv(paths[0], **{**STANDARD_CSV, "header": False}).first()
    header_names = [(name or "").strip(" ").lower() for name in header]
    missing_cols = [name for name in feed.columns if name not in header_names]
    csv_cols = [*(f"_{position}" for position in range(len(header_names))), _MALFORMED]
    csv_df = (
        spark.read.schema(
            StructType([StructField(name, StringType()) for name in csv_cols])
        )
        # Disable column pruning so the parser detects records with too many or too few fields.
        .options(**STANDARD_CSV, columnPruning=False).csv(
            paths, columnNameOfCorruptRecord=_MALFORMED
        )
    )
    null_string = lit(None).cast("string")

    def get_field(name: str) -> Column:
        return (
            null_string
            if name in missing_cols
            else col(csv_cols[header_names.index(name)])
        )

    def to_records(df: DataFrame, line_no: Column) -> DataFrame:
        return df.select(
            *(get_field(name).alias(name) for name in feed.columns),
            deliveries.drop_id(),
            line_no.cast("bigint").alias("line_no"),
            deliveries.dropped_at(),
            lit(missing_cols).cast("array<string>").alias("absent_columns"),
            isnotnull(_MALFORMED).alias("is_malformed"),
            col(_MALFORMED).alias("record"),
        )

    records = to_records(csv_df, monotonically_increasing_id() + 1)
    if kind != "with_blank_lines":
        return records
    # A blank line parses as one field, so it is malformed unless the header has a single column.
    target_col = _MALFORMED if len(header_names) > 1 else csv_cols[0]
    blank_lines = spark.read.text(paths).where(_is_blank(col("value")))
    blank_lines = blank_lines.withColumns(
        {**dict.fromkeys(csv_cols, null_string), target_col: col("value")}
    )
    return records.union(to_records(blank_lines, lit(None)))


def read_files(spark: SparkSession, paths: Sequence[str], feed: Feed) -> DataFrame:
    """Read files and folders into the record schema used by :mod:`tillhouse.sources.landing`."""

    def read_group(kind: str, uris: list[str]) -> DataFrame:
        group_paths = sorted(map(as_path, uris))
        if kind == "export":
            return landing.raw_rows_to_records(
                read_raw(spark, group_paths, feed, "export"), feed
            )
        if kind == "small":
            return landing.read_files(spark, group_paths, feed)
        if kind == "with_open_quotes":
            return blocks.read_files(spark, group_paths, feed)
        return _read_large_files(spark, group_paths, feed, kind)

    dfs = (
        [read_group(*group) for group in _group_files_by_layout(spark, paths, feed)]
        if paths
        else []
    )
    return union_all(
        dfs
        or [
            landing.raw_rows_to_records(
                create_literal_df(spark, [], feed.raw_schema), feed
            )
        ]
    )


def read_records(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read records from a file, folder or glob. Columns are matched by name and kept as strings."""
    return read_files(spark, files.expand_glob(spark, path), feed)
