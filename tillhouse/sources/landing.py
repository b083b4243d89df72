"""Read small, manually uploaded CSV files, each according to its own header.

Spark's CSV source applies one header to a whole folder and cannot distinguish a short record from
one with trailing empty fields. These files have varying columns, so each is read as one string
(``csv_text``) and parsed into RFC 4180 records and fields with Spark's regex functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    try_element_at,
    when,
)

from tillhouse.functions.parsing import prevent_filter_pushdown, spelling
from tillhouse.sources import deliveries
from tillhouse.sources.feeds import FEEDS, Feed

BYTE_ORDER_MARK = "\ufeff"
RECORDS_PER_BLOCK = 1000

# Stop Hadoop from writing a checksum sidecar for each file on local or mounted disks.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# A quote that does not enclose a whole field is treated as a literal, so a stray quote cannot
# consume subsequent records. Possessive quantifiers prevent stack overflows on long fields.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf"(?:{QUOTED_FIELD_PATTERN}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
RECORD_PATTERN = (
    rf"(?!\r?\n|\z|\A{BYTE_ORDER_MARK}){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
)


def write_landing_files(landing_files: DataFrame, feed: Feed, folder: str) -> None:
    """Write a feed's landing files to a new folder, one file per drop partition."""
    feed_files = landing_files.where(col("entity") == feed.entity)
    # File creation dominates the cost of small writes, so balance tasks by file count, not size.
    repartitioned = feed_files.repartition(
        feed_files.sparkSession.sparkContext.defaultParallelism, "drop_id"
    )
    writer = repartitioned.select(
        deliveries.build_drop_partition_column(), "csv_text"
    ).write
    writer.options(**_WITHOUT_CHECKSUM_FILES).partitionBy(deliveries.DROP_FOLDER).text(
        folder
    )


def read_files(spark: SparkSession, paths: list[str], feed: Feed) -> DataFrame:
    """Read whole files and parse them with :func:`read_records`. Each file must fit in memory."""
    landing_files = spark.read.text(
        paths, wholetext=True, recursiveFileLookup=True
    ).select(
        deliveries.drop_id(),
        deliveries.dropped_at(),
        lit(feed.entity).alias("entity"),
        col("value").alias("csv_text"),
    )
    return read_records(landing_files, feed)


def _unquote_field(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z")
    return when(is_quoted, unescaped).otherwise(field)


def _fields(record: Column) -> Column:
    """Split a record into field values. Most records have no quotes and only need a comma split."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({FIELD_PATTERN})"), 1
    )
    unquoted = transform(raw_fields, _unquote_field)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def parse_header_names(record: Column) -> Column:
    """Parse a header into column names, normalized for comparison."""
    return transform(_fields(record), spelling)


def _split_files(landing_files: DataFrame) -> DataFrame:
    """Replace each file's ``csv_text`` with its ``header`` names and data ``records``."""
    records = col("records")
    header_names = parse_header_names(get(records, 0))
    return (
        landing_files.withColumn(
            "records", regexp_extract_all("csv_text", lit(RECORD_PATTERN), 0)
        )
        .withColumn("header", coalesce(header_names, array()))
        .withColumn("records", F.slice(records, 2, size(records)))
        .drop("csv_text")
    )


def read_records(landing_files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record in a feed's files, with the feed's columns as strings.

    Empty fields and columns missing from a file (``absent_columns``) are null. A record whose field
    count differs from its header is flagged ``is_malformed``, and only its raw text, ``record``, is
    reliable. Records are repartitioned in blocks so that one large file does not cause skew.
    """
    records = (
        _split_files(landing_files.where(col("entity") == feed.entity))
        .withColumns(layout(feed))
        .select("*", posexplode("records").alias("index", "record"))
        .repartition("drop_id", expr(f"index div {RECORDS_PER_BLOCK}"))
        .withColumn("line_no", (col("index") + 1).cast("bigint"))
    )
    return parse_records(records, feed)


def layout(feed: Feed) -> dict[str, Column]:
    """Derive the feed's column positions, missing columns and field count from ``header``."""
    expected = lit(list(feed.columns))
    return {
        "positions": transform(expected, lambda name: array_position("header", name)),
        "absent_columns": array_except(expected, "header"),
        "width": size("header"),
    }


def parse_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse each numbered ``record`` into columns using its file's :func:`layout`."""

    def get_field(index: int) -> Column:
        return expr(f"nullif(get(fields, int(positions[{index}]) - 1), '')")

    parsed = records.withColumn("fields", _fields(col("record"))).select(
        *(get_field(index).alias(name) for index, name in enumerate(feed.columns)),
        "drop_id",
        "line_no",
        "dropped_at",
        "absent_columns",
        (size("fields") != col("width")).alias("is_malformed"),
        "record",
    )
    return prevent_filter_pushdown(parsed)


def raw_rows_to_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Convert raw table rows to the :func:`read_records` schema, marking all as well-formed."""
    return raw.selectExpr(
        *feed.columns,
        "drop_id",
        "line_no" if "line_no" in raw.columns else "bigint(NULL) AS line_no",
        "dropped_at",
        "CAST(array() AS array<string>) AS absent_columns",
        "false AS is_malformed",
        "string(NULL) AS record",
    )


def filter_well_formed(records: DataFrame, feed: Feed) -> DataFrame:
    """Return well-formed records as raw rows. The caller must handle malformed records."""
    return records.where(~col("is_malformed")).select(*feed.raw_schema.names)


def records_to_raw_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Convert all records to raw rows.

    A malformed record's full text goes in the id column so that it is rejected downstream.
    """
    column_exprs = {
        name: when(~col("is_malformed"), col(name)) for name in feed.columns
    }
    column_exprs[feed.id_column] = column_exprs[feed.id_column].otherwise(col("record"))
    return records.withColumns(column_exprs).select(*feed.raw_schema.names)


def detect_header_drift(landing_files: DataFrame) -> DataFrame:
    """Report missing, unknown and reordered columns and the malformed record count per file."""
    columns_by_entity = map_from_arrays(
        lit([feed.entity for feed in FEEDS]),
        lit([list(feed.columns) for feed in FEEDS]),
    )
    expected = coalesce(try_element_at(columns_by_entity, col("entity")), array())
    header = col("header")
    unknown_cols = F.filter(header, lambda name: ~array_contains(expected, name))
    malformed = F.filter(
        "records", lambda record: size(_fields(record)) != size(header)
    )
    # array_intersect preserves the order of its first argument.
    is_reordered = array_intersect(header, expected) != array_intersect(
        expected, header
    )
    return _split_files(landing_files).select(
        "drop_id",
        "entity",
        array_join(array_except(expected, header), ",").alias("missing_columns"),
        array_join(unknown_cols, ",").alias("unknown_columns"),
        is_reordered.alias("is_reordered"),
        size("records").cast("bigint").alias("record_count"),
        size(malformed).cast("bigint").alias("malformed_count"),
    )
