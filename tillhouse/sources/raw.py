"""Read and write raw tables, including delivery columns, as Parquet or a lossless CSV "export"."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import FractionalType, TimestampNTZType, TimestampType

from tillhouse.sources import deliveries, files
from tillhouse.sources.feeds import BRAND_MAPPING_SCHEMA, Feed

RAW_FORMATS = {"export": "csv", "parquet": "parquet"}

# Quoted fields may span lines, so CSV files are not splittable and must be kept small.
ROWS_PER_FILE = 1_000_000

# Escape quotes only by doubling them. By default, backslash and NUL are also special characters.
STANDARD_CSV = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

_CSV_DIALECT = {
    **STANDARD_CSV,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null by default,
# so nullValue is set to a sentinel that never appears in the data.
READ_OPTIONS = {
    "export": {
        **_CSV_DIALECT,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "parquet": {},
}
WRITE_OPTIONS = {
    "export": {**_CSV_DIALECT, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    "parquet": {},
}


def read_raw(
    spark: SparkSession, path: str | list[str], feed: Feed, file_format: str = "parquet"
) -> DataFrame:
    """Read a raw table from a file, folder or glob.

    A CSV header that differs from the schema fails the read instead of shifting values between
    columns. Use :mod:`tillhouse.sources.bulk` for files with header drift.
    """
    reader = spark.read.format(RAW_FORMATS[file_format]).options(
        **READ_OPTIONS[file_format]
    )
    return reader.schema(feed.raw_schema).load(path)


def read_typed(
    spark: SparkSession, path: str, feed: Feed, keep_types: bool = False
) -> DataFrame:
    """Read Parquet and conform it to a feed's raw schema, regardless of column types or order.

    Missing feed columns are null, and missing delivery columns are derived from file metadata.
    Whole-number floats in integer columns become integers, and timestamps in date columns become
    dates. With ``keep_types``, columns that already have their target type are not cast to string.
    """
    source_df = spark.read.option("mergeSchema", True).parquet(
        *files.expand_glob(spark, path)
    )
    source_types = {field.name.lower(): field.dataType for field in source_df.schema}
    delivery_defaults = {
        "drop_id": deliveries.drop_id(),
        "line_no": col("_metadata.row_index") + 1,
        "dropped_at": deliveries.dropped_at(),
    }

    def resolve_column(name: str) -> Column:
        if name not in source_types:
            return delivery_defaults.get(name, lit(None))
        column = col(name)
        target_type = feed.columns.get(name)
        if target_type in ("int", "bigint") and isinstance(
            source_types[name], FractionalType
        ):
            as_int = column.try_cast("bigint")
            return when(column == as_int, as_int.cast("string")).otherwise(
                column.cast("string")
            )
        if target_type == "date" and isinstance(
            source_types[name], TimestampType | TimestampNTZType
        ):
            return column.cast("date")
        return column

    output_types = {field.name: field.dataType for field in feed.raw_schema}
    if keep_types:
        name_type_pairs = {
            (name, dtype.simpleString()) for name, dtype in source_types.items()
        }
        output_types.update(name_type_pairs & feed.columns.items())
    return source_df.select(
        *(
            resolve_column(name).cast(dtype).alias(name)
            for name, dtype in output_types.items()
        )
    )


def write_raw(
    raw: DataFrame,
    folder: str,
    file_format: str = "export",
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write a raw table to a new folder in a format that round-trips losslessly."""
    writer = raw.write.format(RAW_FORMATS[file_format]).options(
        **WRITE_OPTIONS[file_format]
    )
    writer.save(folder, maxRecordsPerFile=rows_per_file)


def read_brand_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read the alias-to-canonical brand lookup, as CSV for ``.csv`` paths and Parquet otherwise."""
    reader = spark.read.schema(BRAND_MAPPING_SCHEMA)
    if path.lower().endswith(".csv"):
        return reader.csv(path, **STANDARD_CSV, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)
