"""Derive delivery columns from file metadata for CSV files whose records do not include them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, regexp_extract, xxhash64

from tillhouse.functions.dates import from_micros, to_micros

DROP_FOLDER = "drop"

_DROP_FOLDER_PATTERN = rf"/{DROP_FOLDER}=(-?\d+)_(-?\d+)/[^/]*\z"
_NUMBERED_FILE_PATTERN = r"_(\d+)\.[^.]*\z"


def _extract_number(column: str, pattern: str, group: int) -> Column:
    return regexp_extract(column, pattern, group).try_cast("bigint")


def build_drop_partition_column() -> Column:
    """Build a partition column that encodes ``drop_id`` and ``dropped_at`` in the file path.

    This is needed because Spark chooses the file names and copying a file loses its timestamp.
    """
    return concat_ws("_", "drop_id", to_micros(col("dropped_at"))).alias(DROP_FOLDER)


def is_in_drop_folder(path_col: str) -> Column:
    """Check whether the file in ``path_col`` is in a :func:`build_drop_partition_column` folder."""
    return col(path_col).rlike(_DROP_FOLDER_PATTERN)


def drop_id() -> Column:
    """From the :func:`drop_folder`, the end of the name (``sales_4711.csv``), or a path hash."""
    return coalesce(
        _extract_number("_metadata.file_path", _DROP_FOLDER_PATTERN, 1),
        _extract_number("_metadata.file_name", _NUMBERED_FILE_PATTERN, 1),
        xxhash64("_metadata.file_path"),
    ).alias("drop_id")


def dropped_at() -> Column:
    """Derive the delivery time from the drop partition, or else the file's modification time."""
    return coalesce(
        from_micros(_extract_number("_metadata.file_path", _DROP_FOLDER_PATTERN, 2)),
        col("_metadata.file_modification_time").cast("timestamp_ntz"),
    ).alias("dropped_at")
