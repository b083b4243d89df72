"""Helpers for applying vectorised functions to size-bounded text batches and materializing results."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.session import materialize

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of very short texts stay bounded too.
_ROW_BYTES = 256

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches sent to Python at 8 MiB, unless the session already sets a limit."""
    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, "8m")
    return df


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy() + _ROW_BYTES
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns of the same name."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def annotate(
    docs: DataFrame,
    batch_fn: Callable[..., Mapping],
    schema_ddl: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by calling ``batch_fn(texts, *extra_cols)`` on row slices.

    ``batch_fn`` returns a mapping from column name to values. Only the texts and ``extra_cols`` are
    sent to Python. Each task has its own copy of ``batch_fn``, so it may keep state across slices.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch.field(0), slice_bytes):
                result = batch_fn(*batch[row_slice].flatten())
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(
        limit_arrow_batch_size(docs),
        annotate_batches(F.struct(sanitised_text(), *extra_cols)),
    )


def left_join_as_struct(
    docs: DataFrame, lookup_df: DataFrame, name: str, **keys: Column
) -> DataFrame:
    """Left join ``lookup_df``, adding its non-key columns as struct ``name`` (null if unmatched).

    ``keys`` maps join key columns of ``lookup_df`` to expressions over ``docs``, whose other
    columns may have any names. As in :func:`tillhouse.operators.joins.lookup_join`, Spark can still
    split skewed keys.
    """
    left_keys, right_keys = ([temp_column_name() for _ in keys] for _ in range(2))
    # Compute the join keys first, so the text is shuffled only if it is needed downstream.
    left_df = docs.withColumns(dict(zip(left_keys, keys.values())))
    right_key_cols = [
        greatest(key, lit(None)).alias(alias) for key, alias in zip(keys, right_keys)
    ]
    right_df = lookup_df.select(
        F.struct(*lookup_df.drop(*keys).columns).alias(name), *right_key_cols
    )
    conditions = [col(left) == col(right) for left, right in zip(left_keys, right_keys)]
    return left_df.join(right_df, conditions, "left").drop(*left_keys, *right_keys)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared scratch space and clean up shuffle files it no longer needs."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
