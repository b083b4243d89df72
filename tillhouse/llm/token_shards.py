"""A corpus as one stream of token ids, stored in grammar-compressed shards with random access.

The output is two Parquet tables, so Spark's commit protocol protects writes on any file system:

``shards``
    One row per sequence of whole documents: ``shard`` (increasing in stream order), ``n_tokens``,
    ``doc_ids``, ``doc_lengths``, and the fields of its :class:`~tillhouse.llm.grammar.Grammar`.
    The grammar arrays are stored as byte planes: the lowest byte of every 32-bit integer, then the
    second byte of each, and so on, so that Zstandard compresses the high bytes well.
``index``
    The ``start`` and ``end`` token offsets of each ``shard`` in the stream. It is written last, so
    its presence marks the output as complete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, octet_length, xxhash64

from tillhouse.llm.batches import limit_arrow_batch_size, slice_by_bytes, sanitised_text
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.grammar import Grammar, compress
from tillhouse.llm.words import sizes_to_offsets, to_list_array
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_total

SHARD_TEXT_BYTES = 3 << 20

# Larger tasks get more reuse from the words they have already tokenized.
TASK_TEXT_BYTES = 160 << 20

_GRAMMAR_ARRAY_FIELDS = Grammar._fields[1:]
_SHARD_COLUMNS = (
    "shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
)
_SHARD_COLUMNS += "terminals long, " + ", ".join(
    f"{name} binary" for name in _GRAMMAR_ARRAY_FIELDS
)

# Rows are large. Small row groups bound a reader's memory and let it skip to a shard.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.copy().tobytes()


def _from_byte_planes(planes: pa.BinaryScalar) -> np.ndarray:
    by_plane = np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1)
    return np.stack(by_plane, axis=1).view("<i4").ravel()


def _encode_shards(
    tokenizer: ByteBpe, end_id: int, text_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], text_bytes):
            encoded = tokenizer.encode(batch["text"][rows])
            bounds = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id)
            grammar = compress(ids, int(ids.max()) + 1)
            yield pa.record_batch(
                {
                    "shard": [next(shard_ids)],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array([0, len(encoded)], batch["doc_id"][rows]),
                    "doc_lengths": [np.diff(bounds).astype(np.int64) + 1],
                    "terminals": [grammar.terminals],
                    **{
                        name: [_to_byte_planes(getattr(grammar, name))]
                        for name in _GRAMMAR_ARRAY_FIELDS
                    },
                }
            )


def write_token_shards(
    docs: DataFrame,
    tokenizer: ByteBpe,
    path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Write each text's token ids followed by ``end_id`` to a new ``path``, in ``doc_id`` order.

    An empty or null text produces only ``end_id``. Rows with a null id come first, and rows with
    duplicate ids are all written, ordered by text hash. A document is never split across shards.
    An empty table produces a directory with no shards, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitised_text().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(
        total_bytes // TASK_TEXT_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    encode_partition = partial(_encode_shards, tokenizer, end_id, shard_text_bytes)
    shards = limit_arrow_batch_size(sorted_texts).mapInArrow(
        encode_partition, _SHARD_COLUMNS
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

    sizes = spark.read.parquet(f"{path}/shards").select("shard", "n_tokens")
    index = with_running_total(sizes, ["shard"], col("n_tokens"), "end")
    index.selectExpr("shard", "end - n_tokens AS start", "end").write.parquet(
        f"{path}/index"
    )


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for row in batch.to_struct_array():
            arrays = (_from_byte_planes(row[name]) for name in _GRAMMAR_ARRAY_FIELDS)
            yield row, Grammar(row["terminals"].as_py(), *arrays)


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * bounds.astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shard_grammars(batches):
        bounds = sizes_to_offsets(shard["doc_lengths"].values.to_numpy())
        yield pa.record_batch(
            {
                "doc_id": shard["doc_ids"].values,
                "start": shard["start"].as_py() + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": _to_binary_array(grammar.expand(), bounds),
            }
        )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every document as ``doc_id``, ``start`` (its stream offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary, packed as little-endian unsigned 32-bit integers, and includes the end id.
    """
    shards, index = (
        spark.read.parquet(f"{path}/{table}") for table in ("shards", "index")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return lookup_join(shards, index, "shard").mapInArrow(_decode_documents, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)``, as ``start`` and ``ids`` per overlapping shard.

    Only those shards are read, and within them only the symbols that cover the range are expanded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            shard_start = shard["start"].as_py()
            ids = grammar.expand(max(start - shard_start, 0), stop - shard_start)
            bounds = np.array([0, len(ids)])
            yield pa.record_batch(
                {
                    "start": [max(start, shard_start)],
                    "ids": _to_binary_array(ids, bounds),
                }
            )

    overlaps = greatest("start", lit(start)) < least("end", lit(stop))
    index = spark.read.parquet(f"{path}/index").where(overlaps)
    min_shard, max_shard = index.agg(F.min("shard"), F.max("shard")).first()
    shards = spark.read.parquet(f"{path}/shards").where(
        col("shard").between(min_shard, max_shard)
    )
    shards = lookup_join(shards.drop("doc_ids", "doc_lengths"), index, "shard")
    return shards.mapInArrow(decode_range, "start long, ids binary")
