"""SentencePiece encoding with a broadcast lookup table of distinct words, and decoding.

SentencePiece replaces each space with a word boundary marker. If no piece has a marker after
another character, no piece spans two words, so each distinct word only needs to be segmented once.

Spark finds the distinct words in the corpus and segments the recurring ones into a lookup table of
bounded size. The table is broadcast, and each task joins its token ids back to the texts by
position. Words missing from the table are segmented within the task. Only distinct words are ever
shuffled.
"""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    annotate,
    limit_arrow_batch_size,
    stored,
    slice_by_bytes,
    sanitised_text,
)
from tillhouse.llm.chunks import TABLE_SCHEMA, Chunks, ChunkCache, to_id_list_array
from tillhouse.llm.words import to_list_array, from_utf8_buffers, to_utf8_buffers

TABLE_BYTES = 12 << 20

_WORD_BOUNDARY_MARKER = "▁"

# Bytes of text processed at once. Token ids take several times the memory of their text.
_COUNTING_BYTES = 10 << 20
_ENCODING_BYTES = _COUNTING_BYTES // 3

# Overhead counted per lookup table row, in addition to the word itself.
_ROW_BYTES = 4


class PieceModel:
    """A SentencePiece model that is read on the driver and serialised to the executors."""

    def __init__(self, path: str | Path):
        self._proto = Path(path).read_bytes()
        self.splits_at_markers = self._splits_at_markers()

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "processor"
        }

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    def _splits_at_markers(self) -> bool:
        """Check that normalisation only marks spaces and the start, and no piece spans a marker."""
        probe = "  A\tb ﬁ\u200b\ne\u0301 "
        only_adds_markers = self.processor.normalize(
            probe
        ) == _WORD_BOUNDARY_MARKER + probe.replace(" ", _WORD_BOUNDARY_MARKER)
        pieces = map(self.processor.id_to_piece, range(self.processor.vocab_size()))
        return only_adds_markers and not any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in pieces
        )

    def chunks(self, texts: pa.Array) -> Chunks:
        """Split texts at the first space after each word. Segmenting a chunk restores its marker.

        A space at the end of the text stays with the last word, since an empty chunk gets no
        marker. If the model's pieces can span markers, each text is a single chunk.
        """
        data, offsets = to_utf8_buffers(texts)
        is_marker = data == ord(" ")
        is_split = is_marker & self.splits_at_markers
        first, second, third = _WORD_BOUNDARY_MARKER.encode()
        is_marker[2:] |= (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_split[1:] &= ~is_marker[:-1]
        non_empty = np.flatnonzero(np.diff(offsets))
        is_split[offsets[non_empty]] = is_split[offsets[non_empty + 1] - 1] = False

        splits = np.flatnonzero(is_split)
        splits_before = np.searchsorted(splits, offsets)
        chunk_offsets = np.insert(
            splits - np.arange(len(splits)), splits_before, offsets - splits_before
        )
        return Chunks(
            from_utf8_buffers(data[~is_split], chunk_offsets),
            splits_before + np.arange(len(offsets)),
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        return to_id_list_array(
            self.processor.encode(chunks.to_pylist(), num_threads=1)
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        return [
            self.processor.decode(row.values.to_numpy()) if row.is_valid else None
            for row in ids
        ]


def build_chunk_table(
    docs: DataFrame, model: PieceModel, max_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return ``chunk`` and ``ids`` for the most common words, up to ``max_bytes`` of words.

    A word has at most one id per byte plus one for its marker, so the ids are bounded as well.
    """

    def extract_distinct_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _COUNTING_BYTES):
                yield pa.record_batch(
                    {"text": model.chunks(batch["text"][rows]).values.unique()}
                )

    def segment_chunks(chunks: pa.Array) -> dict:
        return {"ids": model.segment(chunks)}

    texts = limit_arrow_batch_size(docs.select(sanitised_text().alias("text")))
    chunk_counts = (
        texts.mapInArrow(extract_distinct_chunks, "text string").groupBy("text").count()
    )
    # Bucket the counts on a log scale, so any corpus has only a few hundred frequency buckets.
    recurring = chunk_counts.where("count > 1").selectExpr(
        "text", "floor(8 * log2(count)) AS spread"
    )
    recurring = stored(recurring, "recurring-words")
    bucket_sizes = recurring.groupBy("spread").agg(
        F.sum(octet_length("text") + _ROW_BYTES)
    )
    cutoff_bucket, remaining_bytes = 0, max_bytes
    for bucket, size in sorted(bucket_sizes.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - size) < 0:
            cutoff_bucket = bucket
            break
    table = annotate(
        recurring.where(col("spread") > cutoff_bucket), segment_chunks, "ids array<int>"
    )
    return table.select(col("text").alias("chunk"), "ids")


class _Encoder:
    """Encodes the batch slices of one task using the broadcast lookup table."""

    def __init__(
        self, model: PieceModel, shared: Broadcast, add_end: bool, round_trip: bool
    ):
        self._model, self._shared = model, shared
        self._add_end = add_end
        self._round_trip = round_trip

    @cached_property
    def _table(self) -> ChunkCache:
        return ChunkCache(self._model.segment, self._shared.value)

    def __call__(self, texts: pa.Array) -> dict:
        ids = self._table.encode(self._model.chunks(texts))
        if self._add_end:
            offsets = ids.offsets.to_numpy()
            ids_with_eos = np.insert(
                ids.values.to_numpy(), offsets[1:], self._model.processor.eos_id()
            )
            ids = to_list_array(offsets + np.arange(len(offsets)), ids_with_eos)
        return {
            "ids": ids,
            "decoded": self._model.decode(ids) if self._round_trip else None,
        }


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    add_end: bool = True,
    round_trip: bool = False,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Add an ``ids`` column identical to the sentencepiece library's encoding without sampling.

    ``add_end`` appends the EOS id, so an empty text encodes to just that id. ``round_trip`` also
    adds the ``decoded`` column of :func:`decode_pieces` in the same pass. ``table_bytes`` never
    affects the result. See :mod:`tillhouse.llm` for the handling of null texts, duplicate rows,
    empty tables and other columns.
    """
    table = build_chunk_table(docs, model, table_bytes).toArrow().cast(TABLE_SCHEMA)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        table.combine_chunks().to_batches()
    )
    output_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    encoder = _Encoder(model, broadcast_table, add_end, round_trip)
    return annotate(docs, encoder, output_schema, slice_bytes=_ENCODING_BYTES)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, which is null where ``ids`` is null."""

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.array(model.decode(ids), pa.string())

    return encoded.withColumn("decoded", decode_ids(col("ids").cast("array<int>")))
