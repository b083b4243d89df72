"""Tokenization backed by a cache of distinct chunks.

If no token can cross a chunk boundary, a text's token ids are the concatenation of its chunks' ids.
Chunks repeat so often that a cache lookup is several times cheaper than tokenizing them again.
"""

from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import sizes_to_offsets, to_list_array

TABLE_SCHEMA = pa.schema({"chunk": pa.string(), "ids": pa.list_(pa.int32())})
TASK_TABLE_BYTES = 48 << 20

_CHUNKS_PER_CALL = 8192


class Chunks(NamedTuple):
    """A batch of chunked texts. Text ``t`` consists of ``values[bounds[t]:bounds[t + 1]]``."""

    values: pa.Array
    bounds: np.ndarray


def to_id_list_array(ids: list[list[int]]) -> pa.ListArray:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return to_list_array(
        sizes_to_offsets(sizes), np.fromiter(chain.from_iterable(ids), np.int32)
    )


def scatter_id_lists(
    id_arrays: list[pa.ListArray], target_indices: np.ndarray
) -> pa.ListArray:
    """Concatenate ``id_arrays`` and move id list ``i`` to position ``target_indices[i]``."""
    order = np.empty(len(target_indices), np.int64)
    order[target_indices] = np.arange(len(target_indices))
    return pa.concat_arrays([to_id_list_array([]), *id_arrays]).take(order)


class ChunkCache:
    """A per-task cache from ``chunk`` to ``ids`` that calls ``segment`` on cache misses.

    It is seeded with the ``shared`` rows. Once task-local entries exceed ``max_bytes``, they are
    all evicted and only the shared rows remain.
    """

    def __init__(
        self,
        segment: Callable[[pa.Array], pa.ListArray],
        shared: Sequence[pa.RecordBatch] = (),
        max_bytes: int = TASK_TABLE_BYTES,
    ):
        self._segment = segment
        self._shared = shared
        self._max_bytes = max_bytes
        self._own: list[pa.RecordBatch] = []

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct chunk, tokenizing and caching any misses."""
        if sum(batch.nbytes for batch in self._own) > self._max_bytes:
            self._own = []
        table = pa.Table.from_batches([*self._shared, *self._own], TABLE_SCHEMA)
        input_indices = pc.index_in(table["chunk"], distinct_chunks)
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)

        id_arrays = table["ids"].filter(input_indices.is_valid()).chunks
        for start in range(0, len(miss_indices), _CHUNKS_PER_CALL):
            chunks = distinct_chunks.take(
                miss_indices[start : start + _CHUNKS_PER_CALL]
            )
            id_arrays.append(self._segment(chunks))
            self._own.append(
                pa.record_batch([chunks, id_arrays[-1]], schema=TABLE_SCHEMA)
            )
        return scatter_id_lists(id_arrays, np.concatenate((hit_indices, miss_indices)))

    def encode(self, chunks: Chunks) -> pa.ListArray:
        """Return each text's token ids by concatenating the ids of its chunks in order."""
        dict_encoded = chunks.values.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.offsets.to_numpy()[chunks.bounds], ids.values)
