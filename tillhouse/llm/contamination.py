"""Benchmark decontamination: find test passages in training texts, and remove them or the texts.

Both sides use the same normalisation: A-Z are lower-cased, and every non-alphanumeric ASCII
character is a word separator. The benchmark's word windows (n-grams) are broadcast as a hash set,
so the corpus is never shuffled. Each task hashes all windows of its texts, probes the set, and
verifies each hit against the actual words to rule out hash collisions.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import annotate, temp_column_name, stored
from tillhouse.llm.spans import SPANS_TYPE, spans_to_mask, mask_to_spans, without
from tillhouse.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_offsets,
    ranges,
    records,
)

WINDOW_WORDS = 13
MIN_PERCENT = 5
BROADCAST_BYTES = 64 << 20

# Per-window overhead in the broadcast set, excluding the phrase and item id.
_ENTRY_BYTES = 40
_SLOTS_PER_WINDOW = 16


def _normalise_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)


def _extract_item_windows(window: int, texts: pa.Array) -> dict:
    words = _normalise_words(texts)
    widths = np.minimum(words.counts, window)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = ranges(words.bounds[:-1], counts)
    widths = np.repeat(widths, counts)
    hashes = words.run_hashes(starts, widths).view(np.int64)
    phrases = words.joined(starts, widths)
    return {
        "windows": records(
            sizes_to_offsets(counts), hash=hashes, width=widths, phrase=phrases
        )
    }


def _partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("phrase", "item_id"), lit(num_partitions))


def _count_required_partitions(windows_df: DataFrame, broadcast_bytes: int) -> int:
    """Return a partition count that keeps each partition's measured size within ``broadcast_bytes``.

    A partition with a single window cannot be split and may exceed the limit.
    """
    entry_bytes = octet_length(concat_ws("", "phrase", "item_id")) + _ENTRY_BYTES
    num_partitions = 1
    while True:
        sizes_df = windows_df.groupBy(_partition_id(num_partitions)).agg(
            F.sum(entry_bytes).alias("bytes"), count("*").alias("n")
        )
        largest_bytes = sizes_df.where("n > 1").agg(F.max("bytes")).first()[0] or 0
        if largest_bytes <= broadcast_bytes:
            return num_partitions
        num_partitions = math.ceil(num_partitions * largest_bytes / broadcast_bytes)


def _broadcast_window_sets(
    benchmark: DataFrame, window: int, broadcast_bytes: int
) -> Iterator[Broadcast]:
    """Hash-partition the benchmark windows to fit ``broadcast_bytes`` and broadcast each partition."""
    schema_ddl = "windows array<struct<hash: long, width: int, phrase: string>>"
    items_df = annotate(
        benchmark.select("item_id", "text"),
        partial(_extract_item_windows, window),
        schema_ddl,
    )
    windows_df = items_df.select(col("item_id").cast("string"), inline("windows"))
    windows_df = stored(windows_df.distinct(), "benchmark-windows")
    num_partitions = _count_required_partitions(windows_df, broadcast_bytes)
    for partition in range(num_partitions):
        table = (
            windows_df.where(_partition_id(num_partitions) == partition)
            .toArrow()
            .sort_by("hash")
            .combine_chunks()
        )
        hash_filter = np.zeros(1 << (len(table) * _SLOTS_PER_WINDOW).bit_length(), bool)
        hash_filter[table["hash"].to_numpy() & (len(hash_filter) - 1)] = True
        widths = table["width"].unique().to_pylist()
        yield benchmark.sparkSession.sparkContext.broadcast(
            (table, hash_filter, widths)
        )


def _find_hits(
    words: TokenizedTexts, width: int, table: pa.Table, hash_filter: np.ndarray
) -> tuple:
    """Return the start positions and (text index, item id) pairs of ``width``-word matches."""
    starts = words.windows(width)
    hashes = words.run_hashes(starts, width).view(np.int64)
    is_candidate = hash_filter[hashes & (len(hash_filter) - 1)]
    starts = starts[is_candidate]
    hashes = hashes[is_candidate]

    benchmark_hashes = table["hash"].to_numpy()
    probes = np.unique(hashes)
    low = np.searchsorted(benchmark_hashes, probes)
    high = np.searchsorted(benchmark_hashes, probes, "right")
    starts = starts[np.isin(hashes, probes[low < high])]
    if not len(starts):
        return starts, []

    entries = table.take(ranges(low, high - low))
    phrases = words.joined(starts, np.full(len(starts), width))
    is_match = pc.is_in(phrases, entries["phrase"]).to_numpy(zero_copy_only=False)
    matches = pa.table({"text": words.owners[starts], "phrase": phrases})
    matches = matches.group_by(matches.column_names, use_threads=False).aggregate([])
    matches = matches.join(entries, "phrase", join_type="inner", use_threads=False)
    return starts[is_match], zip(
        matches["text"].to_pylist(), matches["item_id"].to_pylist()
    )


def _scan_window_set(
    window_set: Broadcast, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> dict:
    """Merge the hits from one window set into the spans and item ids from earlier passes."""
    table, hash_filter, widths = window_set.value
    words = _normalise_words(texts)
    hit_mask = spans_to_mask(words, spans)
    item_ids_by_text = [set(previous_ids) for previous_ids in item_ids.to_pylist()]
    for width in widths:
        starts, matches = _find_hits(words, width, table, hash_filter)
        hit_mask |= words.covered(starts, width)
        for text_index, item_id in matches:
            item_ids_by_text[text_index].add(item_id)
    return {
        "n_words": words.counts,
        "n_hit": words.count_words(hit_mask),
        "hit_spans": mask_to_spans(words, hit_mask),
        "item_ids": [sorted(ids - {None}) for ids in item_ids_by_text],
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window`` consecutive
    words of an item, or the whole item if it is shorter. A word is a hit if any matching window
    covers it. A text is contaminated if it has at least one hit and at least ``min_percent``
    percent of its words are hits. ``item_ids`` are deduplicated and sorted as strings.

    Items and texts without words match nothing. An item with a null id produces hits but is omitted
    from ``item_ids``. A benchmark larger than ``broadcast_bytes`` is partitioned and takes one pass
    over the corpus per partition, with the same result. See :mod:`tillhouse.llm` for the handling
    of duplicate rows, empty tables and other columns.
    """
    result_df = docs.withColumns(
        {
            "hit_spans": array().cast(SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    schema_ddl = (
        f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
    )
    for pass_index, window_set in enumerate(
        _broadcast_window_sets(benchmark, window, broadcast_bytes)
    ):
        input_df = stored(result_df, "contamination") if pass_index else result_df
        scan = partial(_scan_window_set, window_set)
        result_df = annotate(
            input_df, scan, schema_ddl, col("hit_spans"), col("item_ids")
        )
    meets_threshold = 100 * col("n_hit") >= min_percent * col("n_words")
    return result_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    row_col = temp_column_name()
    annotated_df = find_contamination(
        docs.select("text", struct("*").alias(row_col)), benchmark, **options
    )
    return annotated_df.where(~col("contaminated")).select(f"{row_col}.*")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    return {"clean_text": without(words, spans_to_mask(words, spans))}


def remove_hits(annotated_df: DataFrame) -> DataFrame:
    """Add ``clean_text``, the text with hit spans removed, to :func:`find_contamination` output."""
    return annotate(annotated_df, _remove_spans, "clean_text string", col("hit_spans"))
