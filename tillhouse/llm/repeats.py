"""Substring deduplication: remove long word sequences that already occur in an earlier document.

Querying every document against an index of every other would be quadratic, so the corpus is sharded
by content. A window's anchor is its minimizer: the minimum hash of its shorter word n-grams.
Identical windows have the same anchor, and adjacent windows usually do too, so a text splits into
overlapping passages with one anchor each.

Only passages whose anchor occurs in multiple documents are extracted, after deduplication. Anchors
are hash-partitioned into shards of bounded size. Each shard builds an FM-index of its passages and
streams them through it; where the matching statistic reaches the window size, the index returns the
earliest document containing the match.

Hot anchors with too many distinct passages, such as the edge of a licence that a third of the
corpus quotes, are split to avoid skew: a second pass uses whole windows as their passages' anchors.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    annotate,
    left_join_as_struct,
    temp_column_name,
    stored,
    sanitised_text,
)
from tillhouse.llm.fm_index import FmIndex
from tillhouse.llm.spans import SPANS_TYPE, spans_to_mask, mask_to_spans, without
from tillhouse.llm.words import TokenizedTexts, sizes_to_offsets, records
from tillhouse.operators.joins import lookup_join

WINDOW_WORDS = 50
SHARD_WORDS = 250_000
HOT_ANCHOR_PASSAGES = 500

# Texts and passages both have two-column keys, so passages can be processed recursively as texts.
_TEXT_KEYS = ("text_id", "text_hash")
_PASSAGE_KEYS = ("anchor", "fingerprint")


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while step := min(covered, size - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any key."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return starts


def _split_passages(window: int, anchor_words: int, texts: pa.Array) -> dict:
    """Split texts into passages. Each window is in exactly one passage and shares its anchor."""
    words = TokenizedTexts(texts)
    starts = words.windows(window)
    ngrams_per_window = window - anchor_words + 1
    ngram_hashes = words.run_hashes(
        np.arange(len(words) - anchor_words + 1), anchor_words
    )
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[starts]
    text_indices = words.owners[starts]

    index = np.arange(len(starts))
    run_starts = np.maximum.accumulate(
        np.where(_run_start_mask(anchors, text_indices), index, 0)
    )
    first_windows = np.flatnonzero((index - run_starts) % ngrams_per_window == 0)
    starts = starts[first_windows]
    sizes = np.diff(first_windows, append=len(index)) + window - 1
    # The plain hash would just duplicate the anchor when the anchor spans the whole passage.
    fingerprints = words.run_hashes(starts, sizes) + 3 * words.run_hashes(
        starts, sizes // 2
    )
    passages = records(
        np.searchsorted(starts, words.bounds),
        start=starts - words.bounds[text_indices[first_windows]],
        size=sizes,
        anchor=anchors[first_windows].view(np.int64),
        fingerprint=fingerprints.view(np.int64),
    )
    return {"cuts": passages}


def _extract_passage_texts(
    texts: pa.Array, starts: pa.ListArray, sizes: pa.ListArray
) -> dict:
    words = TokenizedTexts(texts)
    counts = starts.value_lengths().to_numpy()
    global_starts = np.repeat(words.bounds[:-1], counts) + starts.flatten().to_numpy()
    passages = words.joined(global_starts, sizes.flatten().to_numpy())
    return {
        "quoted": pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(counts), pa.int32()), passages
        )
    }


def _find_shared_anchor_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the passage occurrences whose anchor appears in more than one document."""
    schema = (
        "cuts array<struct<start: int, size: int, anchor: long, fingerprint: long>>"
    )
    occurrences = annotate(
        texts, partial(_split_passages, window, anchor_words), schema
    )
    occurrences = stored(
        occurrences.select(*_TEXT_KEYS, "first_doc", "last_doc", inline("cuts")), "cuts"
    )
    anchors = occurrences.groupBy("anchor").agg(
        F.min("first_doc").alias("earliest"), F.max("last_doc").alias("latest")
    )
    shared = lookup_join(
        occurrences, anchors.where("earliest < latest"), "anchor", how="inner"
    )
    flags = {
        "indexed": expr("first_doc < latest"),
        "streamed": expr("last_doc > earliest"),
    }
    return stored(shared.withColumns(flags).drop("earliest", "latest"), "shared-cuts")


def _deduplicate_passages(
    occurrences: DataFrame, texts: DataFrame, hot_threshold: int
) -> DataFrame:
    """Return each distinct passage with its text and the first and last document containing it."""
    passages = occurrences.groupBy(*_PASSAGE_KEYS).agg(
        F.min(struct(*_TEXT_KEYS, "start", "size")).alias("place"),
        F.min("first_doc").alias("first_doc"),
        *(
            F.max(column).alias(column)
            for column in ("last_doc", "indexed", "streamed")
        ),
    )
    passages = stored(passages.select("*", "place.*").drop("place"), "passages")
    hot_anchors = passages.groupBy("anchor").count().where(col("count") > hot_threshold)
    passages = lookup_join(passages, hot_anchors, "anchor").withColumn(
        "crowded", col("count").isNotNull()
    )

    passage_struct = struct(*passages.drop(*_TEXT_KEYS, "count").columns)
    passages_by_text = passages.groupBy(*_TEXT_KEYS).agg(
        collect_list(passage_struct).alias("wanted")
    )
    sources = lookup_join(
        texts.select(*_TEXT_KEYS, "text"), passages_by_text, *_TEXT_KEYS, how="inner"
    )
    span_columns = (col("wanted.start"), col("wanted.size"))
    extracted = annotate(
        sources, _extract_passage_texts, "quoted array<string>", *span_columns
    )
    extracted = extracted.select(inline(arrays_zip("wanted", "quoted")))
    return stored(extracted.selectExpr("wanted.*", "quoted AS text"), "quoted-passages")


def _search_shard(window: int, passages: pa.Table) -> pa.Table:
    """Return the streamed passages' intervals found in the index, with their earliest documents."""
    words = TokenizedTexts(passages["text"].combine_chunks())
    vocabulary = words.spellings.dictionary_encode()
    symbols = vocabulary.indices.to_numpy() + 1
    indexed = passages["indexed"].to_numpy()
    streamed = passages["streamed"].to_numpy()

    def select_passages(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return symbols[mask[words.owners]], sizes_to_offsets(words.counts[mask])

    doc_ids = passages["first_doc"].to_numpy()[indexed]
    index = FmIndex(
        *select_passages(indexed), doc_ids, len(vocabulary.dictionary) + 1, window
    )
    lengths, rows = index.matching_statistics(*select_passages(streamed))

    matched = np.flatnonzero(streamed[words.owners])[lengths >= window]
    passage_indices = words.owners[matched]
    sources = index.least_owner(rows[lengths >= window])
    run_starts = np.flatnonzero(
        _run_start_mask(matched - np.arange(len(matched)), passage_indices, sources)
    )
    starts = matched[run_starts] - words.bounds[passage_indices[run_starts]]
    ends = starts + np.diff(run_starts, append=len(matched)) + window - 1
    keys = {
        key: passages[key].take(passage_indices[run_starts]) for key in _PASSAGE_KEYS
    }
    return pa.table(
        {**keys, "start": starts, "end": ends, "source": sources[run_starts]}
    )


def _merge_adjacent_windows(windows: DataFrame) -> DataFrame:
    """Merge consecutive windows with the same source into intervals."""
    row_number = F.row_number().over(
        Window.partitionBy(*_TEXT_KEYS, "source").orderBy("start")
    )
    runs = windows.withColumn("run", col("start") - row_number).groupBy(
        *_TEXT_KEYS, "source", "run"
    )
    intervals = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return intervals.select(*windows.columns)


def _find_repeated_intervals(
    texts: DataFrame,
    window: int,
    anchor_words: int,
    shard_words: int,
    hot_threshold: int,
) -> DataFrame:
    """Find intervals whose windows first occur in ``source``, a document before ``last_doc``.

    One text may represent several documents, from ``first_doc`` to ``last_doc``.
    """

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(window, shard)

    occurrences = _find_shared_anchor_passages(texts, window, anchor_words)
    passages = _deduplicate_passages(occurrences, texts, hot_threshold)
    words_by_hot_flag = dict(passages.groupBy("crowded").sum("size").collect())

    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(words_by_hot_flag.get(False, 0) // shard_words + 1, n_partitions)
    sharded = passages.where("NOT crowded").select(
        *(*_PASSAGE_KEYS, "first_doc", "indexed", "streamed", "text"),
        pmod("anchor", lit(n_shards)).alias("shard"),
    )
    schema = "anchor long, fingerprint long, start long, end long, source long"
    matches = sharded.groupBy("shard").applyInArrow(search, schema)
    if True in words_by_hot_flag:
        hot_passages = passages.where("crowded").withColumnsRenamed(
            dict(zip(_PASSAGE_KEYS, _TEXT_KEYS))
        )
        windows = _find_repeated_intervals(
            hot_passages, window, window, shard_words, hot_threshold
        )
        matches = matches.union(_merge_adjacent_windows(windows))

    joined = lookup_join(
        occurrences.withColumnRenamed("start", "offset"),
        matches,
        *_PASSAGE_KEYS,
        how="inner",
    )
    return joined.where("source < last_doc").selectExpr(
        *_TEXT_KEYS, "offset + start AS start", "offset + end AS end", "source"
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    words = TokenizedTexts(texts)
    removed = spans_to_mask(words, spans)
    return {
        "n_words": words.counts,
        "n_removed": words.count_words(removed),
        "removed_spans": mask_to_spans(words, removed),
        "kept_text": without(words, removed),
    }


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    crowded_passages: int = HOT_ANCHOR_PASSAGES,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it
    is in a sequence of ``window`` words that also occurs in an input document with a smaller id.
    ``kept_text`` preserves the whitespace around removed spans. Repeats within a document are kept.

    Rows that share an id are not deduplicated against each other. Rows with a null id are excluded
    from matching. The last two parameters affect only performance, never the result.
    See :mod:`tillhouse.llm` for the handling of null texts, empty tables and other columns.
    """
    keys = {
        "text_id": col("doc_id").cast("long"),
        "text_hash": xxhash64(sanitised_text()),
    }
    texts = docs.where("doc_id IS NOT NULL").select(
        *(key.alias(name) for name, key in keys.items()),
        *(keys["text_id"].alias(name) for name in ("first_doc", "last_doc")),
        sanitised_text().alias("text"),
    )
    intervals = _find_repeated_intervals(
        texts, window, max(window // 3, 1), shard_words, crowded_passages
    )
    spans = collect_set(struct("start", "end")).cast(SPANS_TYPE).alias("spans")
    spans_by_text = stored(intervals.groupBy(*_TEXT_KEYS).agg(spans), "repeated-spans")

    temp_column = temp_column_name()
    schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
    )
    with_spans = left_join_as_struct(docs, spans_by_text, temp_column, **keys)
    return annotate(with_spans, _remove_spans, schema, col(temp_column)["spans"]).drop(
        temp_column
    )
