"""Near-duplicate detection with sketches, LSH banding, exact verification and connected components.

Documents whose sketches match in a band share a bucket. Buckets can be heavily skewed and hold a
large part of the corpus, so they are never fully self-joined. Instead:

1. Exact duplicates are linked to the copy with the smallest id, and only that copy goes further.
2. Each member is compared with its bucket's leader, and the verified edges form components. A
   bucket whose members all belong to one component is resolved.
3. While many comparisons remain, an exact upper bound on the overlap prunes members that cannot
   gain an edge, and step 2 is repeated with new leaders.
4. In the remaining buckets, only members outside the largest component probe for matches. A large
   bucket is split into tiles of bounded size. Each tile computes all its overlaps with one matrix
   product and emits only a spanning forest.

As a result, any two documents that share a bucket are either connected or proven to be below the
similarity threshold.
"""

from functools import lru_cache, partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm import sketch
from tillhouse.llm.batches import (
    annotate,
    left_join_as_struct,
    temp_column_name,
    stored,
    sanitised_text,
)
from tillhouse.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    to_list_array,
    factorize,
    ranges,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join

MISS_PROBABILITY = 1e-6

# Buckets up to this size emit pairs directly, so pairs repeated across bands can be deduplicated.
_SMALL_BUCKET = 8

# Approximate number of shingles per side of a tile, including a fixed overhead per document.
_TILE_SHINGLES = 100_000
_SURCHARGE = 200
_MATRIX_COLUMNS = 1024

# Up to this many comparisons per member of an unresolved bucket, comparing is cheaper than pruning.
_CHEAP_COMPARISONS = 256


class SimilarityConfig(NamedTuple):
    """Texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text. Words are
    split on ASCII whitespace, with A-Z lowercased.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def reached(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ):
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def _hash_shingles(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the count per text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, similarity.shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = ranges(words.bounds[:-1], counts)
    hashes = words.run_hashes(starts, np.repeat(widths, counts))
    text_indices = words.owners[starts]
    codes, _ = factorize(hashes + text_indices.astype(np.uint64))
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def _compute_lsh_buckets(
    similarity: SimilarityConfig, bands: int, texts: pa.Array
) -> dict:
    hashes, sizes = _hash_shingles(similarity, texts)
    text_indices = np.repeat(np.arange(len(texts)), sizes)
    sketches = sketch.sketch_sets(
        hashes, text_indices, len(texts), bands * sketch.BAND_ROWS
    )
    keys = sketch.band_keys(sketches)
    return {
        "size": sizes,
        "buckets": to_list_array(bands * np.arange(len(texts) + 1), keys.ravel()),
    }


def _verify_pairs(
    similarity: SimilarityConfig, texts: pa.Array, others: pa.Array
) -> dict:
    """Verify candidate pairs on their full shingle sets, comparing words rather than hashes."""

    @lru_cache(maxsize=8)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(similarity.shingle_words, len(words)))))
        )

    left, right = (
        map(get_shingles, side.cast(pa.binary()).to_pylist())
        for side in (texts, others)
    )
    return {
        "linked": [
            similarity.reached(len(a & b), len(a), len(b)) for a, b in zip(left, right)
        ]
    }


def _links(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``doc_id``, ``other``) pairs whose texts meet the similarity threshold."""
    other_texts = texts.toDF("other", "other_text")
    text_pairs = lookup_join(
        lookup_join(pairs.distinct(), other_texts, "other"), texts, "doc_id"
    )
    compared = annotate(
        text_pairs,
        partial(_verify_pairs, similarity),
        "linked boolean",
        col("other_text"),
    )
    return compared.where("linked").select("doc_id", "other")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows.drop("component"), components.toDF("doc_id", "component"), "doc_id"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with each bucket's ``largest`` component."""
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("share"),
        F.min("size").alias("size"),
        F.sum(col("size") + _SURCHARGE).alias("load"),
    )
    sort_key = struct("share", "component")
    bucket_stats = component_stats.groupBy("bucket").agg(
        max_by("component", sort_key).alias("largest"),
        F.sum("load").alias("load"),
        (F.sum("load") - max_by("load", sort_key)).alias("seeking_load"),
        F.sum("share").alias("n_members"),
        F.min("size").alias("least_size"),
        F.count("*").alias("n_components"),
    )
    members = members.select("bucket", "doc_id", "size", "reach", "component")
    unresolved_buckets = bucket_stats.where("n_components > 1").drop("n_components")
    return stored(
        lookup_join(members, unresolved_buckets, "bucket", how="inner"), "unsettled"
    )


def _count_excess_comparisons(unresolved: DataFrame) -> int:
    """Count the comparisons needed to resolve all buckets beyond the ``_CHEAP_COMPARISONS`` budget."""
    comparisons = when(col("component") != col("largest"), col("n_members")).otherwise(
        0
    )
    return max(
        unresolved.agg(F.sum(comparisons - _CHEAP_COMPARISONS)).first()[0] or 0, 0
    )


def _build_leader_pairs(members: DataFrame, iteration: int) -> DataFrame:
    """Pair each member with its bucket's leader for this iteration, unless already connected."""
    leader = F.min(struct(xxhash64("doc_id", lit(iteration)), "doc_id", "component"))
    with_leader = lookup_join(
        members, members.groupBy("bucket").agg(leader.alias("leader")), "bucket"
    )
    return with_leader.where("component != leader.component").selectExpr(
        "doc_id", "leader.doc_id AS other"
    )


def _filter_linkable_members(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that share enough shingles with other components to possibly match."""

    def hash_batch(batch: pa.Array) -> dict:
        hashes, sizes = _hash_shingles(similarity, batch)
        return {
            "shingles": to_list_array(sizes_to_offsets(sizes), hashes.view(np.int64))
        }

    unresolved_docs = unresolved.select("doc_id", "component").distinct()
    shingle_sets = annotate(
        lookup_join(texts, unresolved_docs, "doc_id", how="inner"),
        hash_batch,
        "shingles array<long>",
    )
    doc_shingles = stored(shingle_sets.drop("text"), "shingles")
    doc_shingles = doc_shingles.select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("shared")
    )
    doc_shingles = lookup_join(
        doc_shingles, shingle_flags.where("shared"), "shingle", how="left_semi"
    )
    overlap_bounds = doc_shingles.groupBy("doc_id").agg(F.count("*").alias("reach"))
    members = lookup_join(
        unresolved.drop("reach"), overlap_bounds, "doc_id", how="inner"
    )
    best_match_size = greatest("least_size", "reach")
    return members.where(similarity.reached(col("reach"), col("size"), best_match_size))


def _build_direct_pairs(
    unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair members outside their bucket's largest component with candidates in other components."""
    candidate = struct("doc_id", "size", "reach", "component").alias("rival")
    probes = unresolved.where("component != largest")
    joined = lookup_join(probes, unresolved.select("bucket", candidate), "bucket")
    max_overlap = least("reach", "rival.reach")
    can_match = similarity.reached(max_overlap, col("size"), col("rival.size"))
    is_cross_component = col("component") != col("rival.component")
    return joined.where(can_match & is_cross_component).selectExpr(
        "doc_id", "rival.doc_id AS other"
    )


def _count_shared_shingles(
    hashes: np.ndarray, sizes: np.ndarray, is_probe: np.ndarray
) -> np.ndarray:
    """Return the matrix of shared shingle counts between probe texts and non-probe texts."""
    codes, unique_hashes = factorize(hashes)
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    seen_on_side = np.zeros((2, len(unique_hashes)), bool)
    seen_on_side[is_probe[text_indices].astype(int), codes] = True
    is_shared = seen_on_side.all(axis=0)
    text_indices = text_indices[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    overlaps = np.zeros((is_probe.sum(), (~is_probe).sum()), np.int64)
    for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        in_block = (start <= columns) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros((len(sizes), _MATRIX_COLUMNS), np.float32)
        incidence[text_indices[in_block], columns[in_block] - start] = 1
        overlaps += (incidence[is_probe] @ incidence[~is_probe].T).astype(np.int64)
    return overlaps


def _build_spanning_forest(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return the edges of a spanning forest of the tile's similarity graph."""
    # Sort so that a retried task produces the same forest.
    tile = tile.sort_by([(name, "ascending") for name in ("seeking", "doc_id", "text")])
    hashes, sizes = _hash_shingles(similarity, tile["text"].combine_chunks())
    is_probe = tile["seeking"].to_numpy()
    components = tile["component"].to_numpy().copy()
    probes = np.flatnonzero(is_probe)
    candidates = np.flatnonzero(~is_probe)
    overlaps = _count_shared_shingles(hashes, sizes, is_probe)
    match_matrix = similarity.reached(overlaps, sizes[probes, None], sizes[candidates])

    pairs = []
    for probe, is_match in zip(probes, match_matrix):
        if len(
            new_matches := candidates[
                is_match & (components[candidates] != components[probe])
            ]
        ):
            to_merge, first_indices = np.unique(
                components[new_matches], return_index=True
            )
            pairs += [(probe, candidate) for candidate in new_matches[first_indices]]
            components[np.isin(components, to_merge)] = components[probe]
    ids = tile["doc_id"].to_numpy()[np.array(pairs, int).reshape(-1, 2)]
    return pa.table({"doc_id": ids[:, 0], "other": ids[:, 1]})


def _build_tiled_pairs(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build pairs with the same connectivity as :func:`_build_direct_pairs`, for any bucket size."""

    def build_forest(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(similarity, tile)

    def assign_tiles(load_col: str, is_partitioned: Column) -> Column:
        """Hash a member to one tile on a grid axis if ``is_partitioned``, else replicate it to all."""
        n_tiles = ceil(col(load_col) / _TILE_SHINGLES)
        hashed_tile = array(pmod(xxhash64("doc_id"), n_tiles))
        return explode(
            when(is_partitioned, hashed_tile).otherwise(sequence(lit(0), n_tiles - 1))
        )

    probe_flags = explode(
        expr("if(component = largest, array(false), array(false, true))")
    )
    tiled = (
        lookup_join(unresolved, texts, "doc_id")
        .withColumn("seeking", probe_flags)
        .withColumn("row", assign_tiles("seeking_load", col("seeking")))
        .withColumn("column", assign_tiles("load", ~col("seeking")))
        .select("bucket", "row", "column", "seeking", "doc_id", "component", "text")
    )
    return tiled.groupBy("bucket", "row", "column").applyInArrow(
        build_forest, "doc_id long, other long"
    )


def _build_remaining_pairs(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    is_small = col("n_members") <= _SMALL_BUCKET
    pairs = _build_direct_pairs(unresolved.where(is_small), similarity)
    pairs = pairs.union(
        _build_tiled_pairs(unresolved.where(~is_small), texts, similarity)
    )
    return pairs.selectExpr(
        "greatest(doc_id, other) AS doc_id", "least(doc_id, other) AS other"
    )


def _find_connected_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each document to the smallest id in its component, omitting those that map to themselves."""
    canonical_ids = sketches.groupBy("digest").agg(F.min("doc_id").alias("other"))
    sketches = stored(
        lookup_join(sketches, canonical_ids, "digest").drop("digest"), "first-copies"
    )
    exact_duplicates = sketches.where("doc_id != other").select("doc_id", "other")

    canonical_docs = sketches.where("doc_id = other")
    members = canonical_docs.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("n")
    )
    members = stored(
        lookup_join(members, buckets.where("n > 1"), "bucket", how="inner"), "members"
    )
    texts = lookup_join(
        texts, members.select("doc_id").distinct(), "doc_id", how="left_semi"
    )
    texts = stored(texts.where(col("text").rlike(r"\S")), "candidate-texts")

    def merge_components(components: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(components.union(_links(pairs, texts, similarity)))

    components = merge_components(
        exact_duplicates, members.where("doc_id != other").select("doc_id", "other")
    )
    members = members.withColumn("reach", col("size"))
    prev_excess = None
    for iteration in count():
        members = _find_unresolved_members(_with_component(members, components))
        if excess := _count_excess_comparisons(members):
            members = _find_unresolved_members(
                _filter_linkable_members(members, texts, similarity)
            )
            excess = _count_excess_comparisons(members)
        if not excess or (prev_excess and 2 * excess > prev_excess):
            return merge_components(
                components, _build_remaining_pairs(members, texts, similarity)
            )
        components, prev_excess = (
            merge_components(components, _build_leader_pairs(members, iteration)),
            excess,
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and only that document is
    ``kept``. Matches have no false positives. A pair exactly at the threshold is missed (shares no
    band) with ``miss_probability``, and more similar pairs are missed far less often.

    A text without words matches nothing. Rows that share an id are treated as one document, with
    the matches of all their texts. A row with a null id matches nothing and is kept. Empty input
    returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitised_text().alias("text"))
    bands = sketch.bands_needed(similarity.min_percent / 100, miss_probability)
    sketches = annotate(
        texts.withColumn("digest", unhex(sha2("text", 256))),
        partial(_compute_lsh_buckets, similarity, bands),
        "size long, buckets array<long>",
    )
    sketches = stored(sketches.drop("text"), "sketches")
    components = _find_connected_components(
        sketches.where("doc_id IS NOT NULL AND size > 0"), texts, similarity
    )
    return _with_component(sketches, components).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that :func:`find_near_duplicate_groups` keeps, unchanged.

    Rows with the same id and text are deduplicated to one.
    """
    groups = find_near_duplicate_groups(docs, similarity).where("doc_id IS NOT NULL")
    flagged_ids = (
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    flagged_ids = stored(flagged_ids, "dropped-or-repeated")
    temp_col = temp_column_name()
    joined = left_join_as_struct(docs, flagged_ids, temp_col, doc_id=col("doc_id"))
    unflagged = joined.where(col(temp_col).isNull()).drop(temp_col)
    if flagged_ids.where("kept").isEmpty():
        return unflagged

    duplicate_id_rows = joined.where(col(temp_col)["kept"]).drop(temp_col)
    duplicate_id_rows = duplicate_id_rows.withColumn(
        temp_col, xxhash64(to_json(struct("*")))
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text").orderBy(temp_col)
    )
    return unflagged.union(
        duplicate_id_rows.withColumn(temp_col, row_number)
        .where(col(temp_col) == 1)
        .drop(temp_col)
    )
