import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    split_words,
    words,
)
from tillhouse.llm import near_duplicates, queries, sketch
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=85)


def brute_force_components(rows, similarity):
    shingles = {}
    for doc_id, text in rows:
        tokens = [token.lower() for token in split_words(text)]
        width = min(len(tokens), similarity.shingle_words)
        shingles[doc_id] = {
            tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)
        } - {()}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= similarity.min_percent * len(
            shingles[a] | shingles[b]
        ):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {
        i: (len(shingles[i]), min(components[i]), min(components[i]) == i)
        for i in shingles
    }


def collect_duplicate_groups(spark, rows, similarity):
    groups_df = find_near_duplicate_groups(documents(spark, rows), similarity)
    return by_id(groups_df, "n_shingles", "component_id", "kept")


def mutate_text(tokens, seed, n_edits):
    mutated = list(tokens)
    for position in random.Random(seed).sample(range(len(mutated)), n_edits):
        mutated[position] = f"edit{seed}x{position}"
    return mutated


@pytest.fixture
def comparisons(monkeypatch):
    pair_counts = []
    original_links = near_duplicates._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    return pair_counts


@pytest.mark.parametrize("size", [1, 2, 20, 2000])
def test_sketch_fills_all_bins_for_non_empty_sets(size):
    sketches = sketch.sketch_sets(
        np.arange(size, dtype=np.uint64), np.zeros(size, int), 2, 120
    )
    assert (sketches[0] != sketch.EMPTY_BIN).all() and (
        sketches[1] == sketch.EMPTY_BIN
    ).all()


@pytest.mark.parametrize("union", [20, 400])
def test_sketches_estimate_jaccard_similarity_and_lsh_bands_find_all_pairs(union):
    n_pairs = 2000
    sketch_size = sketch.BAND_ROWS * sketch.bands_needed(0.85, 1e-6)
    elements = np.random.default_rng(0).integers(
        2**63, size=(n_pairs, union), dtype=np.uint64
    )
    full_sketches, subset_sketches = (
        sketch.sketch_sets(
            elements[:, :n].ravel(),
            np.repeat(np.arange(n_pairs), n),
            n_pairs,
            sketch_size,
        )
        for n in (union, union * 85 // 100)
    )
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.85, abs=0.005)
    assert jaccard_estimates.std() <= 1.05 * (0.85 * 0.15 / sketch_size) ** 0.5
    assert (
        (sketch.band_keys(full_sketches) == sketch.band_keys(subset_sketches))
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize(
    ("similarity", "shaping"),
    [
        (STRICT_SIMILARITY, {}),
        (SimilarityConfig(), {}),
        (STRICT_SIMILARITY, {"_TILE_SHINGLES": 4000}),
        (STRICT_SIMILARITY, {"_CHEAP_COMPARISONS": 0}),
    ],
)
def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, similarity, shaping
):
    for name, value in shaping.items():
        monkeypatch.setattr(near_duplicates, name, value)
    clusters = [mutate_text(words(1, 150), seed, seed % 7) for seed in range(80)]
    clusters += [mutate_text(words(5, 30), seed, 1) for seed in range(200, 350)]
    chain = [words(2, 150)]
    for seed in range(100, 140):
        chain.append(mutate_text(chain[-1], seed, 3))
    unique_tokens = [f"n{i}" for i in range(102)]
    near_threshold = [unique_tokens, unique_tokens[:87], unique_tokens[16:]]
    long_docs = [
        words(3, 60_000),
        mutate_text(words(3, 60_000), 1, 500),
        words(3, 30_000) + words(4, 30_000),
    ]
    texts = [
        *map(" ".join, clusters + chain + near_threshold + long_docs),
        *EDGE_CASE_TEXTS * 2,
        "two\twords",
        "X",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -5))
    assert collect_duplicate_groups(spark, rows, similarity) == brute_force_components(
        rows, similarity
    )


def test_comparison_count_scales_linearly_for_large_groups(spark, comparisons):
    template = words(1, 100)
    variant = mutate_text(words(1, 100), 0, 6)
    near_duplicate_texts = [
        " ".join([*base, f"n{i}"]) for base in (template, variant) for i in range(600)
    ]
    below_threshold_texts = [
        f"{generate_text(2, 100)} {' '.join(f'u{i}x{j}' for j in range(12))}"
        for i in range(600)
    ]
    actual = collect_duplicate_groups(
        spark,
        enumerate(
            near_duplicate_texts + below_threshold_texts + [generate_text(3, 50)] * 600
        ),
        STRICT_SIMILARITY,
    )
    expected = [0] * 600 + [600] * 600 + list(range(1200, 1800)) + [1800] * 600
    assert [actual[i][1] for i in range(2400)] == expected
    assert sum(comparisons) < 20 * 1800


def test_handles_duplicate_and_null_ids(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_b),
        (3, None),
        (None, text_a),
        (4, ""),
        (5, ""),
    ]
    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(map(tuple, deduplicated_rows), key=str) == [
        (1, text_a),
        (4, ""),
        (5, ""),
        (None, text_a),
    ]


def test_sample_corpus_matches_brute_force(spark):
    result_df = queries.near_duplicate_components(spark, get_sample_dir())
    expected = brute_force_components(
        read_sample_rows("documents", "doc_id", "text"), STRICT_SIMILARITY
    )
    assert by_id(result_df, "n_shingles", "component_id", "kept") == expected
