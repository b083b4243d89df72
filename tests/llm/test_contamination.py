import re
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.contamination import (
    drop_contaminated,
    find_contamination,
    remove_hits,
)


def normalise_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        tokens = normalise_words(text)
        for i in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index.setdefault(tokens[i : i + 13], set()).add(item_id)
    results = {}
    for doc_id, text in rows:
        tokens = normalise_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for i in range(len(tokens) - ngram_size + 1):
                if tokens[i : i + ngram_size] in ngram_index:
                    hit_positions.update(range(i, i + ngram_size))
                    matched_item_ids |= ngram_index[tokens[i : i + ngram_size]]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        results[doc_id] = (
            len(tokens),
            len(hit_positions),
            sorted(map(str, matched_item_ids - {None})),
            contaminated,
        )
    return results


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 3000])
def test_single_and_multi_pass_results_match_brute_force(spark, broadcast_bytes):
    items = [
        (9, generate_text(1, 30)),
        (10, generate_text(1, 15)),
        (10, generate_text(1, 15)),
        (2, "Short, item!"),
        (3, "ÉCOLE"),
    ]
    items += [(4, None), (5, "?!"), (None, generate_text(2, 13)), (6, "echo echo")]
    texts = [
        generate_text(1, 30).upper().replace(" ", "_\n"),
        generate_text(1, 12),
        generate_text(2, 13),
        "short",
        "item",
    ]
    texts += [f"{generate_text(3, count)} short-item" for count in (38, 39, 100_000)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    assert by_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force_contamination(rows, items)


def test_removes_contaminated_spans_or_documents(spark):
    low_overlap_text = f"{generate_text(1, 80)} the answer"
    docs = documents(
        spark, [(1, "Voilà: THE, answer. Next"), (2, low_overlap_text), (3, None)]
    )
    benchmark_df = benchmark(spark, [(1, "the answer")])
    cleaned = by_id(remove_hits(find_contamination(docs, benchmark_df)), "clean_text")
    assert cleaned == {1: "Voilà: . Next", 2: f"{generate_text(1, 80)} ", 3: ""}
    assert by_id(drop_contaminated(docs, benchmark_df), "text") == {
        2: low_overlap_text,
        3: None,
    }


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated") == {
        1: (2, 0, [], False)
    }


def test_sample_corpus_results_match_brute_force(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    items = read_sample_rows("benchmark", "item_id", "text")
    result_df = queries.benchmark_contamination(spark, get_sample_dir())
    assert by_id(result_df, *result_df.columns[1:]) == {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (
            n_words,
            n_hit,
            item_ids,
            contaminated,
        ) in brute_force_contamination(rows, items).items()
    }
