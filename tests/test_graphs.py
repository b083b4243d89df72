import random
from itertools import pairwise

from tests.support import CLIENT_SCHEMA, assert_rows, make_df
from tillhouse.operators.graphs import resolve_chains, connected_components
from tillhouse.operators.identity import resolve_identities


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(3)
    edges = [*pairwise(rng.sample(range(200), 200)), (500, 500)]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_resolve_chains_follows_long_chains_and_returns_null_for_cycles(spark):
    chain = [f"name {n}" for n in range(38)]
    cycle_edges = [("tail", "a"), ("a", "b"), ("b", "c"), ("c", "a")]
    edges = make_df(
        spark, "source string, target string", [*pairwise(chain), *cycle_edges]
    )
    expected_resolved = [(name, chain[-1], 37 - n) for n, name in enumerate(chain[:-1])]
    assert_rows(
        resolve_chains(edges),
        [*expected_resolved, *((name, None, None) for name, _ in cycle_edges)],
    )


def test_identities_link_transitively_by_email_and_card_ignoring_placeholders(spark):
    # Synthetic email addresses and card numbers.
    emails = [
        "a@example.com",
        "A@Example.com",
        "b@example.com",
        "b@example.com",
        "none",
        "none",
    ]
    cards = [None, 7, 7, None, None, 8]
    rows = [
        (n, None, None, *identifiers)
        for n, identifiers in enumerate(zip(emails, cards))
    ]
    expected = [*((n, 0, 4) for n in range(4)), (4, 4, 1), (5, 5, 1)]
    assert_rows(resolve_identities(make_df(spark, CLIENT_SCHEMA, rows)), expected)
