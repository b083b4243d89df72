import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import assert_rows, line, make_lines_df
from tillhouse.operators.affinity import BasketItems, frequent_sets


def make_purchases(spark, baskets: list, **options) -> BasketItems:
    lines = (
        line(transaction_id=transaction_id, store_id=None, product_id=product_id)
        for transaction_id, basket in enumerate(baskets)
        for product_id in basket
    )
    return BasketItems(make_lines_df(spark, *lines, line(quantity=-1)), **options)


def count_frequent_itemsets(baskets: list, size: int, at_least: int) -> dict:
    counts = Counter(
        itemset
        for basket in baskets
        for itemset in combinations(sorted(set(basket)), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= at_least}


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(2)
    basket_sizes = [*(rng.randint(1, 7) for _ in range(300)), *[25] * 8, 60]
    return [[int(rng.expovariate(0.1)) for _ in range(size)] for size in basket_sizes]


@pytest.mark.parametrize("ordinary_width", [2, 8, 200])
def test_pair_counts_are_exact_for_any_wide_basket_threshold(
    spark, baskets, ordinary_width
):
    pairs = make_purchases(
        spark, baskets, ordinary_width=ordinary_width
    ).frequent_pairs(5)
    assert_rows(
        pairs,
        [
            (*pair, count)
            for pair, count in count_frequent_itemsets(baskets, 2, 5).items()
        ],
    )


def test_full_catalog_basket_is_counted_without_pair_explosion(spark):
    baskets = [range(30_000), *[[1, 2]] * 4, *[[3, 4]] * 3]
    assert_rows(make_purchases(spark, baskets).frequent_pairs(5), [(1, 2, 5)])


def test_frequent_itemsets_match_brute_force(spark, baskets):
    expected = [
        (",".join(map(str, itemset)), size, count, count / len(baskets))
        for size in (2, 3, 4)
        for itemset, count in count_frequent_itemsets(baskets, size, at_least=7).items()
    ]
    assert {size for _, size, _, _ in expected} == {2, 3, 4}
    purchases = make_purchases(spark, baskets, ordinary_width=8)
    assert_rows(frequent_sets(purchases, min_baskets=3, min_support=0.02), expected)
