from collections import Counter
from itertools import product

import pytest

from tests.support import (
    CLIENT_SCHEMA,
    STORE_SCHEMA,
    assert_rows,
    days_ago,
    make_df,
    collect_rows,
    line,
    make_lines_df,
)
from tillhouse.functions.scoring import (
    CURRENT_RULES,
    LEGACY_RULES,
    SCORE_COLUMNS,
    SCORES,
)
from tillhouse.operators import customers
from tillhouse.queries.archive import AS_OF

METRICS_SCHEMA = (
    "client_id bigint, recency_days bigint, frequency bigint, monetary_value double"
)


def build_customer_table(spark, *lines):
    clients = make_df(spark, CLIENT_SCHEMA)
    stores = make_df(spark, STORE_SCHEMA, [(1, "hyper")])
    return customers.customer_table(
        make_lines_df(spark, *lines), clients, stores, AS_OF
    )


def test_labels_champion_new_and_churned_customers(spark):
    customer_table = build_customer_table(
        spark,
        *(
            line(transaction_id=n, transaction_date=days_ago(5 + n), spend=100)
            for n in range(20)
        ),
        line(client_id=2, transaction_date=days_ago(5), spend=25),
        line(client_id=2, transaction_date=days_ago(5), spend=25),
        line(client_id=3, transaction_date=days_ago(226), spend=50),
    )
    assert_rows(
        customer_table.select(
            "client_id", "frequency", "recency_score", *customers.LABEL_COLUMNS
        ),
        [
            (1, 20, 5, "Champion", "Active", "Active", True),
            (2, 1, 5, "Need Attention", "Active", "New", False),
            (3, 1, 1, "Lost", "Churned", "New", False),
        ],
    )


def test_loyalty_is_percentage_of_lines_at_primary_store(spark):
    purchases_by_client = {
        1: [(1, 1), (1, 1), (1, 1), (2, 50)],
        2: [(1, 1), (2, 2)],
        3: [(None, 1), (9, 1), (4, 1)],
        4: [(2, 0.1), (2, 0.2), (1, 0.15), (1, 0.15)],
        5: [(None, 1)],
        None: [(1, 1)],
    }
    lines = [
        line(client_id=client_id, store_id=store_id, quantity=quantity)
        for client_id, purchases in purchases_by_client.items()
        for store_id, quantity in purchases
    ]
    assert_rows(
        build_customer_table(spark, *lines).select(
            "client_id", *customers.PRIMARY_STORE_COLUMNS
        ),
        [
            (1, 1, "hyper", 3, 75.0),
            (2, 2, None, 1, 50.0),
            (3, 4, None, 1, 33.33),
            (4, 1, "hyper", 2, 50.0),
            (5, None, None, 1, 100.0),
            (None, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("measure", "label", "expected"),
    [
        (
            "recency_days",
            "recency_score",
            {-3: 5, 30: 5, 31: 4, 60: 4, 61: 3, 90: 3, 91: 2},
        ),
        ("recency_days", "recency_score", {180: 2, 181: 1, None: 1}),
        (
            "frequency",
            "frequency_score",
            {1: 1, 2: 2, 4: 2, 5: 3, 9: 3, 10: 4, 19: 4, 20: 5},
        ),
        (
            "monetary_value",
            "monetary_score",
            {None: 1, 39.999999: 1, 40: 2, 80: 3, 130: 4, 200: 5},
        ),
        (
            "recency_days",
            "customer_status",
            {30: "Active", 31: "Inactive", None: "Churned"},
        ),
        (
            "recency_days",
            "customer_lifecycle_stage",
            {30: "Active", 90: "Lapsed", 91: "Churned"},
        ),
    ],
)
def test_thresholds_are_inclusive(spark, measure, label, expected):
    metrics = make_df(
        spark, METRICS_SCHEMA, [{"frequency": 2, measure: value} for value in expected]
    )
    assert (
        dict(collect_rows(customers.with_labels(metrics), measure, label)) == expected
    )


def test_segment_distribution_across_all_rfm_score_combinations(spark):
    schema = ", ".join(f"{column} int" for column in SCORE_COLUMNS)
    scores = make_df(spark, schema, product(SCORES, repeat=3))
    labels = collect_rows(
        scores.select(CURRENT_RULES.segment(), LEGACY_RULES.segment())
    )
    current_counts, legacy_counts = map(Counter, zip(*labels))
    assert {
        label: (current_counts[label], legacy_counts[label])
        for label in CURRENT_RULES.labels
    } == {
        "Champion": (8, 8),
        "Loyal Customer": (19, 19),
        "At Risk": (18, 20),
        "Lost": (8, 20),
        "Hibernating": (18, 30),
        "Need Attention": (30, 10),
        "About to Sleep": (3, 6),
        "Potential Loyalist": (21, 12),
    }
    assert (
        sum(current_label != legacy_label for current_label, legacy_label in labels)
        == 56
    )


@pytest.mark.parametrize("values", [[4], [1, 2, 3], [7] * 8 + [1, 9, 9]])
def test_quintile_scores_use_count_of_strictly_lower_ranked_clients(spark, values):
    metrics = make_df(
        spark,
        METRICS_SCHEMA,
        [(n, -value, value, value) for n, value in enumerate(values)],
    )
    quintiles = [
        1 + 5 * sum(other < value for other in values) // len(values)
        for value in values
    ]
    scores = customers.compute_quintile_scores(metrics).drop(*customers.RFM_MEASURES)
    assert_rows(scores, [(n, *[quintile] * 3) for n, quintile in enumerate(quintiles)])
