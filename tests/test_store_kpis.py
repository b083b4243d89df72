import pytest

from tests.support import (
    PRODUCT_SCHEMA,
    STORE_SCHEMA,
    assert_rows,
    days_ago,
    make_df,
    line,
    make_lines_df,
)
from tillhouse.operators import legacy, store_kpis
from tillhouse.queries.archive import AS_OF


@pytest.fixture
def stores(spark):
    return make_df(
        spark, STORE_SCHEMA, [(1, "hyper"), (2, "express"), (9, "without sales")]
    )


@pytest.fixture
def products(spark):
    return make_df(spark, PRODUCT_SCHEMA, [(1, "first"), (2, "second")])


def sales(spark, columns: str, *rows: tuple):
    return make_lines_df(
        spark, *(line(**dict(zip(columns.split(), row))) for row in rows)
    )


def test_basket_analysis_counts_distinct_products_per_basket(spark, stores):
    lines_df = sales(
        spark,
        "store_id transaction_id product_id quantity",
        *[(1, 1, 1, 2), (1, 1, 2, 1), (1, 2, 3, 7)],
        *[(2, 1, 1, 3), (2, 1, 2, 1)],
        *[(3, 3, 1, 3), (3, 3, 1, 2)],
    )
    assert_rows(
        store_kpis.build_basket_analysis(lines_df, stores).drop(
            *store_kpis.STORE_DETAIL_COLUMNS[1:]
        ),
        [
            (1, 5.0, 1.5, 2.83, 3.0, 7.0, 2, "hyper"),
            (2, 4.0, 2.0, None, 4.0, 4.0, 1, "express"),
            (3, 5.0, 1.0, None, 5.0, 5.0, 1, None),
        ],
    )


def test_store_clients_counts_distinct_clients_per_store(spark, stores):
    lines_df = sales(
        spark,
        "store_id transaction_id client_id quantity",
        *[(1, 1, 10, 5), (1, 2, 10, 3), (1, 3, 20, 2)],
        *[(2, transaction_id, 10, 1) for transaction_id in range(4)],
        (3, 9, None, -1),
    )
    assert_rows(
        store_kpis.build_store_clients(lines_df, stores).drop(
            *store_kpis.STORE_DETAIL_COLUMNS
        ),
        [
            (1, 2, 3, 10.0, 3.33, 1.5),
            (2, 1, 4, 4.0, 1.0, 4.0),
            (3, 0, 1, -1.0, -1.0, None),
        ],
    )


def test_product_trend_compares_last_30_days_with_previous_30(spark, products, stores):
    lines_df = sales(
        spark,
        "product_id transaction_date quantity",
        *[(1, days_ago(-2), 3), (1, days_ago(30), 2), (1, days_ago(31), 2)],
        *[(2, days_ago(5), 1), (2, days_ago(60), 4), (2, days_ago(90), 1)],
        *[(3, days_ago(91), 5), (3, None, 1)],
        *[(4, days_ago(5), 10), (4, days_ago(10), 5)],
        *[(5, days_ago(5), 0.1), (5, days_ago(6), 0.2), (5, days_ago(40), 0.3)],
    )
    trends_df = store_kpis.product_trend(lines_df, products, stores, AS_OF)
    assert_rows(
        trends_df.drop("store_id", "ean", "store_type"),
        [
            (1, 5.0, 7.0, 7.0, 7.0, 3, "Increasing", 150.0, 0.1667, "first"),
            (2, 1.0, 5.0, 6.0, 6.0, 3, "Decreasing", -75.0, 0.0333, "second"),
            (3, 0.0, 0.0, 0.0, 6.0, 2, "Stable", 0.0, 0.0, None),
            (4, 15.0, 15.0, 15.0, 15.0, 2, "Stable", 0.0, 0.5, None),
            (5, 0.3, 0.6, 0.6, 0.6, 3, "Stable", 0.0, 0.01, None),
        ],
    )


def test_legacy_trend_increases_from_zero_baseline_and_joins_on_store_id(
    spark, products, stores
):
    lines_df = sales(spark, "store_id product_id", (1, 2), (2, 2))
    trends_df = legacy.build_product_trend(lines_df, products, stores, AS_OF)
    assert_rows(
        trends_df.select("store_type", "trend_direction", "trend_30d_vs_60d"),
        [("hyper", "Increasing", None), ("express", "Increasing", None)],
    )
