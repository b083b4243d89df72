"""Compare the built-in queries with their SQL and plain Python reference implementations."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark import inheritable_thread_target

from tests.by_hand import activity, audits, older_rules, reports
from tests.by_hand.books import ReferenceDataset
from tests.odd_archive import generate_edge_case_tables
from tests.support import assert_matches_sql, assert_rows, data_dir, collect_rows
from tillhouse.queries.index import get_all_queries

QUERIES = get_all_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (reports, activity, audits, older_rules)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def desc_nulls_last_key(value) -> tuple:
    """Return a sort key for descending order with nulls last."""
    return value is None, -round(value or 0, 6)


SORT_KEYS = {
    "product_sales_by_day": lambda row: (
        desc_nulls_last_key(row[0] and row[0].toordinal()),
        desc_nulls_last_key(row[5]),
    ),
    "store_revenue": lambda row: desc_nulls_last_key(row[6]),
    "top_client_baskets": lambda row: (
        desc_nulls_last_key(row[6]),
        row[0],
        row[3] is None,
        row[3],
    ),
    "rfm_by_store_type": lambda row: desc_nulls_last_key(row[3]),
    "top_stores_by_clients": lambda row: (
        desc_nulls_last_key(row[1]),
        row[0] is None,
        row[0],
    ),
    "customer_distributions": lambda row: (row[0], desc_nulls_last_key(row[2])),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_archive, empty_archive):
    """Run the selected tests' comparisons concurrently, as each is latency-bound on small data."""

    def run_comparison(name: str, dataset: str) -> list[tuple]:
        data_path = {"odd": odd_archive, "empty": empty_archive}.get(
            dataset
        ) or data_dir(dataset)
        result_df = QUERIES[name](spark, data_path)
        sql = get_reference_sql(name)
        return (
            assert_matches_sql(result_df, data_path, sql)
            if sql
            else collect_rows(result_df)
        )

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected = [test for test in module_tests if "comparisons" in test.fixturenames]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in selected
    ]
    cases, pool = dict.fromkeys(cases), ThreadPoolExecutor(4)
    yield {
        case: pool.submit(inheritable_thread_target(spark)(run_comparison), *case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize(
    "data", ["odd", pytest.param("sf0.01", marks=pytest.mark.exhaustive)]
)
def test_query_matches_reference_sql(comparisons, name, data):
    assert comparisons[name, data].result()


@pytest.fixture(scope="module")
def books():
    return ReferenceDataset(generate_edge_case_tables())


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
@pytest.mark.parametrize("data", ["odd"])
def test_query_matches_python_reference(comparisons, books, name, data):
    def decimals_to_floats(rows) -> list[tuple]:
        return [
            tuple(float(x) if isinstance(x, Decimal) else x for x in row)
            for row in rows
        ]

    expected = decimals_to_floats(REFERENCE_IMPLEMENTATIONS[name](books))
    assert expected
    assert_rows(decimals_to_floats(comparisons[name, data].result()), expected)


@pytest.mark.parametrize("name", SORT_KEYS)
@pytest.mark.parametrize("data", ["odd"])
def test_query_returns_rows_in_expected_order(comparisons, name, data):
    sort_keys = list(map(SORT_KEYS[name], comparisons[name, data].result()))
    assert sort_keys == sorted(sort_keys) and len(set(sort_keys)) > 2


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["empty"])
def test_query_matches_reference_sql_on_empty_tables(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_archive, name):
    QUERIES[name](spark, empty_archive).collect()
