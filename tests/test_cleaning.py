from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    assert_rows,
    make_df,
    collect_rows,
    make_raw_df,
    make_raw_line,
)
from tillhouse.operators import cleaning, masters
from tillhouse.queries.archive import Archive
from tillhouse.sources.feeds import (
    BRAND_MAPPING_SCHEMA,
    CLIENTS,
    FEEDS,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
)


def test_spend_sign_is_corrected_to_match_quantity(spark):
    cases = {
        ("2", "5"): "5.0 False",
        ("2", "-5"): "5.0 True",
        ("-2", "5"): "-5.0 True",
        ("-2", "-5"): "-5.0 False",
        ("2", "-0"): "0.0 True",
        ("-2", "0"): "0.0 True",
        ("-2", None): "None False",
    }
    raw = make_raw_df(
        spark, TRANSACTIONS, *(make_raw_line(quantity=q, spend=s) for q, s in cases)
    )
    cleaned = collect_rows(
        cleaning.clean_transactions(raw), "spend", "is_sign_corrected"
    )
    assert [f"{spend} {is_corrected}" for spend, is_corrected in cleaned] == list(
        cases.values()
    )


def test_rejected_row_reports_first_matching_reason(spark):
    cases = {
        (" \t", "x"): "missing_id",
        ("12.0", None): "unreadable_id",
        ("1", ""): "missing_quantity",
        ("1", "2 pcs"): "unreadable_quantity",
        ("1", "-0.0"): "zero_quantity",
    }
    rows = [
        make_raw_line(transaction_id=txn_id, quantity=quantity)
        for txn_id, quantity in cases
    ]
    rejected = cleaning.rejected(
        make_raw_df(spark, TRANSACTIONS, make_raw_line(), *rows), TRANSACTIONS
    )
    expected = [(*raw_values, reason) for raw_values, reason in cases.items()]
    assert collect_rows(rejected, "transaction_id", "quantity", "reason") == expected


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.entity)
def test_every_raw_row_is_either_cleaned_or_rejected(spark, odd_archive, feed):
    archive = Archive(spark, odd_archive)
    rejected_count = cleaning.rejected(archive.raw(feed), feed).count()
    assert (
        0 < rejected_count == archive.raw(feed).count() - archive.records(feed).count()
    )


def test_coordinates_fall_back_to_latlng_independently(spark):
    raw = make_raw_df(
        spark,
        STORES,
        {"id": "1", "type": " HYPER ", "latlng": "48.85, 2.35", "latitude": "1.5"},
        {"id": "2", "type": " ", "latlng": "48.85", "longitude": "east"},
    )
    stores = collect_rows(
        cleaning.clean_stores(raw), "store_type", "latitude", "longitude"
    )
    assert stores == [("hyper", 1.5, 2.35), ("", 48.85, None)]


def test_brand_mapping_is_not_transitive_and_ean_keeps_leading_zeros(spark):
    mapping = make_df(spark, BRAND_MAPPING_SCHEMA, [("a", "b"), ("b", "c")])
    products = [
        {"id": "1", "brand": " A ", "ean": "007"},
        {"id": "2", "brand": "Other"},
    ]
    cleaned = cleaning.clean_products(make_raw_df(spark, PRODUCTS, *products), mapping)
    assert_rows(cleaned.select("brand", "ean"), [("b", "007"), ("other", None)])


def test_current_returns_latest_record_and_preserves_nulls(spark):
    later_timestamp = {"dropped_at": NOON + timedelta(microseconds=1)}
    raw = make_raw_df(
        spark,
        CLIENTS,
        {"id": "7", "name": "earlier line", "drop_id": 2, **later_timestamp},
        {"id": " 007", "name": "current", "drop_id": 2, **later_timestamp},
        {"id": "7", "name": "earlier drop", "drop_id": 1, **later_timestamp},
        {"id": "7", "name": "earlier time", "account_id": "5", "drop_id": 9},
    )
    current_clients = masters.current(cleaning.clean_clients(raw), "client_id")
    assert collect_rows(current_clients, "client_id", "name", "account_id") == [
        (7, "current", None)
    ]
