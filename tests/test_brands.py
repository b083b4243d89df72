import random
from datetime import date, datetime
from functools import cache

import pytest

from tests.support import assert_rows, make_df, line, make_lines_df, write_archive
from tillhouse.operators.brands import (
    brand_history,
    aggregate_sales_by_historical_brand,
)
from tillhouse.plans.benchmark import get_physical_plan
from tillhouse.queries.products import brand_alias_suggestions


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_alias_suggestions_match_brute_force_edit_distance(spark, tmp_path, max_edits):
    rng = random.Random(max_edits)

    def generate_name() -> str:
        return "".join(rng.choices("abé\uff41🍋", k=rng.randint(1, 8)))

    mapping = {generate_name(): generate_name() for _ in range(60)} | {
        "": "nameless",
        "ab": "Ab",
    }
    known_names = {*mapping, *mapping.values()}
    spellings = {generate_name() for _ in range(400)}
    products = [
        {"id": product_id, "brand": raw_brand}
        for spelling in [*spellings, " "]
        for product_id, raw_brand in [
            ("1", spelling),
            ("01", spelling),
            ("2", f" {spelling.upper()}"),
        ]
    ]
    products += [{"id": "P-3", "brand": "rejected"}, {"id": "4"}]

    expected = []
    for spelling in spellings - known_names:
        distance, name = min((edits(spelling, name), name) for name in known_names)
        best_match = (name, distance, mapping.get(name, name))
        expected.append(
            (spelling, 2, *(best_match if distance <= max_edits else [None] * 3))
        )
    archive = write_archive(
        tmp_path, raw_products=products, brand_mapping=mapping.items()
    )
    assert_rows(brand_alias_suggestions(spark, archive, max_edits), expected)


def test_sales_use_brand_as_of_end_of_day_without_join(spark):
    deliveries = [
        (1, "old", datetime(2026, 2, 1)),
        (1, "brief", datetime(2026, 3, 10, 8)),
        (1, None, datetime(2026, 3, 10, 23)),
        (1, "new", datetime(2026, 4, 1)),
        (2, "unsold", datetime(2026, 2, 1)),
    ]
    product_records = make_df(
        spark,
        "product_id bigint, brand string, dropped_at timestamp_ntz, drop_id bigint, line_no bigint",
        [(*delivery, drop_id, 1) for drop_id, delivery in enumerate(deliveries)],
    )
    month_days = [(1, 5), (3, 9), (3, 10), (3, 10), (3, 31), (4, 1)]
    lines = make_lines_df(
        spark,
        *(line(transaction_date=date(2026, *month_day)) for month_day in month_days),
        *(line(transaction_date=None), line(product_id=3), line(product_id=None)),
    )
    sales = aggregate_sales_by_historical_brand(lines, brand_history(product_records))
    assert "Join" not in get_physical_plan(sales)
    assert_rows(
        sales,
        [
            (date(2026, 1, 1), "old", "new", 1, 1.0, 10.0),
            (date(2026, 3, 1), "old", "new", 1, 1.0, 10.0),
            (date(2026, 3, 1), None, "new", 3, 3.0, 30.0),
            (date(2026, 4, 1), "new", "new", 1, 1.0, 10.0),
        ],
    )
