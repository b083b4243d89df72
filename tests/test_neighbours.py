import math
import random
import re

import pytest

from tests.support import assert_rows, make_df
from tillhouse.operators import neighbours
from tillhouse.operators.neighbours import nearest_stores
from tillhouse.plans.benchmark import get_physical_plan


def distance_km(origin: tuple, destination: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)
    return round(2 * 6371 * math.asin(min(1, half_chord)), 3)


@pytest.mark.parametrize("reach_km", [0.002, 25, 20_000])
def test_nearest_stores_matches_brute_force_search(spark, reach_km):
    rng = random.Random(5)
    locations = [
        (
            min(90, lat + rng.gauss(0, stddev)),
            (lon + rng.gauss(0, stddev) + 180) % 360 - 180,
        )
        for lat, lon in [(48.85, 2.35), (-16.5, 180), (89.9, 10)]
        for stddev in (0, 1e-6, 1e-5, 1e-3, 0.1, 1, 15)
        for _ in range(15)
    ]
    stores = dict(zip(rng.sample(range(-50, 1000), len(locations)), locations))
    expected = []
    for store_id, coords in stores.items():
        km, nearest_id = min(
            (distance_km(coords, stores[o]), o) for o in stores if o != store_id
        )
        expected.append(
            (store_id, nearest_id, km) if km <= reach_km else (store_id, None, None)
        )

    invalid_location_rows = [(1001, 0, 0), (1002, 91, 2), (1003, None, 2)]
    rows = [
        *((store_id, *coords) for store_id, coords in stores.items()),
        *invalid_location_rows,
    ]
    stores_df = make_df(
        spark, "store_id bigint, latitude double, longitude double", rows
    )
    assert_rows(nearest_stores(stores_df, reach_km), expected)


def test_partitions_scale_with_store_count_and_grid_is_not_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "STORES_PER_TASK", 10)
    rows = [(store_id, 40.0 + store_id // 2, 2.0) for store_id in range(62)]
    stores_df = make_df(
        spark, "store_id bigint, latitude double, longitude double", rows
    )
    nearest_df = nearest_stores(stores_df, 25)
    plan = get_physical_plan(nearest_df)
    assert plan.count("RoundRobinPartitioning(7)") >= 2
    joins = re.findall(
        r"^\(\d+\) (\w+Join).*\nLeft keys .*_sought_", plan, re.MULTILINE
    )
    assert joins == ["SortMergeJoin"] * 3
    assert_rows(nearest_df, [(store_id, store_id ^ 1, 0.0) for store_id in range(62)])
