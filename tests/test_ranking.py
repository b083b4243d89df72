"""Test global ordering operators on data that spans multiple range partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, signum

from tests.support import assert_rows, make_df, settings
from tillhouse.operators.ranking import (
    get_values_at_ranks,
    with_previous_value,
    with_running_total,
)


@pytest.fixture(params=[0, 3, 200])
def values(spark, request):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield sorted(random.Random(4).sample(range(-500, 500), request.param))


@pytest.fixture
def rows(spark, values):
    return make_df(spark, "value bigint", [(value,) for value in reversed(values)])


def test_previous_values(rows, values):
    assert_rows(
        with_previous_value(rows, "value", "previous"), zip(values, [None, *values])
    )


def test_running_totals(rows, values):
    totals_df = with_running_total(rows, ["value"], col("value"), "so_far")
    assert_rows(totals_df, zip(values, accumulate(values)))


def test_values_at_ranks_with_and_without_ties(rows, values):
    ranks = sorted({1, len(values) // 2, len(values)}) if values else []
    measures = {"plain": col("value"), "tied": signum("value")}
    assert get_values_at_ranks(rows, len(values), measures, ranks or [0]) == {
        "plain": [values[rank - 1] for rank in ranks],
        "tied": [max(-1, min(1, values[rank - 1])) for rank in ranks],
    }
