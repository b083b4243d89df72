"""Three-dimensional sales cube with exact distinct counts.

A cube with two distinct counts makes Spark expand each line to 24 rows before the shuffle. Here
each line is shuffled as two rows, one for its transaction id and one for its client id. At each
grouping level, only an id's first occurrence in a group is flagged, which makes the distinct
counts additive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    struct,
)

from tillhouse.functions.measures import sales_totals
from tillhouse.operators.baskets import get_distinct_ids_per_cell

Dimensions = tuple[str, str, str]


def _grouping_id(dimensions: Dimensions, group_cols: Sequence[str]) -> int:
    """Return the grouping id of the level that groups by ``group_cols`` and rolls up the rest."""
    return sum(
        bit for bit, name in zip((4, 2, 1), dimensions) if name not in group_cols
    )


def _first_occurrence_flags(dimensions: Dimensions) -> dict[int, Column]:
    """Return a flag per grouping level that marks each id's first occurrence in its group.

    Three sort orders cover all eight levels. A window partition has one row per cube cell
    containing the id, so it is never larger than the report, however many lines the id has.
    """
    id_window = Window.partitionBy("id", "is_client")
    sort_orders = list(zip(dimensions, (*dimensions[1:], dimensions[0])))
    flags = {
        _grouping_id(dimensions, dimensions): lit(True),
        _grouping_id(dimensions, ()): row_number().over(
            id_window.orderBy(*sort_orders[0])
        )
        == 1,
    }
    for sort_order in sort_orders:
        for group_cols in (sort_order[:1], sort_order):
            previous_group = lag(struct(*group_cols)).over(
                id_window.orderBy(*sort_order)
            )
            flags[_grouping_id(dimensions, group_cols)] = ~previous_group.eqNullSafe(
                struct(*group_cols)
            )
    return flags


def build_sales_cube(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate transactions, clients, quantity and spend for all eight subsets of ``dimensions``.

    ``total_level`` is a bitmask of rolled-up dimensions: 4 for the first, 2 for the second and 1
    for the third.
    """
    flags = _first_occurrence_flags(dimensions)
    flagged_ids = get_distinct_ids_per_cell(lines, *dimensions).withColumns(
        {f"first_{level}": is_first for level, is_first in flags.items()}
    )

    def count_first_occurrences(condition: str) -> Column:
        return array(
            *(expr(f"count_if({condition} AND first_{n})") for n in sorted(flags))
        )

    base_aggregates = flagged_ids.groupBy(*dimensions).agg(
        count_first_occurrences("NOT is_client").alias("receipts"),
        count_first_occurrences("is_client").alias("clients"),
        F.sum("quantity").alias("quantity"),
        F.sum("spend").alias("spend"),
    )
    level = grouping_id().cast("int")

    def sum_counts_for_level(counts_col: str) -> Column:
        return get(array(*(F.sum(get(counts_col, n)) for n in sorted(flags))), level)

    cube = base_aggregates.cube(*dimensions).agg(
        level.alias("total_level"),
        sum_counts_for_level("receipts").alias("num_transactions"),
        sum_counts_for_level("clients").alias("unique_clients"),
        *sales_totals(),
    )
    return cube.select("total_level", *cube.drop("total_level").columns)
