"""Exact global ranking without a single-partition window."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lag,
    lit,
    posexplode,
    spark_partition_id,
)

from tillhouse.session import materialize


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add the partition id as ``_range``.

    The result is materialized because the sampled boundaries vary between runs.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(partitioned, "ranges")


def with_previous_value(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the previous value of ``column`` in ascending order, or null for the first row.

    Values must be unique and non-null. Each range partition is processed by its own task, and only
    its maximum is collected to seed the next partition.
    """
    partitioned = _range_partition(df, [column])
    max_values = sorted(
        partitioned.groupBy("_range").agg(F.max(column).cast("string")).collect()
    )
    previous_max = {
        index: max_value for (_, max_value), (index, _) in pairwise(max_values)
    }
    boundaries = [
        previous_max.get(index) for index in range(max(previous_max, default=0) + 1)
    ]
    boundary_value = get(lit(boundaries), "_range").cast(df.schema[column].dataType)
    lag_value = lag(column).over(Window.partitionBy("_range").orderBy(column))
    return partitioned.withColumn(output_col, coalesce(lag_value, boundary_value)).drop(
        "_range"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add an inclusive running total of the integer ``weight``; ``order_by`` must have no ties.

    Each range partition is summed by its own task, and only its total is collected to compute the
    offsets of later partitions.
    """
    partitioned = _range_partition(df, order_by)
    totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offset = lit(list(accumulate(ordered_totals, initial=0)))[col("_range")]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(output_col, offset + F.sum(weight).over(window)).drop(
        "_range"
    )


def get_values_at_ranks(
    df: DataFrame, row_count: int, measures: Mapping[str, Column], ranks: Sequence[int]
) -> dict[str, list[float]]:
    """Return each measure's exact values at 1-based ascending ranks. Measures must be non-null."""
    measure_array = array(*(measure.cast("double") for measure in measures.values()))
    value_counts = df.select(posexplode(measure_array).alias("measure", "value"))
    value_counts = value_counts.groupBy("measure", "value").count()
    running_counts = with_running_total(
        value_counts, ["measure", "value"], col("count"), "so_far"
    )

    last_rank = col("so_far") - col("measure").cast("bigint") * row_count
    first_rank = last_rank - col("count") + 1
    matching_ranks = F.filter(
        lit(list(ranks)), lambda rank: rank.between(first_rank, last_rank)
    )
    ranked_values = sorted(
        running_counts.select("measure", explode(matching_ranks), "value").collect()
    )
    return {
        name: [value for measure, _, value in ranked_values if measure == index]
        for index, name in enumerate(measures)
    }
