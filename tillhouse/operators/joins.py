"""DataFrame join and union helpers, with support for skewed join keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup``, keeping the plan eligible for skew join optimization.

    No broadcast is forced: Spark broadcasts ``lookup`` if it estimates it to be small. Otherwise it
    shuffles both sides and adaptive query execution (AQE) splits skewed partitions. AQE only does
    so when the join has its own two shuffles and no downstream step relies on their partitioning.
    Joining on temporary copies of the keys guarantees both; ``greatest(key, null)`` is a copy
    that the optimizer does not trace back to the key.

    An inner lookup runs as a left join followed by a filter on matched rows. This prevents Spark
    from broadcasting ``df``, whose compressed files can appear smaller than ``lookup``.
    """

    def with_key_copies(side: DataFrame, prefix: str) -> DataFrame:
        return side.selectExpr(
            "*", *(f"greatest({key}, NULL) AS _{prefix}_{key}" for key in keys)
        )

    def build_key_condition(template: str) -> str:
        return " AND ".join(template.format(key) for key in keys)

    joined = with_key_copies(df, "sought").join(
        with_key_copies(lookup, "found").drop(*keys),
        expr(build_key_condition("_sought_{0} = _found_{0}")),
        "left" if how == "inner" else how,
    )
    if how == "inner":
        joined = joined.where(
            build_key_condition("_sought_{0} <=> _found_{0} AND {0} IS NOT NULL")
        )
    return joined.drop(
        *(f"_{prefix}_{key}" for prefix in ("sought", "found") for key in keys)
    )


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)
