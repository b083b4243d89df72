"""Graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is materialized to shared scratch storage to truncate lineage, so query plans stay
small and losing an executor costs at most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _get_min_neighbours(edges, "high"), "high")
    return joined.select(
        relinked_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.where("is_high = 1 and n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns, the endpoints of an undirected edge. Roots get no row of their own.
    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), with aggregations and joins in place of adjacency lists.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialize(edges.where("high != low"), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "root")


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (a unique ``source`` and its ``target``) to each source's terminal node.

    Returns ``source``, ``end`` and ``hops``; the last two are null if the chain enters a cycle.
    Pointer jumping doubles the distance covered in each iteration. Terminating chains exist at
    every length up to the longest, so once an iteration resolves none, only cycles remain.
    """
    paths = materialize(
        edges.select(
            "source", "target", lit(1).alias("hops"), lit(False).alias("ended")
        ),
        "walks",
    )
    previous_count = None
    unresolved_count = paths.count()
    while unresolved_count and unresolved_count != previous_count:
        successors = paths.select(
            col("source").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        extended_paths = lookup_join(paths, successors, "target").select(
            "source",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        paths = materialize(extended_paths, "walks")
        previous_count = unresolved_count
        unresolved_count = paths.where(~col("ended")).count()
    is_resolved = col("ended")
    return paths.select(
        "source",
        when(is_resolved, col("target")).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
    )
