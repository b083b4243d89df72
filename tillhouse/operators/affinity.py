"""Market basket analysis with exact co-occurrence counts for baskets of any size.

Products below the support threshold are pruned first, unless they make up only a small share of
items. An ordinary basket then generates a bounded number of pairs. A wide basket (a bulk order, a
stuck receipt number) is only checked for candidate pairs that it could bring up to the threshold.
Products that appear in enough wide baskets to form a frequent pair from those alone are counted
with a tiled self-join.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.baskets import BASKET_KEY
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import materialize, run_together

WIDE_BASKET_THRESHOLD = 200
PAIRS_PER_TASK = 5_000_000
# Pruning rare products may shuffle all items, which is not worth the cost below this share.
RARE_SHARE = 0.1
PAIR_KEY = ("product_a", "product_b")


class BasketItems:
    """The distinct purchased products of each basket, materialized for reuse in later passes."""

    def __init__(
        self,
        lines: DataFrame,
        basket_key: Sequence[str] = BASKET_KEY,
        ordinary_width: int = WIDE_BASKET_THRESHOLD,
    ):
        purchases = lines.where("quantity > 0 AND product_id IS NOT NULL")
        items = materialize(
            purchases.select(*basket_key, "product_id").distinct(), "basket-items"
        )
        self.items = items.select(struct(*basket_key).alias("basket"), "product_id")
        self.ordinary_width = ordinary_width
        self.widths = self.items.groupBy("basket").agg(count("*").alias("width"))
        product_counts = self.items.groupBy("product_id").agg(
            count("*").alias("baskets")
        )
        basket_stats = self.widths.agg(
            count("*"), count_if(col("width") > ordinary_width)
        )
        (self.basket_count, self.wide_count), self.product_baskets = run_together(
            lines.sparkSession,
            [
                basket_stats.first,
                lambda: materialize(product_counts, "product-baskets"),
            ],
        )

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return the pairs ``product_a < product_b`` with ``pair_baskets >= min_baskets``."""
        items = self.items
        is_frequent = col("baskets") >= min_baskets
        rare_share = F.sum(when(~is_frequent, col("baskets"))) / F.sum("baskets")
        if self.product_baskets.agg(rare_share >= RARE_SHARE).first()[0]:
            frequent_products = self.product_baskets.where(is_frequent)
            items = lookup_join(items, frequent_products, "product_id", how="left_semi")
        if self.wide_count:
            counts = self._pair_counts_with_wide_baskets(items, min_baskets)
        else:
            counts = pair_counts(items)
        return counts.where(col("pair_baskets") >= min_baskets)

    def _pair_counts_with_wide_baskets(
        self, items: DataFrame, min_baskets: int
    ) -> DataFrame:
        wide_baskets = materialize(
            self.widths.where(col("width") > self.ordinary_width), "wide-baskets"
        )
        ordinary_counts = pair_counts(
            lookup_join(items, wide_baskets, "basket", how="left_anti")
        )
        ordinary_counts = materialize(ordinary_counts, "pair-counts")
        wide_items = materialize(
            lookup_join(items, wide_baskets, "basket", how="left_semi"), "wide-items"
        )
        wide_product_counts = wide_items.groupBy("product_id").agg(
            count("*").alias("baskets")
        )
        frequent_in_wide = wide_product_counts.where(col("baskets") >= min_baskets)
        wide_pairs = _lookup_candidate_pairs(
            ordinary_counts, wide_items, wide_product_counts, min_baskets
        ).union(
            _generate_tiled_pairs(
                lookup_join(
                    wide_items, frequent_in_wide, "product_id", how="left_semi"
                ),
                self.ordinary_width,
            )
        )
        return (
            ordinary_counts.union(wide_pairs.withColumn("pair_baskets", lit(1)))
            .groupBy(*PAIR_KEY)
            .agg(F.sum("pair_baskets").alias("pair_baskets"))
        )


def pair_counts(items: DataFrame) -> DataFrame:
    """Count product pairs, assuming that no basket exceeds the ordinary width."""
    later_products = F.slice("products", col("position") + 2, F.size("products"))
    return (
        items.groupBy("basket")
        .agg(sort_array(collect_list("product_id")).alias("products"))
        .select("products", posexplode("products").alias("position", "product_a"))
        .select("product_a", explode(later_products).alias("product_b"))
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("pair_baskets"))
    )


def _with_basket_counts(pairs: DataFrame, product_baskets: DataFrame) -> DataFrame:
    """Add ``baskets_a`` and ``baskets_b``, dropping pairs where either product has no count."""
    for side in "ab":
        counts = product_baskets.toDF(f"product_{side}", f"baskets_{side}")
        pairs = lookup_join(pairs, counts, f"product_{side}", how="inner")
    return pairs


def _lookup_candidate_pairs(
    ordinary_counts: DataFrame,
    wide_items: DataFrame,
    wide_product_counts: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Return one row per occurrence of a candidate pair in a wide basket.

    Candidates have a product in fewer than ``min_baskets`` wide baskets, so they can only qualify
    if already in ``ordinary_counts``. Only the rarer product's wide baskets need to be checked.
    """
    max_wide_count = least("baskets_a", "baskets_b")
    is_a_rarer = col("baskets_a") <= col("baskets_b")
    a, b = map(col, PAIR_KEY)
    candidates = (
        _with_basket_counts(ordinary_counts, wide_product_counts)
        .where(
            (max_wide_count < min_baskets)
            & (col("pair_baskets") + max_wide_count >= min_baskets)
        )
        .select(
            *PAIR_KEY,
            when(is_a_rarer, a).otherwise(b).alias("product_id"),
            when(is_a_rarer, b).otherwise(a).alias("other"),
        )
    )
    probes = lookup_join(candidates, wide_items, "product_id", how="inner")
    other_items = wide_items.withColumnRenamed("product_id", "other")
    return lookup_join(probes, other_items, "basket", "other", how="left_semi").select(
        *PAIR_KEY
    )


def _generate_tiled_pairs(items: DataFrame, tile_width: int) -> DataFrame:
    """Return one row per wide basket for each pair that could be frequent from wide baskets alone.

    Baskets are split into tiles across partitions, so no single task holds or pairs a whole basket.
    """
    tile_counts = items.groupBy("basket").agg(
        ceil(count("*") / tile_width).alias("tiles")
    )
    tile_counts = materialize(tile_counts, "tile-counts")
    (num_tile_pairs,) = tile_counts.agg(zeroifnull(F.sum(F.pow("tiles", 2)))).first()
    # Size partitions by the number of generated pairs; Spark would use the much smaller input size.
    num_partitions = math.ceil(num_tile_pairs * tile_width**2 / PAIRS_PER_TASK)
    num_partitions = max(
        num_partitions, items.sparkSession.sparkContext.defaultParallelism
    )

    items = lookup_join(items, tile_counts, "basket")
    tile = (pmod(xxhash64("product_id"), "tiles") + 1).alias("tile")
    tiles = items.groupBy("basket", tile).agg(
        collect_list("product_id").alias("products")
    )
    replicated_items = items.select(
        "basket",
        col("product_id").alias("product_a"),
        explode(sequence(lit(1), "tiles")).alias("tile"),
    )
    join_keys = ["basket", "tile"]
    return (
        replicated_items.repartition(num_partitions, *join_keys)
        .join(
            tiles.repartition(num_partitions, *join_keys).hint("shuffle_hash"),
            join_keys,
        )
        .select("product_a", explode("products").alias("product_b"))
        .where("product_a < product_b")
    )


def compute_pair_affinity(basket_items: BasketItems, min_baskets: int = 5) -> DataFrame:
    """Return frequent pairs with their confidence in both directions and their lift."""
    pair_baskets, baskets_a, baskets_b = (
        col(name).cast("double") for name in ("pair_baskets", "baskets_a", "baskets_b")
    )
    pairs = _with_basket_counts(
        basket_items.frequent_pairs(min_baskets), basket_items.product_baskets
    )
    return pairs.withColumns(
        {
            "confidence_a_to_b": pair_baskets / baskets_a,
            "confidence_b_to_a": pair_baskets / baskets_b,
            "lift": pair_baskets * basket_items.basket_count / (baskets_a * baskets_b),
        }
    )


def _extended(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each of its ``options``, keeping the new item as ``product_a``.

    Repartitions first, since Spark would size tasks by the small input before the explode.
    """
    num_partitions = int(itemsets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = itemsets.repartition(num_partitions, "members", "options")
    exploded = repartitioned.withColumn("product_a", explode("options"))
    return exploded.withColumn("members", array_append("members", col("product_a")))


def _grow_frequent_itemsets(
    itemsets: DataFrame, adjacency: DataFrame, frequent: DataFrame | None
) -> DataFrame:
    """Return :func:`_extended` itemsets that are ``frequent`` and extendable, duplicates merged."""
    extended = (
        lookup_join(_extended(itemsets), adjacency, "product_a")
        .withColumn("options", sort_array(array_intersect("options", "partners")))
        .where(F.size("options") > 0)
        .groupBy("members", "options")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return (
        extended
        if frequent is None
        else lookup_join(extended, frequent, "members", how="left_semi")
    )


def frequent_sets(
    basket_items: BasketItems,
    min_baskets: int = 10,
    min_support: float = 0.001,
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of two to ``max_size`` products that meet both thresholds, with exact counts.

    Only frequent itemsets are extended, one product at a time, and only with products that form a
    frequent pair with every member. Baskets are first pruned to the products in frequent pairs (at
    most the mean basket width divided by ``min_support``), and identical baskets are merged.
    Each size is counted as it is generated; only frequent, extendable itemsets are materialized.
    """
    min_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * basket_items.basket_count)
    )
    pairs = materialize(basket_items.frequent_pairs(min_count), "frequent-pairs")
    adjacency = pairs.groupBy("product_a").agg(
        collect_list("product_b").alias("partners")
    )
    paired_products = pairs.select(
        explode(array(*PAIR_KEY)).alias("product_id")
    ).distinct()
    itemsets = (
        lookup_join(basket_items.items, paired_products, "product_id", how="left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("product_id")).alias("options"))
        .where(F.size("options") > 2)
        .groupBy("options")
        .agg(count("*").alias("baskets"))
        .withColumn("members", array().cast("array<bigint>"))
    )
    itemsets = _grow_frequent_itemsets(itemsets, adjacency, frequent=None)

    frequent_by_size = [
        pairs.select(
            array(*PAIR_KEY).alias("members"), col("pair_baskets").alias("baskets")
        )
    ]
    for size in range(3, max_size + 1):
        is_last = size == max_size
        itemsets = _grow_frequent_itemsets(itemsets, adjacency, frequent_by_size[-1])
        itemsets = itemsets if is_last else materialize(itemsets, "held-sets")
        counts = (
            _extended(itemsets)
            .groupBy("members")
            .agg(F.sum("baskets").alias("baskets"))
        )
        frequent = counts.where(col("baskets") >= min_count)
        frequent_by_size.append(
            frequent if is_last else materialize(frequent, "frequent-sets")
        )

    return union_all(frequent_by_size).select(
        array_join(col("members").cast("array<string>"), ",").alias("product_ids"),
        F.size("members").alias("set_size"),
        col("baskets").alias("basket_count"),
        (col("baskets") / basket_items.basket_count).alias("support"),
    )
