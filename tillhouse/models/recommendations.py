"""Product recommendations per client, based on basket co-occurrence.

A product's score approximates its probability of being in the client's next basket: its support,
plus the confidence of the association rule from each product the client buys, weighted by that
product's share of the client's purchases. Only rule consequents and the most popular unpurchased
products are scored, so the cost scales with purchases rather than with clients times products.

Pair counts are exact for baskets of any width. Products that repeatedly co-occur in wide baskets
all get rules for each other, so their rule count is quadratic in the basket width.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from tillhouse.operators.affinity import BasketItems
from tillhouse.operators.baskets import BASKET_KEY
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_total
from tillhouse.session import materialize, run_together
from tillhouse.sources.warehouse import TableSpec, Warehouse

RECOMMENDATIONS = TableSpec.of(
    "models", "recommendations", "Ranked new products per client."
)
HIT_RATE = TableSpec.of(
    "models", "recommendation_hits", "Hit rate on the held-out period."
)

HELD_OUT_DAYS = 30

# Include the client so that two clients' purchases on one receipt do not count as co-occurring.
VISIT_KEY = ("client_id", *BASKET_KEY)

# Pairs below these support and confidence thresholds are treated as noise.
MIN_SHARED_BASKETS = 3
MIN_CONFIDENCE = 0.05
# Added to the denominator of each share, so that one or two purchases are not overweighted.
SMOOTHING = 10
# Votes are fixed-point integers in units of 1e-9, so their sum is independent of summation order.
_SCORE_UNIT = 1e-9
# Each client-product interaction explodes into many candidates, so shuffle size understates cost.
INTERACTIONS_PER_TASK = 60_000
_RULE_FIELDS = ("place", "baskets", "pair_baskets")


def filter_purchases_up_to(lines: DataFrame, end_date: date) -> DataFrame:
    """Return purchase lines with a known client and product, up to and including ``end_date``."""
    purchases = lines.where(
        (col("quantity") > 0) & (col("transaction_date") <= end_date)
    )
    return purchases.dropna(subset=["client_id", "product_id"])


def _confidence(pair_baskets: Column) -> Column:
    return pair_baskets / (col("baskets") + SMOOTHING)


def companions(basket_items: BasketItems) -> DataFrame:
    """Return the association rules ``product_id -> companion`` that meet both thresholds.

    A product's confidences sum to the mean width of its baskets, which bounds its rule count.
    """
    both_directions = stack(lit(2), "product_a", "product_b", "product_b", "product_a")
    pairs = basket_items.frequent_pairs(MIN_SHARED_BASKETS).select(
        both_directions.alias("product_id", "companion"), "pair_baskets"
    )
    confidence = _confidence(col("pair_baskets"))
    return (
        lookup_join(pairs, basket_items.product_baskets, "product_id")
        .select(
            "product_id", "companion", "pair_baskets", confidence.alias("confidence")
        )
        .where(col("confidence") >= MIN_CONFIDENCE)
    )


def _with_rules(popularity: DataFrame, model: DataFrame) -> DataFrame:
    """Join each product's rules to ``popularity``, as one array per field to compress well."""
    ranked_rules = lookup_join(
        model, popularity.withColumnRenamed("product_id", "companion"), "companion"
    )
    rules = sort_array(collect_list(struct(*_RULE_FIELDS)))
    rule_arrays = struct(*(rules[name].alias(name) for name in _RULE_FIELDS)).alias(
        "rules"
    )
    return popularity.join(
        ranked_rules.groupBy("product_id").agg(rule_arrays), "product_id", "left"
    )


def _generate_candidates(interactions: DataFrame, top_k: int) -> DataFrame:
    """Return each client's unpurchased candidates by popularity rank (``place``), with their votes.

    For a client with n products, the top n + ``top_k`` ranks contain ``top_k`` unpurchased ones, so
    those ranks are added with zero votes and null ``baskets``. Candidates are exploded only after
    the shuffle, which therefore moves at most one row per client and product.
    """
    client_window = Window.partitionBy("client_id")
    interactions = interactions.withColumns(
        {
            "nth": row_number().over(client_window.orderBy("place")),
            "all_lines": F.sum("lines").over(client_window),
        }
    )
    null_baskets = lit(None)
    zero_votes = lit(0)
    row_num = col("nth")

    def build_candidate(
        rank: Column, baskets: Column, votes: Column, is_bought: bool = False
    ) -> Column:
        numeric_fields = {"place": rank, "baskets": baskets, "votes": votes}
        fields = (
            value.cast("bigint").alias(name) for name, value in numeric_fields.items()
        )
        return struct(*fields, lit(is_bought).alias("is_bought"))

    def score_rule(rule: Column) -> Column:
        contribution = (
            _confidence(rule["pair_baskets"])
            * col("lines")
            / (col("all_lines") + SMOOTHING)
        )
        return build_candidate(
            rule["place"], rule["baskets"], contribution / _SCORE_UNIT
        )

    popular_ranks = sequence(
        when(row_num == 1, 1).otherwise(row_num + top_k), row_num + top_k
    )
    rules = arrays_zip(*(col(f"rules.{name}").alias(name) for name in _RULE_FIELDS))
    candidates = concat(
        coalesce(transform(rules, score_rule), array()),
        transform(
            popular_ranks, lambda rank: build_candidate(rank, null_baskets, zero_votes)
        ),
        array(build_candidate(col("place"), null_baskets, zero_votes, is_bought=True)),
    )
    return (
        interactions.select("client_id", inline(candidates))
        .groupBy("client_id", "place")
        .agg(
            F.max("baskets").alias("baskets"),
            F.sum("votes").alias("votes"),
            bool_or("is_bought").alias("is_bought"),
        )
        .where(~col("is_bought"))
    )


def recommend(history: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend ``top_k`` unpurchased products per client in ``history``, or all if fewer exist."""
    spark = history.sparkSession
    purchase_counts = history.groupBy("client_id", "product_id").agg(
        count("*").alias("lines")
    )
    basket_items, purchase_counts = run_together(
        spark,
        [
            lambda: BasketItems(history, VISIT_KEY),
            lambda: materialize(purchase_counts, "bought"),
        ],
    )
    popularity_order = [desc("baskets"), "product_id"]
    steps = [
        lambda: materialize(companions(basket_items), "companions"),
        lambda: with_running_total(
            basket_items.product_baskets, popularity_order, lit(1), "place"
        ),
    ]
    model, popularity = run_together(spark, steps)
    num_partitions = max(
        purchase_counts.count() // INTERACTIONS_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    interactions = lookup_join(
        purchase_counts, _with_rules(popularity, model), "product_id"
    ).repartition(num_partitions, "client_id")

    score = col("votes") * _SCORE_UNIT + col("baskets") / basket_items.basket_count
    client_window = Window.partitionBy("client_id")
    is_top_scored = score.isNotNull() & (
        F.rank().over(client_window.orderBy(score.desc())) <= top_k
    )
    is_popular = row_number().over(client_window.orderBy("place")) <= top_k
    top_candidates = (
        _generate_candidates(interactions, top_k)
        .withColumn("is_finalist", is_top_scored | is_popular)
        .where("is_finalist")
        .select("client_id", "place", "votes")
    )
    score_window = client_window.orderBy(desc("score"), "product_id")
    return (
        lookup_join(top_candidates, popularity, "place", how="inner")
        .withColumn("score", score)
        .withColumn("recommendation_rank", row_number().over(score_window))
        .where(col("recommendation_rank") <= top_k)
        .select("client_id", "recommendation_rank", "product_id", "score")
    )


def evaluate(
    recommendations: DataFrame, purchases: DataFrame, cutoff: date
) -> DataFrame:
    """Compute the hit rate for clients with recommendations and a new product after ``cutoff``."""
    join_keys = ["client_id", "product_id"]
    new_purchases = (
        purchases.groupBy(*join_keys)
        .agg(F.min("transaction_date").alias("first_bought"))
        .where(col("first_bought") > cutoff)
    )
    covered_clients = recommendations.where(col("recommendation_rank") == 1)
    client_hits = (
        new_purchases.join(recommendations, join_keys, "left")
        .groupBy("client_id")
        .agg((count("recommendation_rank") > 0).alias("is_hit"))
        .join(covered_clients, "client_id", "left_semi")
    )
    return client_hits.agg(
        count("*").alias("clients"),
        count_if("is_hit").alias("hits"),
        avg(col("is_hit").cast("double")).alias("hit_rate"),
    )


def run_recommendation_job(
    warehouse: Warehouse, lines: DataFrame, cutoff: date, as_of: date
) -> DataFrame:
    """Publish and return recommendations at ``cutoff``; publish their hit rate up to ``as_of``."""
    recommendations = warehouse.publish(
        RECOMMENDATIONS, recommend(filter_purchases_up_to(lines, cutoff))
    )
    warehouse.publish(
        HIT_RATE,
        evaluate(recommendations, filter_purchases_up_to(lines, as_of), cutoff),
    )
    return recommendations
