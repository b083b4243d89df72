"""Basket aggregations and matching of returns to purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    expr,
    last,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.dates import age_in_days
from tillhouse.functions.measures import total
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

# Receipt numbers are occasionally reused, so the number alone does not identify a basket.
BASKET_KEY = ("store_id", "transaction_id", "transaction_date")


def baskets(lines: DataFrame, basket_key: Sequence[str] = BASKET_KEY) -> DataFrame:
    """Return one row per basket with its total quantity, value and distinct product count.

    ``collect_set`` aggregates map-side and needs one shuffle of baskets, whereas a distinct count
    would shuffle nearly all the lines twice.
    """
    return lines.groupBy(*basket_key).agg(
        total("quantity").alias("basket_size"),
        total("spend").alias("basket_value"),
        size(collect_set("product_id")).cast("bigint").alias("basket_item_count"),
    )


def get_distinct_ids_per_cell(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return each distinct receipt and known client (``is_client``) per group as an ``id`` row.

    Only receipt rows carry quantity and spend, to avoid double counting.
    """
    unpivot_expr = """stack(2,
        true, client_id, NULL, NULL,
        false, transaction_id, quantity, spend) AS (is_client, id, quantity, spend)"""
    unpivoted = lines.select(*group_cols, expr(unpivot_expr)).where("id IS NOT NULL")
    return unpivoted.groupBy(*unpivoted.drop("quantity", "spend").columns).agg(
        F.sum("quantity").alias("quantity"), F.sum("spend").alias("spend")
    )


def collect_basket_items(lines: DataFrame) -> DataFrame:
    """Return one row per basket, listing its distinct products.

    Products are deduplicated before the shuffle, so a basket's aggregation state is no larger than
    its output list, regardless of its line count.
    """
    products = collect_set("product_id")
    return lines.groupBy(*BASKET_KEY).agg(
        count("*").alias("line_count"),
        total("quantity").alias("basket_size"),
        total("spend").alias("basket_value"),
        size(products).cast("bigint").alias("basket_item_count"),
        array_join(sort_array(products).cast("array<string>"), ",").alias(
            "product_ids"
        ),
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return line to the client's latest purchase of the product on or before that day.

    Purchases and returns are combined into one row per client, product and day, so each window
    partition is bounded by the number of days, even for skewed clients or products.
    """
    pair_key = ("client_id", "product_id")
    daily_key = (*pair_key, "transaction_date")
    returns = materialize(
        lines.where(col("quantity") < 0).select(
            "transaction_id",
            *pair_key,
            "store_id",
            "transaction_date",
            "quantity",
            "spend"
        ),
        "returns",
    )
    return_days = returns.select(*daily_key).dropna()
    purchases = (
        lines.where(col("quantity") > 0).select(*daily_key, "transaction_id").dropna()
    )
    purchases = lookup_join(
        purchases, return_days.select(*pair_key).distinct(), *pair_key, how="left_semi"
    )

    max_transaction_id = F.max("transaction_id")
    purchase = struct(
        max_transaction_id.alias("purchase_transaction_id"),
        col("transaction_date").alias("purchase_date"),
    )
    running_window = Window.partitionBy(*pair_key).orderBy("transaction_date")
    latest_purchases = (
        purchases.unionByName(return_days, allowMissingColumns=True)
        .groupBy(*daily_key)
        .agg(when(max_transaction_id.isNotNull(), purchase).alias("purchase"))
        .withColumn("purchase", last("purchase", ignorenulls=True).over(running_window))
        .select(*daily_key, "purchase.*")
    )
    return lookup_join(returns, latest_purchases, *daily_key).withColumn(
        "days_to_return", age_in_days("purchase_date", col("transaction_date"))
    )
