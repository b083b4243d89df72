"""Store activity metrics: hourly traffic, rolling activity and client overlap between stores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    lead,
    least,
    lit,
    unix_date,
    when,
)

from tillhouse.functions.measures import total
from tillhouse.functions.parsing import read_clock_minutes
from tillhouse.operators.baskets import get_distinct_ids_per_cell
from tillhouse.operators.customers import primary_stores, store_visits
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.neighbours import nearest_stores
from tillhouse.session import materialize


def compute_hourly_traffic(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales by store and hour of day, and count lines recorded outside opening hours.

    A closing time before the opening time runs past midnight, and equal times mean always open.
    ``closed_lines`` is null when the store's hours are unknown.
    """
    time_cols = (
        read_clock_minutes(name).alias(name) for name in ("opening", "closing")
    )
    store_hours = stores.select("store_id", *time_cols).dropna()
    valid_lines = lines.where("hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59")
    opening = col("opening")
    closing = col("closing")
    minute_of_day = col("hour") * 60 + col("minute")
    before_open = minute_of_day < opening
    after_close = minute_of_day >= closing
    is_closed = when(opening < closing, before_open | after_close).otherwise(
        before_open & after_close
    )
    return (
        lookup_join(valid_lines.dropna(subset="store_id"), store_hours, "store_id")
        .groupBy("store_id", "hour")
        .agg(
            count("*").alias("line_count"),
            count_distinct("transaction_id").alias("num_transactions"),
            total("spend").alias("total_spend"),
            F.sum(is_closed.cast("int")).alias("closed_lines"),
        )
    )


def compute_rolling_activity(lines: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compute rolling sales totals and exact distinct counts per store and trading day.

    To avoid duplicating lines across overlapping windows, each client or transaction emits +1 on
    the day it occurs and -1 when it next occurs or leaves the lookback window. The distinct counts
    are running sums of these deltas. Both window partitionings hold one row per day.
    """
    valid_lines = lines.dropna(subset=["store_id", "transaction_date"])
    daily_ids = get_distinct_ids_per_cell(
        valid_lines, "store_id", unix_date("transaction_date").alias("day")
    )
    next_seen = lead("day").over(
        Window.partitionBy("id", "store_id", "is_client").orderBy("day")
    )
    deltas_expr = """stack(2,
        day, 1, quantity, spend,
        exit_day, -1, NULL, NULL) AS (day, change, quantity, spend)"""

    def sum_deltas(condition: Column) -> Column:
        return F.sum(when(condition, col("change")).otherwise(0))

    daily_deltas = (
        daily_ids.withColumn(
            "exit_day", least(next_seen, col("day") + lookback_days + 1)
        )
        .selectExpr("store_id", "is_client", deltas_expr)
        .groupBy("store_id", "day")
        .agg(
            sum_deltas(col("is_client")).alias("clients"),
            sum_deltas(~col("is_client")).alias("receipts"),
            F.sum("quantity").alias("quantity"),
            F.sum("spend").alias("spend"),
            (F.max("change") > 0).alias("is_trading_day"),
        )
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("day")
    lookback_window = cumulative_window.rangeBetween(-lookback_days, 0)
    return (
        daily_deltas.select(
            "store_id",
            date_from_unix_date("day").alias("as_of_date"),
            F.sum("clients").over(cumulative_window).alias("active_clients"),
            F.sum("receipts").over(cumulative_window).alias("num_transactions"),
            total("quantity", over=lookback_window).alias("total_quantity"),
            total("spend", over=lookback_window).alias("total_spend"),
            "is_trading_day",
        )
        .where("is_trading_day")
        .drop("is_trading_day")
    )


def compute_cross_shopping(lines: DataFrame) -> DataFrame:
    """Aggregate clients' purchases at other stores, grouped by their primary store."""
    visits = materialize(store_visits(lines), "store-visits")
    primary_store_lookup = (
        primary_stores(visits).select("client_id", "primary_store_id").dropna()
    )
    primary_client_counts = primary_store_lookup.groupBy("primary_store_id").agg(
        count("*").alias("regulars")
    )
    cross_store_sales = (
        lookup_join(visits, primary_store_lookup, "client_id", how="inner")
        .where(col("store_id") != col("primary_store_id"))
        .groupBy("primary_store_id", col("store_id").alias("other_store_id"))
        .agg(
            count("*").alias("client_count"),
            F.sum("line_count").alias("line_count"),
            total("spend").alias("total_spend"),
        )
    )
    return (
        lookup_join(cross_store_sales, primary_client_counts, "primary_store_id")
        .withColumn("client_share", col("client_count") / col("regulars"))
        .drop("regulars")
    )


def compute_nearest_store_overlap(
    lines: DataFrame, stores: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Count the clients each store shares with its nearest neighbour within ``radius_km``.

    Stores without valid coordinates are excluded.
    """
    neighbours = materialize(nearest_stores(stores, radius_km), "nearest-stores")
    store_clients = materialize(
        lines.select("store_id", "client_id").dropna().distinct(), "patrons"
    )
    neighbour_clients = store_clients.select(
        col("store_id").alias("nearest_store_id"),
        "client_id",
        lit(True).alias("is_shared"),
    )
    with_neighbour = lookup_join(
        store_clients, neighbours.drop("distance_km"), "store_id", how="inner"
    )
    counts = (
        with_neighbour.join(
            neighbour_clients, ["nearest_store_id", "client_id"], "left"
        )
        .groupBy("store_id")
        .agg(count("*").alias("nb_clients"), count("is_shared").alias("shared_clients"))
    )
    has_neighbour = col("nearest_store_id").isNotNull()
    return (
        neighbours.join(counts, "store_id", "left")
        .fillna(0, ["nb_clients", "shared_clients"])
        .withColumn("shared_clients", when(has_neighbour, col("shared_clients")))
    )
