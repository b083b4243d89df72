"""Silver layer: RFM metrics, primary store and segmentation labels for each client.

All per-client metrics use two-phase aggregation, so a hot key such as a shared walk-in card is
partially aggregated across many tasks before the results are merged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    grouping,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.dates import age_in_days
from tillhouse.functions.measures import (
    round_to_sum_precision,
    rounded_mean,
    rounded_ratio,
    total,
)
from tillhouse.functions.scoring import (
    CURRENT_RULES,
    SCORE_COLUMNS,
    RfmRules,
    customer_status,
    lifecycle_stage,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import get_values_at_ranks
from tillhouse.session import materialize

RFM_MEASURES = ("recency_days", "frequency", "monetary_value")
LABEL_COLUMNS = (
    "rfm_segment",
    "customer_status",
    "customer_lifecycle_stage",
    "is_repeat_customer",
)
PRIMARY_STORE_COLUMNS = (
    "primary_store_id",
    "primary_store_type",
    "primary_store_transaction_count",
    "store_loyalty_score",
)


def compute_rfm_metrics(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM metrics per client. Anonymous lines are grouped under a null ``client_id``."""
    return lines.groupBy("client_id").agg(
        age_in_days(F.max("transaction_date"), as_of).alias("recency_days"),
        count_distinct("transaction_id").alias("frequency"),
        total("spend").alias("monetary_value"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        rounded_mean("quantity").alias("avg_quantity_per_transaction"),
    )


def filter_complete_metrics(metrics: DataFrame) -> DataFrame:
    """Select ``client_id`` and the RFM measures, dropping rows where any of them is null."""
    return metrics.select("client_id", *RFM_MEASURES).dropna()


def with_scores(metrics: DataFrame, rules: RfmRules = CURRENT_RULES) -> DataFrame:
    """Add a score from 1 to 5 for each RFM measure."""
    return metrics.withColumns(rules.scores())


def with_labels(metrics: DataFrame, rules: RfmRules = CURRENT_RULES) -> DataFrame:
    """Add the RFM scores, marketing segment, status, lifecycle stage and repeat-customer flag."""
    status = customer_status(col("recency_days"))
    frequency = col("frequency")
    return with_scores(metrics, rules).withColumns(
        {
            "rfm_segment": rules.segment(),
            "customer_status": status,
            "customer_lifecycle_stage": lifecycle_stage(status, frequency == 1),
            "is_repeat_customer": frequency > 1,
        }
    )


def compute_quintile_scores(metrics: DataFrame) -> DataFrame:
    """Assign RFM quintiles: 1 plus one point for each full 20% of clients ranked strictly lower.

    A client outranks k/5 of all clients exactly when its value beats the one at that rank, so four
    exact order statistics per measure replace a global sort.
    """
    clients = materialize(filter_complete_metrics(metrics), "rfm-measures")
    sort_keys = {
        "recency_quintile": -col("recency_days"),
        "frequency_quintile": col("frequency"),
        "monetary_quintile": col("monetary_value"),
    }
    client_count = clients.count()
    ranks = [(client_count * quintile + 4) // 5 for quintile in range(1, 5)]
    thresholds = get_values_at_ranks(clients, client_count, sort_keys, ranks)
    return clients.withColumns(
        {
            name: sum(
                ((value > threshold).cast("int") for threshold in thresholds[name]),
                lit(1),
            )
            for name, value in sort_keys.items()
        }
    )


def _visit_aggs() -> list[Column]:
    return [
        count("transaction_id").alias("line_count"),
        count("quantity").alias("quantities"),
        F.sum("quantity").alias("quantity"),
        F.sum("spend").alias("spend"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    ]


def store_visits(lines: DataFrame) -> DataFrame:
    """Aggregate counts, totals and first/last dates per client and store, including null keys."""
    return lines.groupBy("client_id", "store_id").agg(*_visit_aggs())


def purchase_date_aggs(as_of: date) -> list[Column]:
    """Return recency and first/last purchase date aggregates over :func:`store_visits`."""
    return [
        age_in_days(F.max("last_date"), as_of).alias("recency_days"),
        F.min("first_date").alias("first_purchase_date"),
        F.max("last_date").alias("last_purchase_date"),
    ]


def primary_store_aggs() -> list[Column]:
    """Return aggregates over visits for a client's primary store and its percentage of lines.

    Stores are ranked by highest line count, then highest quantity, then lowest store id, with
    nulls last. Anonymous sales have no primary store.
    """
    sort_key = struct(
        "line_count", round_to_sum_precision("quantity"), bitwise_not("store_id")
    )
    max_line_count = F.max("line_count")
    measures = {
        "primary_store_id": max_by("store_id", sort_key),
        "primary_store_transaction_count": max_line_count,
        "store_loyalty_score": rounded_ratio(
            max_line_count * 100, F.sum("line_count"), 2
        ),
    }
    return [
        when(isnotnull("client_id"), value).alias(name)
        for name, value in measures.items()
    ]


def primary_stores(visits: DataFrame) -> DataFrame:
    """Compute :func:`primary_store_aggs` for each known client."""
    return (
        visits.where(isnotnull("client_id"))
        .groupBy("client_id")
        .agg(*primary_store_aggs())
    )


def with_primary_store_type(profiles: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the type of each client's primary store from the current ``stores``."""
    store_types = stores.select("store_id", "store_type").toDF(
        "primary_store_id", "primary_store_type"
    )
    return lookup_join(profiles, store_types, "primary_store_id")


def compute_store_loyalty(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each known client's primary store, its type and its share of the client's lines."""
    enriched = with_primary_store_type(primary_stores(store_visits(lines)), stores)
    return enriched.select("client_id", *PRIMARY_STORE_COLUMNS)


def build_customer_profiles(
    lines: DataFrame, as_of: date, rules: RfmRules = CURRENT_RULES
) -> DataFrame:
    """Build each client's profile from the sales lines in a single scan, without joins.

    Two grouping sets produce a client's visits and receipts. Receipts are reduced to counts by
    hash aggregation first, so the sort that selects the primary store handles fewer rows.
    """
    is_visit = grouping("store_id") == 0
    visits_and_receipts = lines.groupingSets(
        [["client_id", "store_id"], ["client_id", "transaction_id"]],
        *("client_id", "store_id", "transaction_id"),
    ).agg(when(is_visit, struct(*_visit_aggs())).alias("visit"))
    visit_fields = visits_and_receipts.schema["visit"].dataType.names
    visits = visits_and_receipts.groupBy("client_id", "store_id").agg(
        count("transaction_id").alias("receipts"),
        *(F.max(f"visit.{name}").alias(name) for name in visit_fields),
    )
    mean_quantity = rounded_ratio(total("quantity"), F.sum("quantities"), 2)
    metrics = visits.groupBy("client_id").agg(
        F.sum("receipts").alias("frequency"),
        F.sum("receipts").alias("total_transactions"),
        total("spend").alias("monetary_value"),
        mean_quantity.alias("avg_quantity_per_transaction"),
        *purchase_date_aggs(as_of),
        *primary_store_aggs(),
    )
    return with_labels(metrics, rules)


def with_customer_details(
    profiles: DataFrame, clients: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add client attributes and the primary store type, and select the columns in table order."""
    return with_primary_store_type(
        profiles.join(clients, "client_id", "left"), stores
    ).select(
        "client_id",
        *(col(name).alias(f"client_{name}") for name in ("name", "job", "email")),
        "account_id",
        *RFM_MEASURES,
        *SCORE_COLUMNS,
        *LABEL_COLUMNS,
        "first_purchase_date",
        "last_purchase_date",
        "avg_quantity_per_transaction",
        *PRIMARY_STORE_COLUMNS,
        "total_transactions",
    )


def customer_table(
    lines: DataFrame,
    clients: DataFrame,
    stores: DataFrame,
    as_of: date,
    rules: RfmRules = CURRENT_RULES,
) -> DataFrame:
    """Build the wide customer table: one row per client with sales, and one for anonymous sales."""
    return with_customer_details(
        build_customer_profiles(lines, as_of, rules), clients, stores
    )
