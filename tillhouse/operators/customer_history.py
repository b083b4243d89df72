"""Historical customer reports, reconstructed from the dated sales lines of known clients.

Each report scans the lines once, regardless of how many dates it covers. Windows run over one row
per client and period, so their size is bounded by the number of periods, not by purchase volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    when,
)

from tillhouse.functions.dates import age_in_days, month_end, month_start
from tillhouse.functions.measures import total
from tillhouse.functions.scoring import (
    CURRENT_RULES,
    RfmRules,
    customer_status,
    lifecycle_stage,
)
from tillhouse.operators.customers import with_scores


def _filter_client_lines_up_to(lines: DataFrame, end_date: date) -> DataFrame:
    return lines.where(
        col("client_id").isNotNull() & (col("transaction_date") <= end_date)
    )


def compute_segment_transitions(
    lines: DataFrame, start_date: date, end_date: date, rules: RfmRules = CURRENT_RULES
) -> DataFrame:
    """Count clients per segment transition between two dates; 'none' means no purchases yet."""

    def up_to_start_date(column: str) -> Column:
        return when(col("transaction_date") <= start_date, col(column))

    receipts = (
        _filter_client_lines_up_to(lines, end_date)
        .groupBy("client_id", "transaction_id")
        .agg(
            F.max(up_to_start_date("transaction_date")).alias("from_date"),
            F.sum(up_to_start_date("spend")).alias("from_spend"),
            F.max("transaction_date").alias("to_date"),
            F.sum("spend").alias("to_spend"),
        )
    )

    def build_rfm_struct(prefix: str, as_of: date) -> Column:
        return struct(
            age_in_days(F.max(f"{prefix}_date"), as_of).alias("recency_days"),
            count(f"{prefix}_date").alias("frequency"),
            total(f"{prefix}_spend").alias("monetary_value"),
        )

    client_metrics = receipts.groupBy("client_id").agg(
        build_rfm_struct("from", start_date).alias("before"),
        build_rfm_struct("to", end_date).alias("after"),
    )
    segment = when(col("frequency") > 0, rules.segment()).otherwise("none")
    start_scores = with_scores(client_metrics.select("before.*", "after"), rules)
    end_scores = with_scores(
        start_scores.select(segment.alias("from_segment"), "after.*"), rules
    )
    transitions = end_scores.groupBy("from_segment", segment.alias("to_segment")).agg(
        count("*").alias("client_count")
    )
    from_segment_total = F.sum("client_count").over(Window.partitionBy("from_segment"))
    return transitions.withColumn(
        "share_of_from", col("client_count") / from_segment_total
    )


def backfill_status(lines: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Compute month-end client counts and cumulative spend by status and lifecycle stage."""
    first_month_end = month_end(first_month)
    last_month_end = month_end(last_month)
    if last_month_end < first_month_end:
        raise ValueError("the last month lies before the first")
    effective_from = greatest(last_day("transaction_date"), lit(first_month_end))
    active_months = (
        _filter_client_lines_up_to(lines, last_month_end)
        .groupBy("client_id", effective_from.alias("end"))
        .agg(
            F.max("transaction_date").alias("last_date"),
            F.min("transaction_id").alias("lowest_receipt"),
            F.max("transaction_id").alias("highest_receipt"),
            F.sum("spend").alias("spend"),
        )
    )
    # Forward-fill a client's metrics from each active month to the month before the next one.
    client_window = Window.partitionBy("client_id").orderBy("end")
    effective_to = coalesce(
        add_months(lead("end").over(client_window), -1), lit(last_month_end)
    )
    months = sequence(
        month_start("end"), month_start(effective_to), expr("interval 1 month")
    )
    bought_once = F.min("lowest_receipt").over(client_window) == F.max(
        "highest_receipt"
    ).over(client_window)
    snapshots = active_months.select(
        "last_date",
        total("spend", over=client_window).alias("monetary_value"),
        bought_once.alias("bought_once"),
        months.alias("months"),
    )
    as_of = last_day("month")
    status = customer_status(age_in_days("last_date", as_of))
    return (
        snapshots.withColumn("month", explode("months"))
        .groupBy(
            as_of.alias("as_of_date"),
            status.alias("customer_status"),
            lifecycle_stage(status, col("bought_once")).alias(
                "customer_lifecycle_stage"
            ),
        )
        .agg(
            count("*").alias("client_count"),
            total("monetary_value").alias("total_monetary_value"),
        )
    )


def compute_cohort_retention(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first purchase month."""
    client_months = (
        _filter_client_lines_up_to(lines, end_date)
        .where((col("quantity") > 0) & (col("transaction_date") >= start_date))
        .groupBy("client_id", month_start("transaction_date").alias("month"))
        .agg(F.sum("spend").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_month"))
    return (
        client_months.groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_clients"), total("spend").alias("total_spend"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_clients",
            (col("active_clients") / cohort_size).alias("retention_rate"),
            "total_spend",
        )
    )
