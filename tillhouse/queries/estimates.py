"""Approximate aggregations and ML queries, whose results carry estimation error."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.scoring import CHURN_DAYS
from tillhouse.models.churn import run_churn_job
from tillhouse.models.clusters import run_cluster_job
from tillhouse.models.demand import HORIZON_DAYS, run_demand_job
from tillhouse.models.recommendations import HELD_OUT_DAYS, run_recommendation_job
from tillhouse.operators import sketches
from tillhouse.operators.customers import compute_rfm_metrics
from tillhouse.queries.archive import AS_OF, Archive
from tillhouse.sources.warehouse import TableSpec, Warehouse

CLIENT_SKETCHES = TableSpec.of(
    "gold", "client_sketches", "Clients per store and month, sketched."
)


def approx_store_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per store by month, quarter and all time from stored sketches."""
    monthly = sketches.build_monthly_client_sketches(Archive(spark, data_dir).lines)
    return sketches.estimate_clients_by_period(
        Warehouse.scratch(spark).publish(CLIENT_SKETCHES, monthly)
    )


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of basket value by store type and month."""
    archive = Archive(spark, data_dir)
    return sketches.estimate_basket_value_quantiles(archive.lines, archive.stores)


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate each month's best-selling products without counting the whole catalog."""
    return sketches.estimate_best_sellers(Archive(spark, data_dir).lines, min_share)


def rfm_clusters(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Cluster customers into eight groups, as a counterpart to the eight rule-based segments."""
    metrics = compute_rfm_metrics(Archive(spark, data_dir).lines, as_of)
    return run_cluster_job(Warehouse.scratch(spark), metrics)


def churn_prediction(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each client's churn probability and actual outcome for the 90 days up to ``as_of``."""
    cutoff = as_of - timedelta(days=CHURN_DAYS)
    return run_churn_job(
        Warehouse.scratch(spark), Archive(spark, data_dir).lines, cutoff
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return forecast and actual demand per store and product for the 30 days up to ``as_of``."""
    cutoff = as_of - timedelta(days=HORIZON_DAYS)
    return run_demand_job(
        Warehouse.scratch(spark), Archive(spark, data_dir).lines, cutoff
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Recommend ten products per client, excluding any they bought before the holdout period."""
    lines = Archive(spark, data_dir).lines
    cutoff = as_of - timedelta(days=held_out_days)
    return run_recommendation_job(Warehouse.scratch(spark), lines, cutoff, as_of)
