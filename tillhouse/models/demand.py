"""Forecast the next 30 days of demand per store and product.

Most store-product pairs have sparse sales, so last month's quantity is mostly noise. A single
regression over all pairs uses the quantities and line counts of three lookback periods as features.
It is trained with the 30 days before the cutoff as its target, then applied at the cutoff.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    stddev,
    struct,
    when,
)

from tillhouse.functions.dates import age_in_days
from tillhouse.functions.measures import total
from tillhouse.models.linear import LinearModel
from tillhouse.plans.layers import publish_all
from tillhouse.session import materialize
from tillhouse.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

DEMAND_MODEL = TableSpec.of(
    "models", "demand_weights", "Forecast quantity per feature."
)
DEMAND_FORECAST = TableSpec.of(
    "models", "demand_forecast", "Forecast per store and product."
)
DEMAND_ERROR = TableSpec.of("models", "demand_error", "Error on the held-out period.")

HORIZON_DAYS = 30

# Lookback periods as inclusive ranges of days before the cutoff.
PAST_PERIODS = {"recent": (0, 29), "earlier": (30, 89), "old": (90, 359)}
FEATURES = tuple(
    f"{period}_{unit}" for period in PAST_PERIODS for unit in ("quantity", "lines")
)

NAIVE_BASELINE = LinearModel(0.0, {"recent_quantity": 1.0})


def _snapshot_agg(cutoff: date) -> Column:
    """Aggregate a pair's features at ``cutoff`` and its target quantity into one struct."""
    age = age_in_days("transaction_date", cutoff)

    def sum_quantity(age_range: tuple[int, int]) -> Column:
        return total(when(age.between(*age_range), col("quantity")).otherwise(0.0))

    def count_lines(age_range: tuple[int, int]) -> Column:
        return count_if(age.between(*age_range))

    return struct(
        *(
            sum_quantity(age_range).alias(f"{name}_quantity")
            for name, age_range in PAST_PERIODS.items()
        ),
        *(
            count_lines(age_range).alias(f"{name}_lines")
            for name, age_range in PAST_PERIODS.items()
        ),
        sum_quantity((-HORIZON_DAYS, -1)).alias("actual_quantity"),
    )


def pair_history(lines: DataFrame, cutoff: date) -> DataFrame:
    """Build ``training`` and ``current`` snapshots per store and product in a single shuffle."""
    training_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    start_date = training_cutoff - timedelta(days=PAST_PERIODS["old"][1])
    in_date_range = col("transaction_date").between(
        start_date, cutoff + timedelta(days=HORIZON_DAYS)
    )
    return (
        lines.where((col("quantity") > 0) & in_date_range)
        .dropna(subset=["store_id", "product_id"])
        .groupBy("store_id", "product_id")
        .agg(
            _snapshot_agg(training_cutoff).alias("training"),
            _snapshot_agg(cutoff).alias("current"),
        )
    )


def _select_active_pairs(history: DataFrame, snapshot_col: str) -> DataFrame:
    """Flatten a snapshot struct and keep the pairs with sales in the 90 days up to its cutoff."""
    pairs = history.select("store_id", "product_id", f"{snapshot_col}.*")
    return pairs.where("recent_lines + earlier_lines > 0")


def train(history: DataFrame) -> LinearModel:
    """Fit weighted least squares, down-weighting high-volume pairs for their higher variance."""
    lines_sold = sum(col(f"{period}_lines") for period in PAST_PERIODS)
    train_df = _select_active_pairs(history, "training").withColumn(
        "weight", 1 / (1 + lines_sold)
    )
    if not train_df.agg(stddev("actual_quantity")).first()[0]:
        log.warning("no demand model can be learned; recent sales are carried forward")
        return NAIVE_BASELINE
    regression = LinearRegression(
        labelCol="actual_quantity", weightCol="weight", solver="normal", regParam=1e-6
    )
    return LinearModel.fit(regression, train_df, FEATURES)


def predict(model: LinearModel, history: DataFrame) -> DataFrame:
    forecast = greatest(model.score(), lit(0.0)).alias("forecast_quantity")
    return _select_active_pairs(history, "current").select(
        "store_id", "product_id", "recent_quantity", "actual_quantity", forecast
    )


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of the carry-forward and zero-forecast baselines."""

    def rmse(forecast: Column) -> Column:
        return sqrt(avg(F.pow(forecast - col("actual_quantity"), 2)))

    return forecasts.agg(
        count("*").alias("pairs"),
        rmse(col("forecast_quantity")).alias("model_error"),
        rmse(col("recent_quantity")).alias("carry_forward_error"),
        rmse(lit(0.0)).alias("zero_forecast_error"),
    )


def run_demand_job(warehouse: Warehouse, lines: DataFrame, cutoff: date) -> DataFrame:
    """Train, forecast and evaluate, then publish all three results and return the forecasts.

    If the training target has no variance, ``is_fallback`` is set in the error table.
    """
    history = materialize(pair_history(lines, cutoff), "pair-history")
    model = train(history)
    forecasts = warehouse.publish(DEMAND_FORECAST, predict(model, history))
    metrics = evaluate(forecasts).withColumn(
        "is_fallback", lit(model is NAIVE_BASELINE)
    )
    publish_all(
        warehouse,
        {DEMAND_MODEL: model.to_table(warehouse.spark), DEMAND_ERROR: metrics},
    )
    return forecasts


def apply_stored_model(
    warehouse: Warehouse, lines: DataFrame, as_of: date
) -> DataFrame:
    """Forecast demand for the 30 days after ``as_of``."""
    model = LinearModel.from_table(warehouse.read(DEMAND_MODEL))
    return predict(model, pair_history(lines, as_of)).drop("actual_quantity")
