"""Predict the probability that a client churns, meaning no visits in the next 90 days.

A logistic regression is trained on client features from 90 days before the cutoff, labelled by
whether the client returned by the cutoff. It then scores clients on their features at the cutoff.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log1p,
    var_pop,
    when,
)

from tillhouse.functions.dates import age_in_days
from tillhouse.functions.scoring import CHURN_DAYS
from tillhouse.models.linear import LinearModel
from tillhouse.plans.layers import publish_all
from tillhouse.session import materialize
from tillhouse.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

CHURN_MODEL = TableSpec.of("models", "churn_weights", "Log-odds of churn per feature.")
CHURN_SCORES = TableSpec.of(
    "models", "churn_scores", "Predicted and actual churn per client."
)
CHURN_QUALITY = TableSpec.of(
    "models", "churn_quality", "Accuracy on the held-out period."
)

VISIT_WINDOWS = (30, 90, 270)
FEATURES = (
    "absence",
    "tenure",
    "missed_visits",
    *(f"visits_{days}d" for days in VISIT_WINDOWS),
)

# Fallback when training is not possible: churn probability reaches 50% at about 90 inactive days.
BASELINE_MODEL = LinearModel(-4.5, {"absence": 1.0})


def visit_days(lines: DataFrame) -> DataFrame:
    """Return the distinct dates on which each known client made a purchase or a return."""
    return lines.select("client_id", "transaction_date").dropna().distinct()


def build_client_features(visits: DataFrame, cutoff: date) -> DataFrame:
    """Build features for clients seen by ``cutoff``, with a ``churned`` label from later visits."""
    age = age_in_days("transaction_date", cutoff)
    past_age = when(age >= 0, age)
    recency = F.min(past_age)
    tenure = least(F.max(past_age), lit(VISIT_WINDOWS[-1]))

    def count_visits_within(days: int) -> Column:
        return count_if(past_age < days)

    # Expected number of visits since the last one, given the client's historical visit rate.
    missed_visits = (
        recency * count_visits_within(VISIT_WINDOWS[-1]) / (tenure + VISIT_WINDOWS[0])
    )
    feature_exprs = (
        recency,
        tenure,
        missed_visits,
        *map(count_visits_within, VISIT_WINDOWS),
    )
    return (
        visits.groupBy("client_id")
        .agg(
            *(log1p(expr).alias(name) for name, expr in zip(FEATURES, feature_exprs)),
            (count_if(age.between(-CHURN_DAYS, -1)) == 0).alias("churned"),
        )
        .where(col("absence").isNotNull())
    )


def train(visits: DataFrame, cutoff: date) -> LinearModel:
    """Fit the model on the latest period whose labels are known at ``cutoff``."""
    train_df = build_client_features(visits, cutoff - timedelta(days=CHURN_DAYS))
    train_df = materialize(
        train_df.withColumn("label", col("churned").cast("double")), "churn"
    )
    if train_df.select("label").distinct().count() < 2:
        log.warning(
            "no churn model can be learned up to %s; a fixed rule stands in", cutoff
        )
        return BASELINE_MODEL
    return LinearModel.fit(
        LogisticRegression(regParam=0.001, maxIter=30), train_df, FEATURES
    )


def predict(model: LinearModel, visits: DataFrame, cutoff: date) -> DataFrame:
    probability = 1 / (1 + exp(-model.score()))
    return build_client_features(visits, cutoff).select(
        "client_id", probability.alias("churn_probability"), "churned"
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and MSE, along with the MSE of the best constant prediction."""
    labelled = predictions.withColumn("label", col("churned").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability")
    has_both_classes = var_pop("label") > 0
    return labelled.agg(
        count("*").alias("clients"),
        avg("label").alias("churn_rate"),
        when(has_both_classes, evaluator.evaluate(labelled)).alias("area_under_roc"),
        avg(F.pow(col("churn_probability") - col("label"), 2)).alias(
            "mean_squared_error"
        ),
        var_pop("label").alias("constant_mean_squared_error"),
    )


def run_churn_job(warehouse: Warehouse, lines: DataFrame, cutoff: date) -> DataFrame:
    """Train, predict and evaluate, then publish all three results and return the predictions.

    If the training data has only one class, ``is_fallback`` is set in the quality table.
    """
    visits = materialize(visit_days(lines), "visit-days")
    model = train(visits, cutoff)
    predictions = warehouse.publish(CHURN_SCORES, predict(model, visits, cutoff))
    metrics = evaluate(predictions).withColumn(
        "is_fallback", lit(model is BASELINE_MODEL)
    )
    publish_all(
        warehouse,
        {CHURN_MODEL: model.to_table(warehouse.spark), CHURN_QUALITY: metrics},
    )
    return predictions


def apply_stored_model(
    warehouse: Warehouse, lines: DataFrame, as_of: date
) -> DataFrame:
    """Predict each client's churn probability for the 90 days after ``as_of``."""
    model = LinearModel.from_table(warehouse.read(CHURN_MODEL))
    return predict(model, visit_days(lines), as_of).drop("churned")
