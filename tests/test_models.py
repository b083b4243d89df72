"""Test model holdout accuracy on sample data, and data leakage and edge cases on synthetic rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col

from tests.support import (
    assert_rows,
    data_dir,
    days_ago,
    connect_duckdb,
    collect_rows,
    line,
    make_lines_df,
    settings,
)
from tillhouse.models import churn, clusters, demand, recommendations
from tillhouse.operators.affinity import BasketItems
from tillhouse.operators.customers import compute_rfm_metrics
from tillhouse.queries import estimates
from tillhouse.queries.archive import AS_OF, Archive
from tillhouse.queries.clients_sql import RFM_SCORES
from tillhouse.queries.tables_sql import LINES


@pytest.fixture(params=["sf0.01", pytest.param("sf0.1", marks=pytest.mark.exhaustive)])
def sample(request):
    return data_dir(request.param)


def query_lines(data_path: str, sql: str):
    return connect_duckdb(data_path).sql(f"WITH {LINES} {sql}")


def area_under_roc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_model_is_no_worse_than_recency_and_beats_constant_baseline(
    spark, sample
):
    ground_truth = query_lines(
        sample,
        """SELECT client_id, min(age) FILTER (age >= 0) AS absence,
                  NOT bool_or(age BETWEEN -90 AND -1) AS churned
           FROM (SELECT client_id, DATE '2026-01-15' - transaction_date AS age FROM lines)
           WHERE client_id IS NOT NULL GROUP BY 1 HAVING absence IS NOT NULL ORDER BY 1""",
    ).df()
    predictions = (
        estimates.churn_prediction(spark, sample).orderBy("client_id").toPandas()
    )
    assert predictions[["client_id", "churned"]].equals(
        ground_truth[["client_id", "churned"]]
    )
    scores = predictions.churn_probability
    churned = ground_truth.churned
    assert scores.between(0, 1).all()
    assert (
        area_under_roc(scores, churned)
        > area_under_roc(ground_truth.absence, churned) - 0.01
    )
    assert ((scores - churned) ** 2).mean() < churned.var(ddof=0)


def test_demand_forecast_beats_naive_and_zero_baselines(spark, sample):
    ground_truth = query_lines(
        sample,
        """SELECT store_id, product_id, sum(if(age BETWEEN 0 AND 29, quantity, 0)),
                  sum(if(age BETWEEN -30 AND -1, quantity, 0))
           FROM (SELECT *, DATE '2026-03-16' - transaction_date AS age FROM lines)
           WHERE quantity > 0 AND store_id IS NOT NULL AND product_id IS NOT NULL
           GROUP BY 1, 2 HAVING bool_or(age BETWEEN 0 AND 89)""",
    )
    forecast_df = estimates.demand_forecast(spark, sample)
    assert_rows(forecast_df.drop("forecast_quantity"), ground_truth.fetchall())
    recent, actual, forecast = np.array(
        [row[2:] for row in collect_rows(forecast_df)]
    ).T
    mse, *baseline_mses = (
        np.mean((pred - actual) ** 2) for pred in (forecast, recent, 0)
    )
    assert forecast.min() >= 0 and mse < min(baseline_mses)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample
):
    purchases = query_lines(
        sample,
        """SELECT client_id, product_id, min(transaction_date) <= DATE '2026-03-16' FROM lines
           WHERE quantity > 0 AND transaction_date <= DATE '2026-04-15'
               AND client_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2""",
    )
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for client, product, in_history in purchases.fetchall():
        (history if in_history else holdout)[client].add(product)
    for client, *row in sorted(
        collect_rows(estimates.product_recommendations(spark, sample))
    ):
        recommended[client].append(row)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommended.keys() == history.keys()
    hits = baseline_hits = 0
    for client, rows in recommended.items():
        ranks, products, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) - history[client]) == 10 and all(
            map(buyer_counts.get, products)
        )
        popular = [
            p for p in ranking[: 10 + len(history[client])] if p not in history[client]
        ][:10]
        hits += not holdout[client].isdisjoint(products)
        baseline_hits += not holdout[client].isdisjoint(popular)
    assert hits > baseline_hits


def test_clusters_are_compact_and_independent_of_parallelism(
    spark, sample, monkeypatch
):
    result = collect_rows(estimates.rfm_clusters(spark, sample).orderBy("client_id"))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 11)
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert result == collect_rows(
            estimates.rfm_clusters(spark, sample).orderBy("client_id")
        )
    points = np.array([row[1:4] for row in result])
    labels = np.array([row[4] for row in result])

    scores = connect_duckdb(sample).sql(RFM_SCORES).order("client_id").fetchall()
    log_rfm = np.log1p(
        np.maximum([row[1:4] for row in scores if None not in row[:4]], 0)
    )
    assert np.allclose(
        points, (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0), atol=1e-9
    )

    assert set(labels) == set(range(8))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) > 0.97
    assert ((points - centroids[labels]) ** 2).sum() < 0.3 * (points**2).sum()


def test_cluster_count_is_limited_by_distinct_feature_vectors(spark, warehouse):
    lines_df = make_lines_df(
        spark, *(line(client_id=n, spend=10 * (n % 2)) for n in range(4))
    )
    metrics_df = compute_rfm_metrics(lines_df, AS_OF)
    expected = [(n, 0.0, 0.0, 2.0 * (n % 2) - 1, n % 2) for n in range(4)]
    assert_rows(clusters.run_cluster_job(warehouse, metrics_df), expected)
    assert_rows(clusters.apply_stored_model(warehouse, metrics_df), expected)


@pytest.mark.parametrize(
    ("job", "apply_stored", "outcome"),
    [
        (churn.run_churn_job, churn.apply_stored_model, "churned"),
        (demand.run_demand_job, demand.apply_stored_model, "actual_quantity"),
    ],
)
def test_predictions_do_not_leak_future_data(
    warehouse, odd_archive, job, apply_stored, outcome
):
    lines_df = Archive(warehouse.spark, odd_archive).lines
    cutoff = days_ago(30)
    full_data_predictions = collect_rows(job(warehouse, lines_df, cutoff).drop(outcome))
    assert full_data_predictions
    history_df = lines_df.where(col("transaction_date") <= cutoff)
    assert_rows(job(warehouse, history_df, cutoff).drop(outcome), full_data_predictions)
    assert_rows(apply_stored(warehouse, lines_df, cutoff), full_data_predictions)


def test_recommends_remaining_products_when_few_candidates_exist(spark, warehouse):
    history = {1: range(40), 2: range(37), 3: [*range(5), *range(20, 40)]}
    lines = [
        line(client_id=client, product_id=p)
        for client in history
        for p in history[client]
    ]
    lines += [line(client_id=2, product_id=p, transaction_date=AS_OF) for p in (39, 99)]
    recommendations_df = recommendations.run_recommendation_job(
        warehouse, make_lines_df(spark, *lines), days_ago(1), AS_OF
    )
    expected = [*((2, p) for p in (37, 38, 39)), *((3, p) for p in range(5, 15))]
    assert_rows(recommendations_df.select("client_id", "product_id"), expected)
    assert_rows(warehouse.read(recommendations.HIT_RATE), [(1, 1, 1.0)])


@pytest.mark.parametrize("width", [17, 100, 1000, 2000])
def test_co_purchased_products_get_association_rules_for_any_basket_size(spark, width):
    lines = (
        line(transaction_id=n, product_id=p) for n in range(3) for p in range(width)
    )
    basket_items = BasketItems(make_lines_df(spark, *lines), recommendations.VISIT_KEY)
    rules_df = (
        recommendations.companions(basket_items)
        .groupBy("product_id", "confidence")
        .count()
    )
    confidence = 3 / (3 + recommendations.SMOOTHING)
    assert_rows(rules_df, [(p, confidence, width - 1) for p in range(width)])


@pytest.mark.parametrize(
    ("job", "quality"),
    [
        (churn.run_churn_job, churn.CHURN_QUALITY),
        (demand.run_demand_job, demand.DEMAND_ERROR),
    ],
)
def test_fallback_is_flagged_and_logged(
    spark, warehouse, odd_archive, caplog, job, quality
):
    for lines_df, is_fallback in [
        (Archive(spark, odd_archive).lines, False),
        (make_lines_df(spark), True),
    ]:
        job(warehouse, lines_df, days_ago(30))
        assert warehouse.read(quality).first().is_fallback == is_fallback
        assert ("can be learned" in caplog.text) == is_fallback
