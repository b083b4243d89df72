"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.operators.customers import filter_complete_metrics
from tillhouse.plans.layers import publish_all
from tillhouse.session import materialize, create_literal_df
from tillhouse.sources.warehouse import TableSpec, Warehouse

CLUSTER_SCALING = TableSpec.of(
    "models", "cluster_scaling", "Mean and spread of each log measure."
)
CLUSTER_CENTRES = TableSpec.of(
    "models", "cluster_centres", "Centres in standardised units."
)

FEATURE_SOURCES = {
    "recency_z": "recency_days",
    "frequency_z": "frequency",
    "monetary_z": "monetary_value",
}
SEEDS = range(1, 11)
POINTS_PER_PARTITION = 250_000

# Round fitted values so that task completion order cannot change a client's cluster assignment.
_DECIMALS = 12

Point = tuple[float, ...]
Scaling = dict[str, tuple[float, float]]


def _log_measure(feature: str) -> Column:
    return log1p(greatest(col(FEATURE_SOURCES[feature]), lit(0)))


def fit_scaling(clients: DataFrame) -> Scaling:
    """Compute the mean and population standard deviation of each log-transformed feature."""
    stats = clients.agg(
        *(
            struct(avg(_log_measure(feature)), stddev_pop(_log_measure(feature)))
            for feature in FEATURE_SOURCES
        )
    ).first()
    return {
        feature: (round(mean or 0.0, _DECIMALS), round(stddev or 0.0, _DECIMALS))
        for feature, (mean, stddev) in zip(FEATURE_SOURCES, stats)
    }


def standardise_features(clients: DataFrame, scaling: Scaling) -> DataFrame:
    """Return each client's z-scores, using 0 for features with zero variance."""
    z_scores = (
        ((_log_measure(feature) - mean) / stddev if stddev else lit(0.0)).alias(feature)
        for feature, (mean, stddev) in scaling.items()
    )
    return clients.select("client_id", *z_scores)


def fit_centres(scaled_features: DataFrame, num_clusters: int) -> list[Point]:
    """Return sorted cluster centres, or the distinct points if there are at most ``num_clusters``.

    Duplicate points are merged into one weighted point. Partitioning and ordering depend only on
    the values and the row count, so a seed gives the same initialisation on any Spark cluster. The
    next seed is tried only if k-means produces an empty cluster.
    """
    num_partitions = scaled_features.count() // POINTS_PER_PARTITION + 1
    points = (
        scaled_features.groupBy(*FEATURE_SOURCES)
        .count()
        .repartition(num_partitions, *FEATURE_SOURCES)
    )
    points = points.sortWithinPartitions(*FEATURE_SOURCES).persist()
    try:
        centres = points.select(*FEATURE_SOURCES).take(num_clusters + 1)
        if len(centres) > num_clusters:
            vectors = VectorAssembler(
                inputCols=list(FEATURE_SOURCES), outputCol="features"
            ).transform(points)
            k_means = KMeans(k=num_clusters, weightCol="count", maxIter=60, tol=0.005)
            for seed in SEEDS:
                model = k_means.setSeed(seed).fit(vectors)
                centres = model.clusterCenters()
                if len(centres) == num_clusters and all(model.summary.clusterSizes):
                    break
    finally:
        points.unpersist()
    return sorted(
        tuple(round(float(value), _DECIMALS) for value in centre) for centre in centres
    )


def nearest_centre(centres: list[Point]) -> Column:
    """Return the index of the centre closest to a row's standardised features."""
    distances = array(
        *(
            sum(
                F.pow(col(feature) - coord, 2)
                for feature, coord in zip(FEATURE_SOURCES, centre)
            )
            for centre in centres
        )
    ).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def run_cluster_job(
    warehouse: Warehouse, metrics: DataFrame, num_clusters: int = 8
) -> DataFrame:
    """Fit and publish the scaling and centres, and return each client's features and cluster."""
    spark = warehouse.spark
    clients = materialize(filter_complete_metrics(metrics), "rfm-measures")
    scaling = fit_scaling(clients)
    scaled_features = standardise_features(clients, scaling)
    centres = fit_centres(scaled_features, num_clusters)

    scaling_rows = [(feature, *stats) for feature, stats in scaling.items()]
    scaling_schema = "axis string, mean double, spread double"
    centre_rows = [(index, *centre) for index, centre in enumerate(centres)]
    centre_schema = ", ".join(
        ["cluster_id int", *(f"{feature} double" for feature in FEATURE_SOURCES)]
    )
    model_tables = {
        CLUSTER_SCALING: create_literal_df(spark, scaling_rows, scaling_schema),
        CLUSTER_CENTRES: create_literal_df(spark, centre_rows, centre_schema),
    }
    publish_all(warehouse, model_tables)
    return scaled_features.withColumn("cluster_id", nearest_centre(centres))


def apply_stored_model(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Assign clients to the stored clusters, so that cluster IDs stay comparable over time."""
    scaling_rows = warehouse.read(CLUSTER_SCALING).collect()
    centres = [row[1:] for row in sorted(warehouse.read(CLUSTER_CENTRES).collect())]
    scaled_features = standardise_features(
        filter_complete_metrics(metrics), {row.axis: row[1:] for row in scaling_rows}
    )
    return scaled_features.withColumn("cluster_id", nearest_centre(centres))
