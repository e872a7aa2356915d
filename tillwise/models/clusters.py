"""K-means customer clusters, for comparison with the rule-based RFM segments."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillwise.session import collect_bounded, materialize, run_concurrently

FEATURE_COLUMNS = ("z_recency", "z_frequency", "z_monetary")

# Cell width in standard deviations. For initialisation, the customers in a cell are aggregated into one weighted point.
GRID_CELL_WIDTH = 0.1
TRAINING_PARTITIONS = 2
NUM_INITIALIZATIONS = 3

MAX_ITERATIONS = 300
CONVERGENCE_TOLERANCE = 0.005
CENTROID_DECIMALS = 9


def rfm_clusters(rfm: DataFrame, num_clusters: int = 7, seed: int = 42) -> DataFrame:
    """Return each customer's standardised recency, log frequency and log monetary value, and nearest cluster id.

    Initial centroids are fitted on the weighted cell means of a fine grid, which has a few thousand non-empty cells
    regardless of the number of customers. K-means then runs on every customer's exact features until convergence.
    """
    customers = materialize(
        rfm.select(
            "email",
            "rfm_segment",
            col("recency").cast("double").alias("z_recency"),
            log1p("frequency").alias("z_frequency"),
            log1p(greatest("monetary", lit(0))).alias("z_monetary"),
        )
    )
    customers = _standardize(customers)
    cell = array(
        *(floor(col(name) / GRID_CELL_WIDTH) for name in FEATURE_COLUMNS)
    ).alias("cell")
    cells = materialize(
        customers.groupBy(cell).agg(
            array(*map(avg, FEATURE_COLUMNS)).alias("mean"), count("*").alias("weight")
        )
    )
    if cells.isEmpty():
        return customers.withColumn("cluster_id", lit(0))
    centroids = _refine_centroids(
        customers, _initialize_centroids(cells, num_clusters, seed), num_clusters
    )
    return customers.withColumn("cluster_id", _nearest_centroid(centroids)["id"])


def _refine_centroids(
    customers: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all customers. While there are too few clusters, the farthest point seeds a new one."""
    for _ in range(MAX_ITERATIONS):
        assigned = customers.withColumn("nearest", _nearest_centroid(centroids))
        cluster_stats = assigned.groupBy("nearest.id").agg(
            array(
                *(F.round(avg(name), CENTROID_DECIMALS) for name in FEATURE_COLUMNS)
            ).alias("mean"),
            F.max(array("nearest.distance", *FEATURE_COLUMNS)).alias("farthest"),
        )
        cluster_stats = sorted(collect_bounded(cluster_stats, num_clusters))
        previous = centroids
        centroids = [row.mean for row in cluster_stats]
        squared_distance, *outlier = max(row.farthest for row in cluster_stats)
        if (
            len(centroids) < num_clusters
            and math.sqrt(squared_distance) > 10**-CENTROID_DECIMALS
        ):
            centroids.append(outlier)
        elif (
            len(centroids) == len(previous)
            and max(map(math.dist, centroids, previous)) < CONVERGENCE_TOLERANCE
        ):
            return sorted(centroids)
    raise ArithmeticError(
        f"the clusters have not settled after {MAX_ITERATIONS} passes"
    )


def _initialize_centroids(
    cells: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Return the best centroids of several runs, as a poor initialisation can waste a cluster on one shared account."""
    means = sorted(row.mean for row in cells.take(num_clusters + 1))
    if len(means) <= num_clusters:
        return means
    # Seeded initialisation depends on row order, so make the order deterministic.
    points = cells.repartition(TRAINING_PARTITIONS, "cell").sortWithinPartitions("cell")
    points = points.withColumn("features", array_to_vector(col("mean")))
    params = {
        "k": num_clusters,
        "weightCol": "weight",
        "initSteps": 5,
        "maxIter": 100,
        "tol": CONVERGENCE_TOLERANCE,
    }
    estimators = (
        KMeans(seed=seed + run, **params) for run in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        [cells], [partial(estimator.fit, points) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _standardize(customers: DataFrame) -> DataFrame:
    feature_stats = customers.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURE_COLUMNS
        )
    ).first()
    return customers.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                FEATURE_COLUMNS, feature_stats
            )
        }
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = (
        sum((col(name) - value) ** 2 for name, value in zip(FEATURE_COLUMNS, centroid))
        for centroid in centroids
    )
    candidates = (
        struct(distance.alias("distance"), lit(cluster_id).alias("id"))
        for cluster_id, distance in enumerate(distances)
    )
    return array_min(array(*candidates))
