"""K-means customer segmentation, for comparison with the rule-based segments."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, lit

from twinledger.functions.rules import DEPOSIT_BALANCE_COLUMN, LOAN_BALANCE_COLUMN
from twinledger.functions.scaling import signed_log
from twinledger.session import run_concurrently
from twinledger.sources.scratch import held, stage_dataframe

logger = logging.getLogger(__name__)

FEATURES = (
    DEPOSIT_BALANCE_COLUMN,
    LOAN_BALANCE_COLUMN,
    "num_products",
    "relationship_tenure_days",
)
# k-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 3
MAX_ITERATIONS = 60
CUSTOMERS_PER_TASK = 100_000
MIN_TASKS, MAX_TASKS = 4, 20_000


def cluster_customers(base: DataFrame, num_clusters: int) -> DataFrame:
    """Return each customer's `cluster` and `squared_distance` from its centroid, using standardised log features."""
    log_features = stage_dataframe(
        base.select("customer_id", *(signed_log(name).alias(name) for name in FEATURES))
    )
    stat_exprs = (
        f"struct(avg({name}), if(min({name}) = max({name}), 0, stddev_pop({name})))"
        for name in FEATURES
    )
    num_customers, *feature_stats = log_features.selectExpr(
        "count(*)", *stat_exprs
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return log_features.selectExpr(
            "customer_id", "0 AS cluster", "0D AS squared_distance"
        )

    standardised = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    }
    points = log_features.withColumns(standardised).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
    assigned = _fit_best_model(points, num_customers, num_clusters).transform(points)

    # One row per cluster, so this is small enough to broadcast.
    centroids = broadcast(
        assigned.groupBy("cluster").agg(
            *(avg(name).alias(f"mean_{name}") for name in FEATURES)
        )
    )
    distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in FEATURES)
    return assigned.join(centroids, "cluster").selectExpr(
        "customer_id", "cluster", f"{distance} AS squared_distance"
    )


def _fit_best_model(
    points: DataFrame, num_customers: int, num_clusters: int
) -> KMeansModel:
    # Random initialisation depends on partitioning and row order, so derive both from the data for reproducibility.
    num_partitions = min(MIN_TASKS + num_customers // CUSTOMERS_PER_TASK, MAX_TASKS)
    partitioned = (
        points.repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
        .select("features")
    )
    options = {
        "k": num_clusters,
        "maxIter": MAX_ITERATIONS,
        "tol": 0.005,
        "predictionCol": "cluster",
    }
    estimators = [KMeans(seed=seed, **options) for seed in range(NUM_RESTARTS)]
    with held(partitioned) as train_df:
        models = run_concurrently(
            points.sparkSession, lambda estimator: estimator.fit(train_df), estimators
        )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_customers, 9)
    )
    if best_model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "the clusters were still moving after %d iterations", MAX_ITERATIONS
        )
    return best_model
