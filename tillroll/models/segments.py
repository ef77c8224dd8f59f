"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    unix_date,
    when,
)

from tillroll.analyses.measures import filter_not_null
from tillroll.functions.money import as_double, line_sum_or_zero, zero_if_null
from tillroll.workspace import checkpoint_counted, checkpoint_with_metrics


def _fit_centroids(
    customers: DataFrame, features: Sequence[Column], clusters: int
) -> list[Sequence[float]]:
    """Fit k-means on distinct feature vectors weighted by customer count, returning at most one centroid per vector."""
    points, point_count = checkpoint_counted(
        customers.groupBy(array(*features).alias("features")).count()
    )
    if point_count <= clusters:
        return sorted(row.features for row in points.collect()) or [
            [0.0] * len(features)
        ]
    k_means = KMeans(k=clusters, weightCol="count", maxIter=100, tol=0.001, seed=1)
    return k_means.fit(
        points.withColumn("features", array_to_vector("features"))
    ).clusterCenters()


def customer_clusters(orders: DataFrame, *, clusters: int = 4) -> DataFrame:
    """Assign each customer to a cluster. Counts and amounts are log-transformed, and all features are standardized."""
    customers = (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.max(unix_date("order_date")).alias("last_day"),
            count("*").alias("total_orders"),
            as_double(line_sum_or_zero("sale_price")).alias("total_spent"),
        )
    )
    raw_features = [
        -col("last_day"),
        log("total_orders"),
        log1p(greatest("total_spent", lit(0.0))),
    ]
    customers, metrics = checkpoint_with_metrics(
        customers,
        latest_day=zero_if_null(F.max("last_day")),
        means=array(*(zero_if_null(avg(feature)) for feature in raw_features)),
        spreads=array(
            *(
                when(F.min(feature) < F.max(feature), stddev_pop(feature))
                for feature in raw_features
            )
        ),
    )
    features = [
        (feature - mean) * (1 / stddev if stddev else 0.0)
        for feature, mean, stddev in zip(
            raw_features, metrics["means"], metrics["spreads"]
        )
    ]

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (feature - float(coordinate)) ** 2
            for feature, coordinate in zip(features, centroid)
        )

    distances = array(
        *map(squared_distance, _fit_centroids(customers, features, clusters))
    )
    return customers.select(
        "customer_id",
        (metrics["latest_day"] - col("last_day")).cast("bigint").alias("recency_days"),
        "total_orders",
        "total_spent",
        (array_position(distances, array_min(distances)) - 1).alias("cluster_id"),
    )
