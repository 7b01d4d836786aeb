"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tillhouse.functions.sql import with_sql_columns, alias_expressions, sum_sales
from tillhouse.operators.customers import filter_customer_purchases
from tillhouse.sources.scratch import stage

FEATURES = ("purchases", "spend", "recency_days")


def segment_customers(
    transactions: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster purchasing customers with k-means, numbering the segments from 1 by ascending mean spend.

    ``FEATURES`` are log-transformed and standardised. The centroids are fitted on all customers, and each customer
    is assigned to the nearest one.
    """
    customers = stage(_build_customer_features(transactions))
    stats_exprs = {
        name: f"array(avg(log1p({name})), stddev_pop(log1p({name})))"
        for name in FEATURES
    }
    feature_stats = customers.agg(*alias_expressions(**stats_exprs)).first()
    if feature_stats.spend[0] is None:
        return with_sql_columns(customers, segment="1")
    scaled_features = [
        f"(log1p({name}) - {mean!r}D) / {stddev!r}D" if stddev > 1e-9 else "0D"
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    scaled_df = with_sql_columns(
        customers, point=f"array({', '.join(scaled_features)})"
    )
    clustered_df = with_sql_columns(
        scaled_df,
        centre=_nearest_centroid_sql(_fit_centroids(scaled_df, num_segments, seed)),
    )
    cluster_spend = clustered_df.groupBy("centre").agg(
        *alias_expressions(mean_spend="avg(spend)")
    )
    ranking = ", ".join(
        f"{row.centre}L"
        for row in cluster_spend.orderBy("mean_spend", "centre").take(num_segments)
    )
    return clustered_df.selectExpr(
        "customer_id",
        *FEATURES,
        f"int(array_position(array({ranking}), centre)) AS segment",
    )


def _build_customer_features(transactions: DataFrame) -> DataFrame:
    purchases = filter_customer_purchases(transactions)
    return (
        purchases.groupBy("customer_id")
        .agg(
            *alias_expressions(
                purchases="count(*)", spend=sum_sales(), last_day="max(date_std)"
            )
        )
        .withColumn("today", purchases.selectExpr("max(date_std)").scalar())
        .selectExpr(
            "customer_id",
            "purchases",
            "spend",
            "datediff(today, last_day) AS recency_days",
        )
    )


def _fit_centroids(
    scaled_df: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    features = scaled_df.select(array_to_vector("point").alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=40, tol=1e-6, solver="row").fit(
        features
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid_sql(centroids: Sequence[Sequence[float]]) -> str:
    distances = ", ".join(
        " + ".join(
            f"power(point[{axis}] - {value!r}D, 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return f"array_position(array({distances}), array_min(array({distances})))"
