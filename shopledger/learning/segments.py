"""Customer segmentation by recency, frequency and revenue (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.sales import Sales
from shopledger.sources.literals import create_literal_df
from shopledger.sources.parquet import write_tables
from shopledger.sources.scratch import materialize


def segment_customers(
    sales: Sales, output_dir: str, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each customer with positive revenue to a ``segment`` using k-means.

    Order count and revenue are log-transformed so that a few large customers do not dominate the
    clusters. Writes ``customers``, the ``scaling`` of each feature and the scaled ``centres``.
    """
    profiles = materialize(sales.customer_profiles().where(F.col("revenue") > 0))
    features = {
        "recency_days": F.col("recency_days").cast("double"),
        "log_orders": F.log("num_orders"),
        "log_revenue": F.log("revenue"),
    }
    stat_exprs = [
        F.array(F.avg(column), F.stddev_pop(column)).alias(name)
        for name, column in features.items()
    ]
    stats = profiles.agg(F.count("*").alias("customers"), *stat_exprs).first()
    scaling = [(name, *stats[name]) for name in features]

    centroids = []
    segmented = profiles.withColumn("segment", F.lit(0))
    if stats.customers:
        scaled_features = [
            (features[name] - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in scaling
        ]
        features_df = profiles.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        # Unlike the block solver, the row solver handles fewer distinct points than segments.
        kmeans = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.01, solver="row")
        model = kmeans.setPredictionCol("segment").fit(features_df)
        centroids = [
            (segment_id, *centroid)
            for segment_id, centroid in enumerate(model.clusterCenters())
        ]
        segmented = model.transform(features_df).drop("features")

    spark = profiles.sparkSession
    centroid_schema = ", ".join(
        ["segment int", *(f"{name} double" for name in features)]
    )
    tables = {
        "customers": segmented,
        "scaling": create_literal_df(
            spark, "feature string, mean double, stddev double", scaling
        ),
        "centres": create_literal_df(spark, centroid_schema, centroids),
    }
    return write_tables(tables, output_dir)["customers"]
