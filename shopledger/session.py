"""SparkSession builder with the configuration the jobs depend on."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Adaptive query execution splits skewed join partitions; see operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions, Spark reports average block sizes, which mask skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and streams rerun the same plans, so cache generated code and share it across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONF``; ``spark-submit`` sets master, memory and partitions."""
    return SparkSession.builder.appName("shopledger").config(map=SPARK_CONF)
