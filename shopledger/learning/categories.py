"""Predict a product's category from its weight and dimensions.

The model is Gaussian naive Bayes on log-transformed measurements. It needs only counts and sums,
so one aggregation trains the models for all folds, and missing features are omitted from the score
rather than imputed. Model parameters stay in a DataFrame, and each task scores one product shard
against one category block, so scoring scales with both the number of products and of categories.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.amounts import safe_divide, sum_or_zero
from shopledger.functions.raw_text import parse_double_field
from shopledger.model import PRODUCT_MEASURES
from shopledger.operators.cleaning import parse_products
from shopledger.sources.parquet import write_table

FOLDS = 5
# Approximate number of product rows per shard and categories per block during scoring.
SHARE_ROWS, BLOCK_CATEGORIES = 10_000, 512
# Variance prior and its pseudo-count, used to stabilize estimates for rare categories.
PRIOR_VARIANCE, PRIOR_WEIGHT = 0.1, 3


def predict_categories(raw_products_df: DataFrame, output_dir: str) -> DataFrame:
    """Each product row's ``known_category`` beside the ``predicted_category`` of its measures.

    All rows of a product fall in one fold and are predicted by the model of the other folds, so a
    disagreement with the known category is a fair doubt. Stores ``predictions`` and ``quality``.
    """
    product_key = F.coalesce(
        F.concat(F.lit("id "), "product_id"), F.col("line_no").cast("string")
    )
    products_df = parse_products(raw_products_df, "line_no", *PRODUCT_MEASURES).select(
        "line_no",
        "product_id",
        F.nullif("raw_category", F.lit("")).alias("known_category"),
        product_key.alias("product"),
        *[_log_measure(name).alias(name) for name in PRODUCT_MEASURES],
    )
    is_labelled = F.isnotnull("known_category")
    num_rows, num_categories, min_labelled_key = products_df.agg(
        F.count("*"),
        F.approx_count_distinct("known_category"),
        F.min(F.when(is_labelled, F.col("product"))),
    ).first()
    # Assign one labelled product to its own fold so that no fold contains all labelled products.
    fold = F.when(F.col("product") == F.lit(min_labelled_key), FOLDS)
    products_df = products_df.withColumn(
        "fold", fold.otherwise(F.pmod(F.hash("product"), F.lit(FOLDS)))
    )

    num_shards = math.ceil((num_rows + 1) / (FOLDS * SHARE_ROWS))
    num_blocks = math.ceil((num_categories + 1) / BLOCK_CATEGORIES)
    models_df = _fit_fold_models(products_df.where(is_labelled))
    predictions_df = write_table(
        _predict_best_category(products_df, models_df, num_shards, num_blocks),
        output_dir,
        "predictions",
    )
    num_correct = F.count_if(F.col("known_category") == F.col("predicted_category"))
    metrics_df = predictions_df.agg(
        F.count("known_category").alias("num_labelled"),
        safe_divide(num_correct, F.count("known_category")).alias("accuracy"),
    )
    write_table(metrics_df, output_dir, "quality")
    return predictions_df


def _log_measure(name: str) -> Column:
    """Return the log of a measurement, or null if it is not a finite, positive number."""
    return F.nullif(F.log(parse_double_field(name)), F.lit(float("inf")))


def _fit_fold_models(labelled_df: DataFrame) -> DataFrame:
    """For each fold, compute per-category counts, means and variances from the other folds."""
    agg_exprs = {"products": F.count("*")}
    means = []
    variances = []
    for name in PRODUCT_MEASURES:
        count_col, sum_col, sum_sq_col = (
            f"{stat}_{name}" for stat in ("count", "total", "squares")
        )
        agg_exprs[count_col] = F.count(name)
        agg_exprs[sum_col] = sum_or_zero(name)
        agg_exprs[sum_sq_col] = sum_or_zero(F.pow(name, 2))
        means.append(F.col(sum_col) / F.greatest(count_col, F.lit(1)))
        sum_sq_dev = F.col(sum_sq_col) - F.col(sum_col) * means[-1]
        variances.append(
            (sum_sq_dev + PRIOR_VARIANCE * PRIOR_WEIGHT)
            / (F.col(count_col) + PRIOR_WEIGHT)
        )

    other_folds = F.array_remove(F.lit(list(range(FOLDS + 1))), F.col("fold"))
    return (
        labelled_df.groupBy("fold", "known_category")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumn("fold", F.explode(other_folds))
        .groupBy("fold", F.col("known_category").alias("category"))
        .agg(*[F.sum(name).alias(name) for name in agg_exprs])
        .withColumns({"means": F.array(*means), "variances": F.array(*variances)})
        .select("fold", "category", "products", "means", "variances")
    )


def _predict_best_category(
    products_df: DataFrame, models_df: DataFrame, num_shards: int, num_blocks: int
) -> DataFrame:
    """Predict each row's category using its fold's model, or null if the fold has no model.

    The log-likelihood is linear in each feature's presence indicator, value and squared value, so
    one matrix multiplication scores a product shard against a category block.
    """
    id_cols = ["line_no", "product_id", "known_category"]
    feature_cols = list(PRODUCT_MEASURES)

    def score_block(shard_pdf: pd.DataFrame, block_pdf: pd.DataFrame) -> pd.DataFrame:
        if shard_pdf.empty or block_pdf.empty:
            return shard_pdf[id_cols].assign(category=None, surprise=np.inf)
        block_pdf = block_pdf.sort_values("category")
        mean = np.stack(block_pdf["means"])
        variance = np.stack(block_pdf["variances"])
        presence_weights = -(mean**2 / variance + np.log(variance)) / 2
        weights = np.hstack([presence_weights, mean / variance, -0.5 / variance])
        values = shard_pdf[feature_cols].fillna(0.0).to_numpy()
        design_matrix = np.hstack([shard_pdf[feature_cols].notna(), values, values**2])
        scores = design_matrix @ weights.T + np.log(block_pdf["products"].to_numpy())
        best_categories = block_pdf["category"].to_numpy()[scores.argmax(axis=1)]
        return shard_pdf[id_cols].assign(
            category=best_categories, surprise=-scores.max(axis=1)
        )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    product_shards_df = products_df.select(
        *id_cols,
        *feature_cols,
        "fold",
        F.pmod(F.hash("line_no"), F.lit(num_shards)).alias("share"),
        explode_range(num_blocks).alias("block"),
    )
    category_blocks_df = models_df.select(
        "*",
        explode_range(num_shards).alias("share"),
        F.pmod(F.hash("category"), F.lit(num_blocks)).alias("block"),
    )
    group_keys = ["fold", "share", "block"]
    schema = f"{products_df.select(*id_cols).schema.toDDL()}, category string, surprise double"
    return (
        product_shards_df.groupBy(*group_keys)
        .cogroup(category_blocks_df.groupBy(*group_keys))
        .applyInPandas(score_block, schema)
        .groupBy(*id_cols)
        .agg(
            F.min(F.struct("surprise", "category")).category.alias("predicted_category")
        )
    )
