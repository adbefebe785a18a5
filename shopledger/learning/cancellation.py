"""Predict which orders will be canceled or unavailable, and so excluded from delivered revenue."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.periods import ordered_before
from shopledger.learning import classifier
from shopledger.model import DEFAULT_SCOPE, FAILED_STATUSES, FINAL_STATUSES, Scope, Shop
from shopledger.operators.dimensions import with_category, with_state
from shopledger.sources.literals import create_literal_df
from shopledger.sources.parquet import write_table
from shopledger.sources.scratch import materialize

# States and categories use feature hashing, so unseen values need no vocabulary.
NUM_HASH_FEATURES = 4_096


def predict_cancellations(
    shop: Shop, output_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the ``risk`` score and ``failed`` label of each finalized order after the scope year.

    The model is trained on orders placed up to the end of that year, using order value, item count,
    item categories and customer state as features. Writes ``model``, ``predictions`` and
    ``quality`` to ``output_dir``.
    """
    features_df = materialize(_build_order_features(shop))
    is_train = ordered_before(scope.end)
    model_path = f"{output_dir}/model"
    featurizers = [
        HashingTF(
            inputCol="traits",
            outputCol="hashed",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        VectorAssembler(
            inputCols=["log_value", "log_items", "hashed"], outputCol="features"
        ),
    ]
    smoothing_df = create_literal_df(
        features_df.sparkSession,
        "log_value double, log_items double, traits array<string>",
        [(0.0, 0.0, [])],
    )
    classifier.fit_and_save(
        features_df.where(is_train), featurizers, smoothing_df, model_path
    )

    renames = {"outcome": "failed", "probability": "risk"}
    scored_df = classifier.score(features_df.where(~is_train), model_path).select(
        "order_id", *renames
    )
    predictions_df = write_table(
        scored_df.withColumnsRenamed(renames), output_dir, "predictions"
    )
    write_table(
        classifier.evaluate_predictions(predictions_df, "risk", "failed"),
        output_dir,
        "quality",
    )
    return predictions_df


def _build_order_features(shop: Shop) -> DataFrame:
    """Build one row of features and ``outcome`` per order ID that has items and a final status."""
    labels_df = (
        shop.orders.where(
            F.col("order_status").isin(*FINAL_STATUSES) & F.isnotnull("order_date")
        )
        .groupBy("order_id")
        .agg(
            F.min(F.struct("order_date", "customer_id")).alias("earliest"),
            F.bool_or(F.col("order_status").isin(*FAILED_STATUSES)).alias("outcome"),
        )
        .select("order_id", "earliest.*", "outcome")
    )
    # Hash categories before collect_set to bound each order's set regardless of catalogue size.
    category_bucket = F.pmod(F.hash("category"), F.lit(NUM_HASH_FEATURES)).cast(
        "string"
    )
    items_df = with_category(shop.order_items, shop.products)
    item_features_df = items_df.groupBy("order_id").agg(
        # Rounding to 0.1 preserves the signal and lets many orders merge into one training row.
        F.round(F.log1p(F.greatest(F.sum("price"), F.lit(0))), 1).alias("log_value"),
        F.log(F.count("*")).alias("log_items"),
        F.sort_array(F.collect_set(category_bucket)).alias("categories"),
    )
    state_token = F.concat_ws("=", F.lit("state"), "customer_state")
    return (
        with_state(labels_df.join(item_features_df, "order_id"), shop.customers)
        .withColumn("traits", F.array_append("categories", state_token))
        .select("order_id", "order_date", "log_value", "log_items", "traits", "outcome")
    )
