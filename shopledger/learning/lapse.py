"""Predict churn: which customers active in one half-year will make no purchase in the next."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.periods import order_day, ordered_before, ordered_between
from shopledger.learning import classifier
from shopledger.model import DEFAULT_SCOPE, Scope
from shopledger.operators.sales import filter_purchases
from shopledger.sources.literals import create_literal_df
from shopledger.sources.parquet import write_table

FEATURES = (
    "log_orders",
    "log_earlier_orders",
    "bought_earlier",
    "years_idle",
    "years_active",
)


def predict_churn(
    orders_df: DataFrame, output_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict six-month churn probability for customers active in the scope year's second half.

    The model is trained with a cutoff six months earlier, so no data after year end leaks into the
    predictions. Writes ``model``, ``predictions`` and ``quality`` to ``output_dir``. The
    ``quality`` metrics are only meaningful once the prediction window has ended.
    """
    purchases_df = filter_purchases(orders_df, scope.status)
    model_path = f"{output_dir}/model"
    smoothing_df = create_literal_df(
        orders_df.sparkSession,
        ", ".join(f"{name} double" for name in FEATURES),
        [[0.0] * len(FEATURES)],
    )
    train_df = _with_churn_label(
        _build_active_customer_features(purchases_df, scope.midyear),
        purchases_df,
        scope.midyear,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier.fit_and_save(train_df, [assembler], smoothing_df, model_path)

    scored_df = classifier.score(
        _build_active_customer_features(purchases_df, scope.end), model_path
    ).select(
        "customer_id", "num_orders", F.col("probability").alias("lapse_probability")
    )
    predictions_df = write_table(scored_df, output_dir, "predictions")
    labelled_df = _with_churn_label(predictions_df, purchases_df, scope.end)
    write_table(
        classifier.evaluate_predictions(labelled_df, "lapse_probability", "outcome"),
        output_dir,
        "quality",
    )
    return predictions_df


def _add_half_years(day: date, count: int) -> date:
    years, month = divmod(day.month - 1 + 6 * count, 12)
    return date(day.year + years, month + 1, 1)


def _build_active_customer_features(purchases_df: DataFrame, cutoff: date) -> DataFrame:
    """Build one-year lookback features for customers active in the six months before ``cutoff``."""
    in_prior_period = ordered_before(_add_half_years(cutoff, -1))
    customer_stats_df = (
        purchases_df.where(ordered_between(_add_half_years(cutoff, -2), cutoff))
        .groupBy("customer_id", "order_id", in_prior_period.alias("earlier"))
        .agg(
            F.min(order_day()).alias("first_day"), F.max(order_day()).alias("last_day")
        )
        .groupBy("customer_id")
        .agg(
            F.count_if(~F.col("earlier") & F.isnotnull("order_id")).alias("num_orders"),
            F.count_if("earlier").alias("earlier_orders"),
            F.every("earlier").alias("inactive"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    return customer_stats_df.where(~F.col("inactive")).select(
        "customer_id",
        "num_orders",
        F.log1p("num_orders").alias("log_orders"),
        F.log1p("earlier_orders").alias("log_earlier_orders"),
        F.signum("earlier_orders").alias("bought_earlier"),
        (F.datediff(F.lit(cutoff), "last_day") / 365).alias("years_idle"),
        (F.datediff("last_day", "first_day") / 365).alias("years_active"),
    )


def _with_churn_label(
    customers_df: DataFrame, purchases_df: DataFrame, cutoff: date
) -> DataFrame:
    """Add ``outcome``: true if the customer made no purchase in the six months from ``cutoff``."""
    retained_df = (
        purchases_df.where(ordered_between(cutoff, _add_half_years(cutoff, 1)))
        .select("customer_id")
        .distinct()
        .withColumn("outcome", F.lit(False))
    )
    return customers_df.join(retained_df, "customer_id", "left").fillna(
        {"outcome": True}
    )
