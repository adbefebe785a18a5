"""Training, persistence and evaluation shared by the two binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.amounts import safe_divide, sum_or_zero
from shopledger.sources.scratch import materialize

# Prior standard deviation of the log-odds coefficients. Smaller datasets are regularized more.
PRIOR_STDDEV = 0.4
# Decimal places kept in probabilities; further digits depend on floating-point summation order.
DECIMALS = 6


def fit_and_save(
    train_df: DataFrame,
    featurizers: Sequence[Transformer],
    smoothing_df: DataFrame,
    path: str,
) -> None:
    """Fit a logistic regression on the boolean ``outcome`` and save it with its featurizers.

    Duplicate examples are first aggregated into weighted rows, so each training iteration scans a
    table that grows far more slowly than the input.

    ``smoothing_df`` holds one row of neutral feature values. It is added once per class, as in
    Laplace smoothing, so an empty or single-class training set still produces a model.
    """
    prior_df = smoothing_df.withColumn("outcome", F.explode(F.lit([False, True])))
    weighted_df = materialize(
        train_df.select(*prior_df.columns)
        .unionByName(prior_df)
        .groupBy(*smoothing_df.columns, F.col("outcome").cast("double").alias("label"))
        .count()
    )
    num_examples = weighted_df.agg(F.sum("count")).first()[0]
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / (PRIOR_STDDEV**2 * num_examples),
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(PipelineModel(list(featurizers)).transform(weighted_df))
    PipelineModel([*featurizers, model]).write().overwrite().save(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Score rows with the saved model, adding the positive-class ``probability``."""
    probability = F.round(vector_to_array(F.col("probability"))[1], DECIMALS).alias(
        "probability"
    )
    return PipelineModel.load(path).transform(df).select(*df.columns, probability)


def evaluate_predictions(
    scored_df: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row of ranking and calibration metrics against the boolean labels.

    ``auc`` is the exact area under the ROC curve, or null unless both classes are present. Only
    distinct probabilities are sorted, and ``DECIMALS`` bounds their cardinality.
    """
    score_counts_df = scored_df.groupBy(F.col(probability_col).alias("step")).agg(
        F.count_if(label_col).alias("yes"),
        F.count_if(~F.col(label_col)).alias("no"),
        F.sum(probability_col).alias("expected"),
    )
    positives, negatives = F.col("yes"), F.col("no")
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    num_examples = sum_or_zero(positives + negatives)
    return score_counts_df.withColumn("right_pairs", positives * negatives_below).agg(
        num_examples.alias("num_cases"),
        safe_divide(F.sum(positives), num_examples).alias("observed_rate"),
        safe_divide(F.sum("expected"), num_examples).alias("mean_probability"),
        safe_divide(
            safe_divide(F.sum("right_pairs"), F.sum(positives)), F.sum(negatives)
        ).alias("auc"),
    )
