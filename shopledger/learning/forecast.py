"""Forecast daily orders per state for the coming weeks.

Most states have too few orders to estimate their own trend or seasonality, so both are fitted on
shop-wide totals and the forecast is allocated top-down by each state's recent share:

    forecast = weekly trend x yearly seasonal factor x weekday share x state share

Spark aggregates orders by state and day. The shop-wide model is then fitted to daily totals over
the full history, using the hyperparameters with the lowest backtest error in recent months.
"""

from __future__ import annotations

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.amounts import safe_divide, sum_or_zero
from shopledger.functions.periods import order_day
from shopledger.model import DEFAULT_SCOPE
from shopledger.operators.dimensions import with_state
from shopledger.sources.parquet import write_table
from shopledger.sources.scratch import materialize

WEEKS_PER_YEAR = 52
# Candidate thresholds for outlier weeks, in median absolute deviations from the trend.
OUTLIER_THRESHOLDS = (3, 2, 5)
# Candidate half-lives, in weeks, for the exponential decay of sample weights.
HALF_LIVES = (52, 26, 13)
# Number of trailing periods used to backtest the candidates above.
NUM_BACKTESTS = 6
# Number of trend fits. Each fit excludes the outliers detected by the previous one.
TREND_FIT_ITERATIONS = 5
MIN_WEEKS_FOR_SLOPE = 8
# Half-life of an order's weight when computing state shares.
SHARE_HALF_LIFE_DAYS = 180


def forecast_daily_orders(
    purchases_df: DataFrame,
    customers_df: DataFrame,
    output_dir: str,
    start: date = DEFAULT_SCOPE.end,
    num_days: int = 28,
) -> DataFrame:
    """Forecast ``num_days`` days from ``start`` for each state with an earlier purchase.

    Writes ``forecast`` and ``quality``, which holds error metrics against the available actuals.
    """
    daily_counts_df = materialize(
        with_state(purchases_df, customers_df)
        .where(F.isnotnull("customer_state"))
        .groupBy("customer_state", order_day().alias("order_day"))
        .agg(F.count("*").alias("orders"))
    )
    history_df = daily_counts_df.where(F.col("order_day") < start).withColumn(
        "age", F.datediff(F.lit(start), "order_day")
    )
    total_forecast = forecast_series(_collect_daily_order_counts(history_df), num_days)
    forecast_df = (
        _compute_state_shares(history_df)
        .select(
            "*",
            F.posexplode(F.lit(total_forecast.tolist())).alias(
                "days_ahead", "all_states"
            ),
        )
        .select(
            "customer_state",
            F.date_add(F.lit(start), "days_ahead").alias("order_day"),
            F.round(F.col("share") * F.col("all_states"), 6).alias("forecast_orders"),
        )
    )
    forecast_df = write_table(forecast_df, output_dir, "forecast")
    write_table(_evaluate_forecast(forecast_df, daily_counts_df), output_dir, "quality")
    return forecast_df


def forecast_series(history: np.ndarray, num_days: int) -> np.ndarray:
    """Forecast the next ``num_days`` values of a daily count series of any length."""

    def backtest_error(params: tuple[float, float]) -> float:
        cutoffs = range(len(history) - num_days, 0, -num_days)[:NUM_BACKTESTS]
        return sum(
            np.abs(
                _forecast_with_params(history[:cutoff], num_days, *params)
                - history[cutoff:][:num_days]
            ).sum()
            for cutoff in cutoffs
        )

    return _forecast_with_params(
        history,
        num_days,
        *min(product(OUTLIER_THRESHOLDS, HALF_LIVES), key=backtest_error),
    )


def _forecast_with_params(
    history: np.ndarray, num_days: int, outlier_threshold: float, half_life: float
) -> np.ndarray:
    if len(history) < 7:
        return np.full(num_days, history.mean() if len(history) else 0.0)
    daily_counts = history[len(history) % 7 :].reshape(-1, 7)
    weeks = np.arange(-len(daily_counts), 0)
    weekly_totals = daily_counts.sum(axis=1)
    weights = 0.5 ** (-weeks / half_life)

    def weighted_median(values: np.ndarray) -> float:
        return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")

    is_inlier = np.full(len(weeks), True)
    for _ in range(TREND_FIT_ITERATIONS):
        degree = int(is_inlier.sum() >= MIN_WEEKS_FOR_SLOPE)
        trend = np.poly1d(
            np.polyfit(weeks, weekly_totals, degree, w=np.sqrt(weights * is_inlier))
        )
        residuals = weekly_totals - trend(weeks)
        deviations = np.abs(residuals - weighted_median(residuals))
        is_inlier = deviations <= max(
            outlier_threshold * weighted_median(deviations), 1
        )

    def sum_by_week_of_year(values: np.ndarray) -> np.ndarray:
        return np.bincount(weeks % WEEKS_PER_YEAR, weights * values, WEEKS_PER_YEAR)

    baseline = np.maximum(trend(weeks), 1)
    expected = sum_by_week_of_year(baseline)
    observed = sum_by_week_of_year(np.where(is_inlier, baseline, weekly_totals))
    seasonal_factors = np.divide(
        observed, expected, out=np.ones(WEEKS_PER_YEAR), where=expected > 0
    )
    weekday_counts = daily_counts[is_inlier].sum(axis=0) + 1

    week, weekday = np.divmod(np.arange(num_days), 7)
    weekly_forecast = (
        np.maximum(trend(week), 0) * seasonal_factors[week % WEEKS_PER_YEAR]
    )
    return weekly_forecast * weekday_counts[weekday] / weekday_counts.sum()


def _collect_daily_order_counts(history_df: DataFrame) -> np.ndarray:
    """Return shop-wide daily counts since the first order. Collects at most one row per day."""
    counts = dict(history_df.groupBy("age").agg(F.sum("orders")).collect())
    return np.array(
        [counts.get(age, 0) for age in range(max(counts, default=0), 0, -1)], float
    )


def _compute_state_shares(history_df: DataFrame) -> DataFrame:
    weight = F.col("orders") * F.pow(0.5, F.col("age") / SHARE_HALF_LIFE_DAYS)
    total_weight = history_df.agg(F.sum(weight)).scalar()
    return (
        history_df.groupBy("customer_state")
        .agg(F.sum(weight).alias("weight"))
        .select(
            "customer_state",
            F.zeroifnull(safe_divide(F.col("weight"), total_weight)).alias("share"),
        )
    )


def _evaluate_forecast(forecast_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    abs_error = F.abs(F.col("forecast_orders") - F.zeroifnull("orders"))
    return forecast_df.join(actuals_df, ["customer_state", "order_day"], "left").agg(
        sum_or_zero("orders").alias("real_orders"),
        sum_or_zero("forecast_orders").alias("forecast_orders"),
        sum_or_zero(abs_error).alias("absolute_error"),
        safe_divide(F.sum(abs_error), F.sum("orders")).alias("relative_error"),
    )
