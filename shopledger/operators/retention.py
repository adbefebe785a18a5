"""Customer retention metrics: cohorts, churn, repurchase intervals and RFM scores."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.amounts import safe_divide
from shopledger.functions.periods import month_label, month_number, order_day
from shopledger.operators.dimensions import get_customer_states
from shopledger.operators.ranking import compute_exact_quantiles, histogram_quantile
from shopledger.operators.sales import Sales
from shopledger.sources.scratch import materialize

SCORE_LEVELS = 5


def get_active_periods(orders: DataFrame, period: Column) -> DataFrame:
    """Return one row per customer and ``period`` (e.g. day or month) in which they ordered.

    ``first``, ``previous`` and ``next`` hold the customer's first and adjacent active periods.
    Periods are deduplicated before the shuffle, so the data per customer is bounded by the number
    of calendar periods, regardless of order count. The result stays partitioned by customer.
    """
    position = F.col("position")
    return (
        orders.groupBy("customer_id")
        .agg(F.sort_array(F.collect_set(period)).alias("periods"))
        .select("*", F.posexplode("periods").alias("position", "period"))
        .select(
            "customer_id",
            "period",
            F.get("periods", 0).alias("first"),
            F.get("periods", position - 1).alias("previous"),
            F.get("periods", position + 1).alias("next"),
        )
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort, defined by the month of first purchase."""
    months_since = F.col("period") - F.col("first")
    # Every customer is active in their cohort's first month, so the max count is the cohort size.
    cohort_size = F.max("num_customers").over(Window.partitionBy("first"))
    return (
        get_active_periods(purchases, month_number())
        .groupBy("first", months_since.alias("months_since"))
        .agg(F.count("*").alias("num_customers"))
        .select(
            month_label("first").alias("cohort_month"),
            "months_since",
            cohort_size.alias("cohort_size"),
            "num_customers",
        )
        .withColumn(
            "retention", safe_divide(F.col("num_customers"), F.col("cohort_size"))
        )
    )


def compute_monthly_customer_flow(purchases: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed customers for every month in the data's range."""
    gap_months = F.col("period") - F.col("previous")
    counts = {
        "num_active": F.count("*"),
        "num_new": F.count_if(gap_months.isNull()),
        "num_retained": F.count_if(gap_months == 1),
        "num_returning": F.count_if(gap_months > 1),
    }
    active_months = (
        get_active_periods(purchases, month_number())
        .groupBy("period")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )

    # The data is now one row per month. Explode each row to fill in the inactive months after it.
    period, month = F.col("period"), F.col("month")
    fill_until = F.coalesce(F.lead(period).over(Window.orderBy(period)) - 1, period)
    all_months = (
        active_months.withColumn("until", fill_until)
        .withColumn("month", F.explode(F.sequence(period, "until")))
        .withColumns(
            {name: F.when(month == period, F.col(name)).otherwise(0) for name in counts}
        )
    )
    prev_num_active = F.lag("num_active", default=0).over(Window.orderBy(month))
    return all_months.select(
        month_label("month").alias("order_month"),
        *counts,
        (prev_num_active - F.col("num_retained")).alias("num_lapsed"),
    )


def repurchase_gaps(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize the days between each customer's consecutive purchase dates, by state.

    The median and 90th percentile are exact. They are computed from a histogram with one row per
    interval length, which avoids sorting all the rows of a large state.
    """
    histogram = (
        get_active_periods(purchases, order_day())
        .where(F.isnotnull("previous"))
        .join(get_customer_states(customers), "customer_id", "left")
        .groupBy("customer_state", F.datediff("period", "previous").alias("days"))
        .agg(
            F.count("*").alias("gaps"), F.count_if(F.isnull("next")).alias("last_gaps")
        )
    )
    state_window = Window.partitionBy("customer_state")
    return (
        histogram.withColumn(
            "no_longer", F.sum("gaps").over(state_window.orderBy("days"))
        )
        .withColumn("in_state", F.sum("gaps").over(state_window))
        .groupBy("customer_state")
        .agg(
            F.sum("last_gaps").alias("num_customers"),
            F.sum("gaps").alias("num_gaps"),
            safe_divide(F.sum(F.col("days") * F.col("gaps")), F.sum("gaps")).alias(
                "mean_days"
            ),
            histogram_quantile("days", "no_longer", "in_state", Fraction(1, 2)).alias(
                "median_days"
            ),
            histogram_quantile("days", "no_longer", "in_state", Fraction(9, 10)).alias(
                "p90_days"
            ),
        )
    )


def rfm_scores(sales: Sales) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score increases by one for every 20% of customers that rank strictly lower. This equals one
    point per quintile cutoff exceeded, so twelve exact cutoffs replace three global rankings.
    """
    profiles = materialize(sales.customer_profiles())
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("num_orders"),
        "m_score": F.col("revenue"),
    }
    values = profiles.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quantiles = {
        f"cut_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    scores = {score: F.lit(1) for score in metrics}
    for cutoffs in compute_exact_quantiles(values, "score", "merit", quantiles).take(
        len(metrics)
    ):
        for quantile_name in quantiles:
            scores[cutoffs.score] += (
                metrics[cutoffs.score] > cutoffs[quantile_name]
            ).cast("int")
    return profiles.withColumns(scores)
