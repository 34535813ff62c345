"""Predict listener churn, defined as no plays in the next two weeks."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.conditions import present, sum_if
from tunemill.functions.times import utc_day
from tunemill.models import HOLDOUT_START
from tunemill.models.training import in_fixed_order
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace

HORIZON_DAYS = 14
FEATURES = (
    "days_idle",
    "plays_7d",
    "plays_28d",
    "plays_ever",
    "active_days_28d",
    "active_days",
    "days_known",
)


def listener_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return the ``churn_probability`` and actual ``churned`` label of each listener with plays before ``cutoff``.

    A logistic regression is trained on feature snapshots from one horizon earlier, whose labels are already
    known at the cutoff. Later plays never leak into the training features or labels.
    """
    is_training = F.col("days_back") > 0
    snapshots, metrics = Workspace(spark, "churn").materialize_measured(
        _build_feature_snapshots(read_table(spark, data_dir, "plays"), cutoff),
        examples=F.count_if(is_training),
        churners=F.count_if(is_training & F.col("churned")),
    )
    if 0 < metrics["churners"] < metrics["examples"]:
        probability = _fit_probability_expr(snapshots.filter(is_training))
    else:
        # A classifier needs both classes in the training data, so fall back to the smoothed base rate.
        probability = F.lit((metrics["churners"] + 1) / (metrics["examples"] + 2))
    return snapshots.filter(~is_training).select(
        "user_id",
        "plays_28d",
        "days_idle",
        "churned",
        F.round(probability, 6).alias("churn_probability"),
    )


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit a logistic regression on ``examples`` and return its predicted probability as a column expression."""
    features = [F.log1p(name) for name in FEATURES]
    training_data = in_fixed_order(examples, "user_id").select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_data)
    log_odds = sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_feature_snapshots(plays: DataFrame, cutoff: date) -> DataFrame:
    """Compute each listener's features and label at the cutoff and one horizon earlier, identified by ``days_back``."""
    valid_plays = plays.filter(present("user_id", "listen_time"))
    daily_plays = valid_plays.groupBy(
        "user_id", utc_day("listen_time").alias("day")
    ).count()
    days_ago = F.datediff(F.lit(cutoff), "day") - F.col("days_back")
    return (
        daily_plays.withColumn("days_back", F.explode(F.lit([0, HORIZON_DAYS])))
        .groupBy("user_id", "days_back")
        .agg(
            F.min(F.when(days_ago > 0, days_ago)).alias("days_idle"),
            sum_if(days_ago.between(1, 7), "count").alias("plays_7d"),
            sum_if(days_ago.between(1, 28), "count").alias("plays_28d"),
            sum_if(days_ago > 0, "count").alias("plays_ever"),
            F.count_if(days_ago.between(1, 28)).alias("active_days_28d"),
            F.count_if(days_ago > 0).alias("active_days"),
            F.max(days_ago).alias("days_known"),
            (~F.bool_or(days_ago.between(1 - HORIZON_DAYS, 0))).alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )
