"""Forecast daily plays per genre over a two-week horizon."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.conditions import sum_if
from tunemill.functions.times import utc_midnight
from tunemill.models import HOLDOUT_START
from tunemill.plans.charts import DAYS_PER_WEEK, daily_genre_plays
from tunemill.sources.tables import read_tables
from tunemill.sources.workspace import Workspace

HISTORY_WEEKS = 4
HISTORY_DAYS = HISTORY_WEEKS * DAYS_PER_WEEK
HORIZON_DAYS = 14

# Exponential decay factor for a genre's level: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.5

# Prior strength: the play count at which a genre's own weekday seasonality and the global one are weighted equally.
PATTERN_PRIOR_PLAYS = 2000


def genre_play_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return daily forecasts per genre starting at ``cutoff``, with the actual counts and a constant baseline.

    Each forecast is the genre's exponentially smoothed weekly level times its share for that weekday. The weekday
    seasonality of low-volume genres is shrunk towards the global seasonality.
    """
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    start = utc_midnight(cutoff - timedelta(HISTORY_DAYS))
    end = utc_midnight(cutoff + timedelta(HORIZON_DAYS))
    daily_plays = daily_genre_plays(
        plays.filter((F.col("listen_time") >= start) & (F.col("listen_time") < end)),
        songs,
    )
    by_weekday = F.col("by_weekday")
    genre_stats, metrics = Workspace(spark, "forecast").materialize_measured(
        _summarise_genres(daily_plays, cutoff),
        pattern=F.array(
            *(
                F.coalesce(F.sum(by_weekday[day]), F.lit(0))
                for day in range(DAYS_PER_WEEK)
            )
        ),
    )
    prior = [
        PATTERN_PRIOR_PLAYS * count / max(sum(metrics["pattern"]), 1)
        for count in metrics["pattern"]
    ]
    weekday = F.col("ahead") % DAYS_PER_WEEK
    weekday_share = (by_weekday[weekday] + F.lit(prior)[weekday]) / (
        F.col("history") + PATTERN_PRIOR_PLAYS
    )
    return (
        genre_stats.filter(F.col("history") > 0)
        .select("*", F.posexplode("actuals").alias("ahead", "actual_count"))
        .select(
            "track_genre",
            F.date_add(F.lit(cutoff), F.col("ahead")).alias("forecast_date"),
            "actual_count",
            (F.col("history") / HISTORY_DAYS).alias("baseline_count"),
            (F.col("weekly_level") * weekday_share).alias("forecast_count"),
        )
    )


def _summarise_genres(daily_plays: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate each genre's pre-cutoff plays (total, smoothed weekly level, by weekday) and daily horizon actuals."""
    offset = F.datediff("listen_date", F.lit(cutoff))
    is_past = offset < 0
    weekday = F.pmod(offset, DAYS_PER_WEEK)
    weeks_back = F.floor((-1 - offset) / DAYS_PER_WEEK)
    recency_weight = F.pow(WEEKLY_DECAY, weeks_back) / sum(
        WEEKLY_DECAY**lag for lag in range(HISTORY_WEEKS)
    )
    return daily_plays.groupBy("track_genre").agg(
        sum_if(is_past, "plays").alias("history"),
        sum_if(is_past, F.col("plays") * recency_weight).alias("weekly_level"),
        F.array(
            *(
                sum_if(is_past & (weekday == day), "plays")
                for day in range(DAYS_PER_WEEK)
            )
        ).alias("by_weekday"),
        F.array(*(sum_if(offset == day, "plays") for day in range(HORIZON_DAYS))).alias(
            "actuals"
        ),
    )
