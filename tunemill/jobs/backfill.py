"""Daily KPI table with incremental backfill of late-arriving plays."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.conditions import present
from tunemill.functions.times import DAY, time_bucket_index, time_bucket_start
from tunemill.operators.kpis import LISTEN_DAY, genre_kpis, preaggregate_tables
from tunemill.sources.keyed_table import KeyedTable
from tunemill.sources.tables import read_table, read_tables
from tunemill.sources.workspace import Workspace

FIRST_LOAD_END = datetime(2025, 3, 17, tzinfo=timezone.utc)

# Maximum number of time ranges pushed down to a scan for data skipping. Excess ranges are merged into one.
MAX_TIME_RANGES = 32

DAILY_KPI = {
    "listen_date": "date",
    "track_genre": "string",
    "listen_count": "bigint",
    "unique_listeners": "bigint",
    "total_listening_time": "bigint",
    "avg_listening_time_per_user": "double",
    "top_3": "string",
    "top_5_genres": "string",
    "refreshed": "boolean",
}


class DailyKpiTable:
    """Table of the six KPIs, partitioned by listening day. ``refreshed`` flags the days rewritten by a backfill."""

    def __init__(
        self, spark: SparkSession, path: str, listeners: DataFrame, songs: DataFrame
    ):
        self._table = KeyedTable(
            spark,
            path,
            DAILY_KPI,
            ["listen_date", "track_genre"],
            day=F.col("listen_date"),
        )
        self._dimensions = (listeners, songs)

    def load(self, plays: DataFrame) -> None:
        """Compute and store the KPIs for the initial load."""
        self._store(plays.filter(present("listen_time")), refreshed=False)

    def backfill(self, all_plays: DataFrame, new_plays: DataFrame) -> None:
        """Recompute the listening days affected by ``new_plays`` from ``all_plays``.

        Each day is recomputed in full, because one play can change its distinct counts and every genre list.
        """
        days = sorted(
            new_plays.agg(F.collect_set(time_bucket_index("listen_time", DAY))).first()[
                0
            ]
        )
        if days:
            self._store(all_plays.filter(_played_on_days(days)), refreshed=True)

    def read(self) -> DataFrame:
        """Read the stored KPIs."""
        return self._table.read()

    def _store(self, plays: DataFrame, refreshed: bool) -> None:
        kpis = genre_kpis(
            preaggregate_tables(plays, *self._dimensions, LISTEN_DAY), LISTEN_DAY
        )
        output_df = kpis.filter(present("track_genre")).withColumn(
            "refreshed", F.lit(refreshed)
        )
        self._table.overwrite_partitions(output_df)


def late_play_backfill(
    spark: SparkSession, data_dir: str, first_load_end: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Load KPIs for the plays that landed before ``first_load_end``, backfill the rest, and return the table."""
    listeners, songs = read_tables(spark, data_dir, "listeners", "songs")
    plays = read_table(spark, data_dir, "plays")
    table = DailyKpiTable(
        spark, Workspace(spark, "backfill").path("kpis"), listeners, songs
    )
    table.load(plays.filter(F.col("landed_at") < first_load_end))
    table.backfill(plays, plays.filter(F.col("landed_at") >= first_load_end))
    return table.read()


def _played_on_days(days: list[int]) -> Column:
    """Build a filter for plays on the sorted epoch ``days``, with time range predicates for data skipping."""
    runs = [
        [day for _, day in run]
        for _, run in groupby(enumerate(days), lambda pair: pair[1] - pair[0])
    ]
    day_ranges = [(run[0], run[-1] + 1) for run in runs]
    if len(day_ranges) > MAX_TIME_RANGES:
        day_ranges = [
            (days[0], day_ranges[-MAX_TIME_RANGES][1]),
            *day_ranges[1 - MAX_TIME_RANGES :],
        ]
    time = F.col("listen_time")
    predicates = (
        (time >= time_bucket_start(F.lit(start), DAY))
        & (time < time_bucket_start(F.lit(end), DAY))
        for start, end in day_ranges
    )
    return reduce(or_, predicates) & time_bucket_index(time, DAY).isin(days)
