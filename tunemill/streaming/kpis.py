"""Streaming jobs that incrementally update the genre KPIs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.conditions import present
from tunemill.jobs.kpi_job import restored_serving_table
from tunemill.operators.kpis import (
    SIGNUP_DAY,
    PREAGGREGATE_COLUMNS,
    compact_tallies,
    genre_kpis,
    genre_measures,
    preaggregate_tables,
)
from tunemill.sources.keyed_table import KeyedTable
from tunemill.sources.serving import ServingTable, to_serving_items
from tunemill.sources.tables import LISTENING_TABLES, read_table, read_tables
from tunemill.sources.workspace import Workspace
from tunemill.streaming.base import Dimension, StreamJob, current, read_arrivals
from tunemill.streaming.daily_totals import (
    DAYS_PER_PARTITION,
    DailyTotals,
    epoch_day,
    build_day_filter,
)
from tunemill.streaming.incremental_join import KPI_GROUP_SCHEMA, IncrementalJoin
from tunemill.streaming.replay import replay

_PREAGGREGATE_SCHEMA = {
    **KPI_GROUP_SCHEMA,
    "track_name": "string",
    "user_id": "bigint",
    "listens": "bigint",
    "listening_ms": "bigint",
}
_MEASURES_SCHEMA = {
    "listen_count": "bigint",
    "unique_listeners": "bigint",
    "total_listening_time": "bigint",
}

# Each day has at most one row of measures per genre, so many days share a partition.
_MEASURE_DAYS_PER_PARTITION = 28


class KpiRefresh(StreamJob):
    """Keeps the serving table in sync with the KPIs of all plays received so far.

    Spark cannot rank or count distinct values on a stream. Instead, each batch is pre-aggregated and stored by
    day, and the KPIs for affected days are recomputed from those pre-aggregates. Earlier plays are never reread.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        listeners: Dimension,
        songs: Dimension,
        serving: ServingTable,
        days_per_partition: int = DAYS_PER_PARTITION,
    ):
        super().__init__(spark, inbox, output)
        self._dimensions = (listeners, songs)
        self._serving = serving
        merge_fn = partial(compact_tallies, period=SIGNUP_DAY)
        self._tallies = DailyTotals(
            spark,
            f"{output}/tallies",
            _PREAGGREGATE_SCHEMA,
            merge_fn,
            days_per_partition,
        )

    def source(self) -> DataFrame:
        return super().source().select("user_id", "track_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        preaggregated_df = preaggregate_tables(
            batch_df, *map(current, self._dimensions), SIGNUP_DAY
        )
        days = self._tallies.add(
            compact_tallies(preaggregated_df, SIGNUP_DAY), batch_id
        )
        self._serving.publish(
            to_serving_items(genre_kpis(self._tallies.parts(days), SIGNUP_DAY)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._serving.read()


class LateDimensionRepair(StreamJob):
    """Maintains the KPI measures, correcting them when listeners and songs arrive after their plays.

    ``partition_options`` are passed to :class:`IncrementalJoin`.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, **partition_options: int
    ):
        super().__init__(spark, inbox, output)
        self._joined = IncrementalJoin(spark, output, **partition_options)
        partition_expr = F.floor(epoch_day() / _MEASURE_DAYS_PER_PARTITION)
        self._measures = KeyedTable(
            spark,
            f"{output}/measures",
            KPI_GROUP_SCHEMA | _MEASURES_SCHEMA,
            list(KPI_GROUP_SCHEMA),
            span=partition_expr,
        )

    def source(self) -> DataFrame:
        read_stream = partial(read_arrivals, self.spark, self.inbox)
        feed_dfs = (
            read_stream(name).withColumn("feed", F.lit(name))
            for name in LISTENING_TABLES
        )
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs)
        # The measures do not use song names, so null them to collapse each group's songs into one state row.
        df = df.withColumn("track_name", F.lit(None).cast("string"))
        return df.select("feed", *PREAGGREGATE_COLUMNS, SIGNUP_DAY.source)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self._joined.add(
            *(batch_df.filter(F.col("feed") == feed) for feed in LISTENING_TABLES),
            batch_id,
        )
        existing_df = self._measures.read(
            {str(day // _MEASURE_DAYS_PER_PARTITION) for day in days}
        ).filter(build_day_filter(days))
        # Keep groups with no remaining rows as tombstones with null measures, as a partition cannot be left empty.
        tombstones_df = existing_df.withColumns(
            dict.fromkeys(_MEASURES_SCHEMA, F.lit(None))
        )
        updates_df = genre_measures(self._joined.tallies(days), SIGNUP_DAY).select(
            existing_df.columns
        )
        self._measures.upsert(self._measures.replaced(tombstones_df, updates_df))

    def read(self) -> DataFrame:
        return self._measures.read().filter(present("listen_count"))


def stream_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays through :class:`KpiRefresh` into the restored serving table and return its contents."""
    listeners, songs = read_tables(spark, data_dir, "listeners", "songs")
    serving = restored_serving_table(Workspace(spark, "kpi-refresh"), data_dir)
    job_factory = partial(KpiRefresh, listeners=listeners, songs=songs, serving=serving)
    return replay(job_factory, {"plays": read_table(spark, data_dir, "plays")})


def stream_late_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay plays, listeners and songs together through :class:`LateDimensionRepair`."""
    return replay(
        LateDimensionRepair,
        {name: read_table(spark, data_dir, name) for name in LISTENING_TABLES},
    )
