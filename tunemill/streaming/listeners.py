"""Streaming jobs for per-listener running aggregates and sessionization."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tunemill.functions.conditions import present
from tunemill.functions.times import DAY, is_within_gap, time_bucket_index
from tunemill.operators.joins import join_on
from tunemill.operators.sequences import SESSION_GAP
from tunemill.sources.batch_log import PartitionedLog, RunningTotals, hash_bucket
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace
from tunemill.streaming.base import StreamJob
from tunemill.streaming.replay import replay

LISTENER_STATE_SCHEMA = {
    "user_id": "bigint",
    "play_count": "bigint",
    "first_listen": "timestamp",
    "last_listen": "timestamp",
    "last_track_id": "string",
}

# A time interval of one listener's plays. Shared by sessions and the time slots they are merged from.
_SESSION_SPAN_SCHEMA = {
    "user_id": "bigint",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "play_count": "bigint",
}
SESSION_SCHEMA = {**_SESSION_SPAN_SCHEMA, "distinct_tracks": "bigint"}

_SLOTS_PER_WEEK = 7 * DAY // SESSION_GAP


class ListenerState(StreamJob):
    """Publishes each listener's play count and last track, determined by event time rather than arrival order.

    Every field supports partial aggregation, so a high-volume account's plays are combined before the shuffle.
    Each batch appends only the changed records. Reads and compaction both keep the latest record per listener.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, inbox: str, output: str, buckets: int = 8):
        super().__init__(spark, inbox, output)
        bucket = hash_bucket("user_id", buckets)
        self._records = RunningTotals(
            spark,
            f"{output}/listener_state",
            LISTENER_STATE_SCHEMA,
            _get_latest_state,
            bucket=bucket,
        )

    def source(self) -> DataFrame:
        last_play = F.max(
            F.when(present("listen_time"), F.struct("listen_time", "track_id"))
        )
        plays = super().source().filter(present("user_id"))
        return plays.groupBy("user_id").agg(
            F.count("*").alias("play_count"),
            F.min("listen_time").alias("first_listen"),
            last_play["listen_time"].alias("last_listen"),
            last_play["track_id"].alias("last_track_id"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._records.add(batch, batch_id)

    def read(self) -> DataFrame:
        return self._records.totals()


class ListeningSessions(StreamJob):
    """Publishes listening sessions as a changelog. Late plays can extend a session or merge two sessions.

    Plays are pre-aggregated into half-hour slots, which are too short to contain a session boundary. The number of
    slots and sessions per listener is bounded by elapsed time regardless of play volume, so they can safely be merged
    in one window partition. Each batch retracts superseded sessions (``change`` -1) and adds their replacements (+1).
    Both tables are partitioned by week and listener hash bucket, and a batch reads only the partitions it affects.
    The number of ``buckets`` must not change once the tables exist.
    """

    def __init__(self, spark: SparkSession, inbox: str, output: str, buckets: int = 4):
        super().__init__(spark, inbox, output)
        self._bucket = hash_bucket("user_id", buckets)
        activity_schema = {
            **_SESSION_SPAN_SCHEMA,
            "slot": "bigint",
            "track_id": "string",
        }
        bucket_week = F.concat_ws("_", self._bucket, _week_number("session_start"))
        self._activity = PartitionedLog(
            spark,
            f"{output}/activity",
            activity_schema,
            gathered=False,
            bucket_week=bucket_week,
        )
        change_schema = {**SESSION_SCHEMA, "change": "int"}
        bucket_weeks = F.concat_ws("_", bucket_week, _week_number("session_end"))
        self._changes = PartitionedLog(
            spark, f"{output}/session_changes", change_schema, bucket_weeks=bucket_weeks
        )

    def source(self) -> DataFrame:
        return (
            super()
            .source()
            .select("user_id", "track_id", "listen_time")
            .filter(present("user_id", "listen_time"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        affected = self._record_activity(batch, batch_id)
        buckets = affected["buckets"]
        weeks = affected["weeks"]
        if not weeks:
            return

        def read_activity(weeks: Iterable[int], batch_ids: range) -> DataFrame:
            return self._activity.read_part(
                (f"{bucket}_{week}" for bucket in buckets for week in weeks), batch_ids
            )

        new_activity = read_activity(weeks, range(batch_id, batch_id + 1))
        listeners = new_activity.select("user_id").distinct()
        candidates = _get_current_sessions(
            self._changes_during(buckets, weeks, range(batch_id)).join(
                listeners, "user_id", "semi"
            )
        )
        new_slots = (
            new_activity.groupBy("user_id", "slot")
            .agg(*_session_merge_exprs())
            .drop("slot")
        )

        with Workspace(self.spark, "sessions-batch") as scratch:
            members, metrics = scratch.materialize_measured(
                _get_changed_session_members(candidates, new_slots),
                spans=F.collect_set(
                    F.array(
                        _week_number("merged.session_start"),
                        _week_number("merged.session_end"),
                    )
                ),
            )
            session_weeks = {
                week
                for first, last in metrics["spans"]
                for week in range(first, last + 1)
            }
            activity = read_activity(session_weeks, range(batch_id + 1))
            added = _with_distinct_tracks(
                members.filter("opens_session").select("user_id", "merged.*"), activity
            )
            retracted = members.filter(present("distinct_tracks")).select(
                *SESSION_SCHEMA
            )
            changes = added.withColumn("change", F.lit(1)).unionByName(
                retracted.withColumn("change", F.lit(-1))
            )
            self._changes.write(changes, batch_id)

    def read(self) -> DataFrame:
        return _get_current_sessions(self._changes.read())

    def _record_activity(self, batch: DataFrame, batch_id: int) -> dict[str, list[int]]:
        """Write each play with its slot and return the buckets and weeks whose sessions the batch may affect."""
        slot = F.col("slot")
        listen_time = F.col("listen_time")
        span_columns = {
            "session_start": listen_time,
            "session_end": listen_time,
            "play_count": F.lit(1).cast("bigint"),
        }
        activity = batch.withColumns(
            {**span_columns, "slot": time_bucket_index(listen_time, SESSION_GAP)}
        )
        affected_weeks = F.array_union(
            *(
                F.collect_set(F.floor((slot + offset) / _SLOTS_PER_WEEK))
                for offset in (-1, 1)
            )
        )
        return self._activity.write(
            activity,
            batch_id,
            weeks=affected_weeks,
            buckets=F.collect_set(self._bucket),
        )

    def _changes_during(
        self, buckets: list[int], weeks: list[int], batch_ids: range
    ) -> DataFrame:
        """Read changes to sessions overlapping ``weeks``. Partitions are named ``<bucket>_<first_week>_<last_week>``."""

        def overlaps(partition: str) -> bool:
            bucket, first_week, last_week = map(int, partition.split("_"))
            return bucket in buckets and any(
                first_week <= week <= last_week for week in weeks
            )

        return self._changes.read_part(
            filter(overlaps, self._changes.partitions()), batch_ids
        )


def stream_listener_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays through :class:`ListenerState` and return each listener's final state."""
    return replay(ListenerState, {"plays": read_table(spark, data_dir, "plays")})


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays through :class:`ListeningSessions` and return the final sessions."""
    return replay(ListeningSessions, {"plays": read_table(spark, data_dir, "plays")})


def _get_latest_state(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("user_id")
        .agg(F.max_by(F.struct("*"), "play_count").alias("newest"))
        .select("newest.*")
    )


def _week_number(timestamp_col: str) -> Column:
    return time_bucket_index(timestamp_col, 7 * DAY)


def _get_current_sessions(changes: DataFrame) -> DataFrame:
    """Return the sessions that were added and not retracted."""
    return (
        changes.groupBy(*SESSION_SCHEMA)
        .agg(F.sum("change").alias("net"))
        .filter(F.col("net") > 0)
        .drop("net")
    )


def _session_merge_exprs(window: WindowSpec | None = None) -> list[Column]:
    agg_exprs = {
        "session_start": F.min("session_start"),
        "session_end": F.max("session_end"),
        "play_count": F.sum("play_count"),
    }
    return [
        (expr if window is None else expr.over(window)).alias(name)
        for name, expr in agg_exprs.items()
    ]


def _get_changed_session_members(
    sessions: DataFrame, new_slots: DataFrame
) -> DataFrame:
    """Return the existing sessions and new slots in each changed session, with its aggregates in the ``merged`` struct."""
    user_window = Window.partitionBy("user_id").orderBy(
        "session_start", "distinct_tracks"
    )
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("user_id", "session_no")
    is_new_slot = F.col("distinct_tracks").isNull()
    return (
        sessions.unionByName(new_slots, allowMissingColumns=True)
        .withColumn(
            "opens_session",
            ~is_within_gap(previous_end, "session_start", SESSION_GAP).eqNullSafe(True),
        )
        .withColumn("session_no", F.count_if("opens_session").over(user_window))
        .withColumns(
            {
                "merged": F.struct(*_session_merge_exprs(session_window)),
                "changed": F.bool_or(is_new_slot).over(session_window),
            }
        )
        .filter("changed")
    )


def _with_distinct_tracks(sessions: DataFrame, activity: DataFrame) -> DataFrame:
    """Add each session's distinct track count, reusing the join's partitioning by listener and day.

    Track IDs are reshuffled only for sessions that cross midnight.
    """
    first_day, last_day = (
        time_bucket_index(bound, DAY) for bound in ("session_start", "session_end")
    )
    in_session = F.col("slot").between(
        *(
            time_bucket_index(bound, SESSION_GAP)
            for bound in ("session_start", "session_end")
        )
    )
    plays = activity.select(
        "user_id",
        "slot",
        "track_id",
        F.floor(F.col("slot") / (DAY // SESSION_GAP)).alias("day"),
    )
    sessions_by_day = sessions.withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    return (
        join_on(
            plays, sessions_by_day, ["user_id", "day"], "inner", condition=in_session
        )
        .groupBy(
            *_SESSION_SPAN_SCHEMA,
            "day",
            F.when(first_day < last_day, F.col("track_id")).alias("overnight_track"),
        )
        .agg(F.count_distinct("track_id").alias("tracks"))
        .groupBy(*_SESSION_SPAN_SCHEMA, "overnight_track")
        .agg(F.max("tracks").alias("tracks"))
        .groupBy(*_SESSION_SPAN_SCHEMA)
        .agg(F.sum("tracks").alias("distinct_tracks"))
    )
