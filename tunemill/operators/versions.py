"""Slowly changing dimensions: latest records, version history and as-of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.conditions import present
from tunemill.functions.times import HOUR, time_bucket_index
from tunemill.operators.joins import join_dimension
from tunemill.operators.sequences import with_neighbours
from tunemill.sources.workspace import Workspace

# Maximum profile updates per listener for the as-of equi-join. Longer histories use the sort-based join.
MAX_EQUI_JOIN_VERSIONS = 16


def get_latest_records(
    df: DataFrame, key: str, columns: schemas.Columns, *aggregates: Column
) -> DataFrame:
    """Return the latest record per ``key`` (including null) by ``landed_at``, with ``aggregates`` over each group.

    Ties are broken by the greatest values of ``columns``, in order. All fields come from the same record, even if null.
    """
    sort_key = F.struct("landed_at", *(name for name in columns if name != key))
    latest = df.groupBy(key).agg(F.max(sort_key).alias("winner"), *aggregates)
    return latest.select(key, "winner.*", *latest.drop(key, "winner").columns)


def deduplicate_profile_updates(listeners: DataFrame) -> DataFrame:
    """Return one ``profile`` per non-null ``user_id`` and ``landed_at``, keeping the greatest struct on ties."""
    return (
        listeners.filter(present("user_id"))
        .groupBy("user_id", "landed_at")
        .agg(F.max(F.struct(*schemas.PROFILE_SCHEMA)).alias("profile"))
    )


def build_profile_history(listeners: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history. An update starts a new version only if it differs from the previous update."""
    updates = with_neighbours(
        deduplicate_profile_updates(listeners), "user_id", "landed_at", ["profile"]
    )
    changes = updates.filter(~F.col("profile").eqNullSafe(F.col("previous.profile")))
    versions = with_neighbours(
        changes.select("user_id", "landed_at", "profile"), "user_id", "landed_at"
    )
    return versions.select(
        "user_id",
        F.col("position").cast("int").alias("version"),
        "profile.*",
        F.col("landed_at").alias("valid_from"),
        F.col("following.landed_at").alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
    )


def with_profile_as_of(
    plays: DataFrame, listeners: DataFrame, workspace: Workspace
) -> DataFrame:
    """Join each play to the latest profile that had landed by its ``listen_time``, or nulls if there is none.

    Most listeners have few versions and use an equi-join with a range condition. For long histories that would
    compare every play with every version, so those listeners' plays and updates are unioned and sorted instead.
    """
    updates = with_neighbours(
        deduplicate_profile_updates(listeners), "user_id", "landed_at"
    )
    version = F.struct(
        F.col("landed_at").alias("profile_landed_at"), "profile.*"
    ).alias("version")
    versions, metrics = workspace.materialize_measured(
        updates.select(
            "user_id",
            "position",
            version,
            F.col("following.landed_at").alias("replaced_at"),
        ),
        long_timelines=F.count_if(F.col("position") > MAX_EQUI_JOIN_VERSIONS),
    )
    columns = [
        *plays.columns,
        *(f"version.{name}" for name in (*schemas.PROFILE_SCHEMA, "profile_landed_at")),
    ]
    if not metrics["long_timelines"]:
        return _as_of_join_by_range(plays, versions).select(columns)

    hot = versions.filter(F.col("position") == MAX_EQUI_JOIN_VERSIONS + 1).select(
        "user_id", F.lit(True).alias("busy")
    )
    hot = workspace.materialize(hot)
    plays, versions = (join_dimension(df, hot, ["user_id"]) for df in (plays, versions))
    use_sort = present("busy", "listen_time")
    short_histories = workspace.materialize(
        versions.filter("busy IS NULL").drop("busy")
    )
    joined = _as_of_join_by_range(plays.filter(~use_sort), short_histories)
    return joined.select(columns).union(
        _as_of_join_by_sort(plays.filter(use_sort), versions.filter("busy")).select(
            columns
        )
    )


def _as_of_join_by_range(plays: DataFrame, versions: DataFrame) -> DataFrame:
    listen_time = F.col("listen_time")
    valid_to = F.col("replaced_at")
    in_range = (F.col("version.profile_landed_at") <= listen_time) & (
        valid_to.isNull() | (listen_time < valid_to)
    )
    return join_dimension(plays, versions, ["user_id"], condition=in_range)


def _as_of_join_by_sort(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """Forward-fill ``version`` onto ``plays`` in hourly buckets, seeding each with the latest earlier version."""
    events = plays.withColumns(
        {"time": F.col("listen_time"), "is_play": F.lit(True)}
    ).unionByName(
        versions.select(
            "user_id", "version", F.col("version.profile_landed_at").alias("time")
        ),
        allowMissingColumns=True,
    )
    events = events.withColumn("hour", time_bucket_index("time", HOUR))
    earlier_hours = (
        Window.partitionBy("user_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = events.groupBy("user_id", "hour").agg(
        F.max(F.max("version")).over(earlier_hours).alias("version")
    )
    # Nulls sort first, so the seed row (null time) starts each bucket and an update precedes plays at the same time.
    window = (
        Window.partitionBy("user_id", "hour")
        .orderBy("time", "is_play")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = events.unionByName(seed_rows, allowMissingColumns=True)
    return merged.withColumn("version", F.max("version").over(window)).filter("is_play")
