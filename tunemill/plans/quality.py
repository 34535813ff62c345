"""Data quality reports: profiling, join coverage, late arrivals, and audits of the serving table and the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemill.functions.conditions import present, sum_if
from tunemill.functions.measures import at_least_one
from tunemill.functions.parsing import is_iso_date
from tunemill.functions.times import SECOND, time_bucket_index, utc_day
from tunemill.operators.enrich import (
    PLAY_KEYS,
    select_with_play_count,
    listener_weights,
    song_weights,
)
from tunemill.operators.joins import HotKeys, join_dimension
from tunemill.operators.profiling import WEIGHT, profile
from tunemill.operators.sequences import with_running_total
from tunemill.sources.staging import RUN_BATCH_PREFIX
from tunemill.sources.tables import (
    LISTENING_TABLES,
    read_listening_tables,
    read_table,
    read_tables,
)
from tunemill.sources.workspace import Workspace

LAG_PERCENTILES = {"median_lag_s": 50, "p95_lag_s": 95, "max_lag_s": 100}
LAG_SECONDS_PER_CHUNK = 3600


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every integer and string column of the plays, listeners and songs tables."""
    return profile(
        {name: read_tables(spark, data_dir, name) for name in LISTENING_TABLES}
    )


def profile_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the play-driven and song-driven joins to show what each drops or duplicates.

    Neither join is materialized. Each input row is weighted by the number of joined rows it would appear in.
    """
    plays, listeners, songs = read_listening_tables(spark, data_dir)
    workspace = Workspace(spark, "profile")
    profile_counts = listener_weights(listeners)
    pair_counts = plays.groupBy("user_id", "track_id").agg(F.count("*").alias("plays"))
    hot_keys = HotKeys(plays, ["user_id"], ["track_id"])
    pair_counts = join_dimension(pair_counts, profile_counts, ["user_id"], hot=hot_keys)
    pair_counts = workspace.materialize(
        join_dimension(
            pair_counts,
            song_weights(songs).drop("duration_ms"),
            ["track_id"],
            hot=hot_keys,
        )
    )

    play_count = F.col("plays")
    listener_fanout = at_least_one("profiles")
    song_fanout = at_least_one("entries")
    user_totals = pair_counts.groupBy("user_id").agg(
        F.sum("plays").alias("plays"), F.sum(play_count * song_fanout).alias("rows")
    )
    user_totals = workspace.materialize(user_totals)
    track_totals = pair_counts.groupBy("track_id").agg(
        F.sum(play_count * listener_fanout).alias("rows")
    )
    song_id_counts = songs.groupBy(F.col("id").alias("user_id")).agg(
        F.count("*").alias("songs")
    )
    matched_listeners = join_dimension(listeners, song_id_counts, ["user_id"], "inner")
    songs_with_profiles = join_dimension(
        songs.withColumn("user_id", F.col("id")), profile_counts, ["user_id"]
    )

    def select_weighted_play_keys(df: DataFrame, weight: Column) -> DataFrame:
        return df.select(*PLAY_KEYS, weight.alias(WEIGHT)).withColumnsRenamed(PLAY_KEYS)

    def select_with_weight(
        source_df: DataFrame, joined_df: DataFrame, weight: Column
    ) -> DataFrame:
        return joined_df.select(*source_df.columns, weight.alias(WEIGHT))

    play_driven = [
        select_weighted_play_keys(
            pair_counts, play_count * listener_fanout * song_fanout
        ),
        select_with_weight(
            listeners,
            join_dimension(listeners, user_totals, ["user_id"], "inner"),
            F.col("rows"),
        ),
        select_with_weight(
            songs,
            join_dimension(songs, track_totals, ["track_id"], "inner"),
            F.col("rows"),
        ),
    ]
    play_fanout = at_least_one("plays")
    song_driven = [
        select_weighted_play_keys(
            join_dimension(pair_counts, song_id_counts, ["user_id"], "inner"),
            play_count * listener_fanout * F.col("songs"),
        ),
        select_with_weight(
            listeners,
            join_dimension(matched_listeners, user_totals, ["user_id"]),
            F.col("songs") * play_fanout,
        ),
        select_with_weight(
            songs,
            join_dimension(songs_with_profiles, user_totals, ["user_id"]),
            listener_fanout * play_fanout,
        ),
    ]
    return profile({"play_driven": play_driven, "song_driven": song_driven})


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays with no matching listener or song, and fan-out from duplicate keys, per listening day."""
    plays, listeners, songs = read_listening_tables(spark, data_dir)
    facts = select_with_play_count(
        plays, "user_id", "track_id", utc_day("listen_time").alias("listen_date")
    )
    join_options = {
        "null_safe": True,
        "weight": "plays",
        "hot": HotKeys(plays, ["user_id"], ["track_id"]),
    }
    facts = join_dimension(
        facts, listener_weights(listeners), ["user_id"], **join_options
    )
    facts = facts.withColumn("no_user", F.col("user_id").isNull()).drop("user_id")
    facts = join_dimension(
        facts, song_weights(songs).drop("duration_ms"), ["track_id"], **join_options
    )

    is_null_user = F.col("no_user")
    is_null_track = F.col("track_id").isNull()
    fanout = at_least_one("profiles") * at_least_one("entries")
    conditions = {
        "null_user_plays": is_null_user,
        "null_track_plays": is_null_track,
        "unknown_user_plays": ~is_null_user & F.col("profiles").isNull(),
        "unknown_track_plays": ~is_null_track & F.col("entries").isNull(),
        "multiplied_plays": fanout > 1,
    }
    return facts.groupBy("listen_date").agg(
        F.sum("plays").alias("play_count"),
        *(
            sum_if(condition, "plays").alias(name)
            for name, condition in conditions.items()
        ),
        F.sum(F.col("plays") * fanout).alias("enriched_rows"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report play arrival lag and the number of listening days affected, per landing day.

    Percentiles are exact and are computed from a lag histogram to avoid sorting each day's plays.
    """
    counts = Workspace(spark, "lateness").materialize(
        _arrival_counts(read_table(spark, data_dir, "plays"))
    )
    counts_by_file = counts.filter(present("source_file"))
    daily_stats = counts_by_file.groupBy("landed_date").agg(
        F.count_distinct("source_file").alias("file_count"),
        F.sum("plays").alias("play_count"),
        F.count_distinct("listen_date").alias("days_touched"),
        sum_if(F.col("listen_date") < F.col("landed_date"), "plays").alias(
            "late_plays"
        ),
        F.sum("future_plays").alias("future_plays"),
        sum_if(present("listen_date"), "plays").alias("lags"),
    )
    histogram = counts.filter(present("lag")).select("landed_date", "lag", "plays")
    chunk = F.floor(F.col("lag") / LAG_SECONDS_PER_CHUNK)
    cumulative = with_running_total(
        histogram, ["landed_date"], ["lag"], chunk, F.col("plays")
    )
    # Keep every day in the inner join, including days where all listen times are null.
    cumulative_all_days = cumulative.unionByName(
        counts_by_file.select("landed_date"), allowMissingColumns=True
    )
    percentiles = (
        F.min(
            F.when(
                F.col("running_total") * 100 >= F.col("lags") * percent, F.col("lag")
            )
        ).alias(name)
        for name, percent in LAG_PERCENTILES.items()
    )
    # One row per calendar day, so the broadcast size is bounded regardless of the number of plays.
    return (
        cumulative_all_days.join(F.broadcast(daily_stats), "landed_date")
        .groupBy(daily_stats.drop("lags").columns)
        .agg(*percentiles)
    )


def resent_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find play files that duplicate an earlier file under another name, double-counting its plays.

    Files are compared by a 128-bit fingerprint summed from their row hashes, so row order does not matter
    and only one row per file is shuffled.
    """
    play_json = F.to_json(F.struct("user_id", "track_id", F.unix_micros("listen_time")))
    hash_sums = (
        F.sum(F.xxhash64(F.lit(salt), play_json).cast("decimal(28,0)"))
        for salt in range(2)
    )
    plays = read_table(spark, data_dir, "plays")
    files = plays.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("play_count"),
        F.struct(*hash_sums).alias("fingerprint"),
    )
    files = Workspace(spark, "resent-files").materialize(files)
    content_keys = ["play_count", "fingerprint"]
    originals = files.groupBy(content_keys).agg(
        F.min(F.struct("landed_at", "source_file")).alias("original")
    )
    return (
        files.join(originals, content_keys)
        .select(
            "source_file",
            "landed_at",
            "play_count",
            F.col("original.source_file").alias("original_file"),
        )
        .filter(F.col("source_file") != F.col("original_file"))
    )


def kpi_violations(served_kpis: DataFrame) -> DataFrame:
    """Return one row per served KPI record and violated ``rule``."""
    average = F.col("avg_listening_time_per_user")
    listener_count = (
        F.when(F.col("unique_listeners") <= 0, 1)
        .otherwise(F.col("unique_listeners"))
        .cast("decimal(19,0)")
    )
    measures = F.array(
        "listen_count", "unique_listeners", "total_listening_time", average
    )
    rules = {
        "bad_date": ~is_iso_date(F.col("date")),
        "bad_measure": F.exists(measures, lambda value: value.isNull() | (value < 0)),
        "listeners_exceed_listens": F.col("unique_listeners") > F.col("listen_count"),
        # The tolerance is one millisecond. Cross-multiply to keep the comparison exact.
        "wrong_average": F.abs(
            average * 1000 * listener_count - F.col("total_listening_time")
        )
        > listener_count,
        "empty_list": F.exists(
            F.array("top_3_songs", "top_5_genres"),
            lambda names: names.isNull() | (names == ""),
        ),
        "genre_list_differs": F.col("genre_lists") > 1,
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    genre_list_counts = served_kpis.groupBy("date").agg(
        F.count_distinct("top_5_genres").alias("genre_lists")
    )
    return join_dimension(served_kpis, genre_list_counts, ["date"]).select(
        "date", "track_genre", F.explode(violations).alias("rule")
    )


def kpi_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored KPIs against the data quality rules and return every violation."""
    return kpi_violations(read_table(spark, data_dir, "kpi_store"))


def archive_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed rows in each archived run relative to the previous run.

    Batches are compared as multisets of whole rows. All comparisons share one shuffle, keyed by row content.
    """
    archived_plays = read_table(spark, data_dir, "archived_plays").filter(
        F.col("batch_file").startswith(RUN_BATCH_PREFIX)
    )
    # This unpartitioned window processes only one batch name per run, not the batch rows.
    previous_batch = (
        F.lag("batch_file").over(Window.orderBy("batch_file")).alias("previous_batch")
    )
    runs = Workspace(spark, "batch-changes").materialize(
        archived_plays.select("batch_file").distinct().select("*", previous_batch)
    )
    batch_run_mapping = runs.select(
        "batch_file", F.col("batch_file").alias("run"), F.lit(True).alias("is_own")
    ).union(runs.select("previous_batch", "batch_file", F.lit(False)))
    row_counts = (
        join_dimension(archived_plays, batch_run_mapping, ["batch_file"], "inner")
        .groupBy("run", *archived_plays.drop("batch_file").columns)
        .agg(
            F.count_if("is_own").alias("now"),
            F.count_if(~F.col("is_own")).alias("before"),
        )
    )
    unchanged_count = F.least("now", "before")
    changes = row_counts.groupBy(F.col("run").alias("batch_file")).agg(
        F.sum("now").alias("row_count"),
        F.sum(unchanged_count).alias("unchanged_rows"),
        F.sum(F.col("now") - unchanged_count).alias("added_rows"),
        F.sum(F.col("before") - unchanged_count).alias("removed_rows"),
    )
    return runs.join(changes, "batch_file")


def _arrival_counts(plays: DataFrame) -> DataFrame:
    """Count each landing day's ``plays`` by file and listening day, and separately by ``lag``, in a single scan."""
    arrivals = plays.select(
        "source_file",
        utc_day("landed_at").alias("landed_date"),
        utc_day("listen_time").alias("listen_date"),
        (F.col("listen_time") > F.col("landed_at")).alias("from_future"),
        (
            time_bucket_index("landed_at", SECOND)
            - time_bucket_index("listen_time", SECOND)
        ).alias("lag"),
    )
    file_keys = ["landed_date", "source_file", "listen_date"]
    return arrivals.groupingSets(
        [file_keys, ["landed_date", "lag"]], *file_keys, "lag"
    ).agg(F.count("*").alias("plays"), F.count_if("from_future").alias("future_plays"))
