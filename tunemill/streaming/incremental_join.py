"""Incremental maintenance of the production join as plays, listeners and songs arrive in any order."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.concurrency import run_concurrently
from tunemill.functions.conditions import present
from tunemill.functions.measures import at_least_one
from tunemill.operators.joins import HotKeys, join_dimension
from tunemill.operators.kpis import SIGNUP_DAY
from tunemill.sources.batch_log import RunningTotals, hash_bucket
from tunemill.sources.workspace import Workspace
from tunemill.streaming.daily_totals import DAYS_PER_PARTITION, DailyTotals

KPI_GROUP_SCHEMA = {"created_date": "date", "track_genre": "string"}

# State tables, as (key schema, sum columns). Plays are stored twice to support lookups by either join key.
_PLAYS_TABLE_SPEC = ({"user_id": "bigint", "track_id": "string"}, ["plays"])
_TABLE_SPECS = {
    "plays_by_user": _PLAYS_TABLE_SPEC,
    "plays_by_track": _PLAYS_TABLE_SPEC,
    "listeners": ({"user_id": "bigint", "created_date": "date"}, ["profiles"]),
    "songs": (
        {"track_id": "string", "track_genre": "string", "track_name": "string"},
        ["entries", "timed_entries", "duration_ms"],
    ),
    "ledger": (
        {
            **KPI_GROUP_SCHEMA,
            "is_song": "boolean",
            "track_name": "string",
            "user_id": "bigint",
        },
        ["joined_rows", "listens", "timed_rows", "listening_ms"],
    ),
}
_DIMENSION_KEYS = {"listeners": "user_id", "songs": "track_id"}
_BUCKET_KEYS = {
    "plays_by_user": "user_id",
    "plays_by_track": "track_id",
    **_DIMENSION_KEYS,
}


class IncrementalJoin:
    """Maintains per-song and per-listener aggregates for each day and genre, stored under ``path``.

    When a listener or song arrives, only earlier plays with the same join key are rejoined: their old contribution is
    retracted and the new one added. A batch reads only the ``buckets`` for its keys and the affected days. Use more
    buckets when batches are small relative to the history. The bucket count must not change once data is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int = 8,
        days_per_partition: int = DAYS_PER_PARTITION,
    ):
        def get_table_args(
            name: str,
        ) -> tuple[SparkSession, str, schemas.Columns, partial]:
            keys, sum_cols = _TABLE_SPECS[name]
            return (
                spark,
                f"{path}/{name}",
                keys | dict.fromkeys(sum_cols, "bigint"),
                partial(_aggregate_for_table, name),
            )

        self._spark = spark
        self._ledger = DailyTotals(*get_table_args("ledger"), days_per_partition)
        self._tables = {
            name: RunningTotals(
                *get_table_args(name),
                bucket=hash_bucket(key, buckets),
                gathered=name in _DIMENSION_KEYS,
            )
            for name, key in _BUCKET_KEYS.items()
        }

    def add(
        self, plays: DataFrame, listeners: DataFrame, songs: DataFrame, batch_id: int
    ) -> list[int]:
        """Apply one batch idempotently and return the affected epoch days."""
        one = F.lit(1).cast("bigint")
        input_dfs = {
            **dict.fromkeys(
                ["plays_by_user", "plays_by_track"], plays.withColumn("plays", one)
            ),
            "listeners": listeners.select(
                "user_id", SIGNUP_DAY.column(), one.alias("profiles")
            ),
            "songs": songs.withColumns(
                {"entries": one, "timed_entries": present("duration_ms").cast("int")}
            ),
        }

        def update_state(name: str) -> tuple[str, list[int]]:
            # Few plays in a batch share both keys, so store them unaggregated and sum them during compaction.
            df = (
                _aggregate_for_table(name, input_dfs[name])
                if name in _DIMENSION_KEYS
                else input_dfs[name]
            )
            return name, self._tables[name].add(df, batch_id)["partitions"]

        changed_buckets = dict(
            run_concurrently(
                self._spark, *(partial(update_state, name) for name in input_dfs)
            )
        )
        with Workspace(self._spark, "corrections") as workspace:
            return self._ledger.add(
                self._corrections(changed_buckets, batch_id, workspace), batch_id
            )

    def tallies(self, days: Collection[int] | None = None) -> DataFrame:
        """Return the KPI pre-aggregates for the given epoch ``days`` (default: all)."""
        listening_ms = F.when(F.col("timed_rows") > 0, F.col("listening_ms")).alias(
            "listening_ms"
        )
        totals_df = _aggregate_for_table("ledger", self._ledger.parts(days))
        return totals_df.select(
            *KPI_GROUP_SCHEMA, "track_name", "user_id", "listens", listening_ms
        )

    def _corrections(
        self,
        changed_buckets: Mapping[str, list[int]],
        batch_id: int,
        workspace: Workspace,
    ) -> DataFrame:
        """Compute the delta records for one batch.

        Plays with ``sign`` -1 join to the previous dimension state (retractions), and those with +1 to the current one.
        """
        updates = {
            name: self._tables[name].contribution(buckets, batch_id)
            for name, buckets in changed_buckets.items()
        }

        def build_signed_rows(name: str, previous_df: DataFrame) -> DataFrame:
            signed_df = previous_df.withColumn("sign", F.explode(F.lit([-1, 1])))
            return signed_df.unionByName(updates[name].withColumn("sign", F.lit(1)))

        def filter_by_updates(
            feed: str, plays_df: DataFrame, how: str = "semi"
        ) -> DataFrame:
            join_key = _DIMENSION_KEYS[feed]
            return join_dimension(
                plays_df,
                updates[feed].select(join_key).distinct(),
                [join_key],
                how,
                null_safe=True,
            )

        by_user_df = filter_by_updates(
            "listeners",
            self._tables["plays_by_user"].parts(changed_buckets["listeners"], batch_id),
        )
        by_track_df = filter_by_updates(
            "songs",
            self._tables["plays_by_track"].parts(changed_buckets["songs"], batch_id),
        )
        df, required_buckets = workspace.materialize_measured(
            build_signed_rows(
                "plays_by_user",
                by_user_df.unionByName(
                    filter_by_updates("listeners", by_track_df, "anti")
                ),
            ),
            **{
                feed: F.collect_set(self._tables[feed].partition)
                for feed in _DIMENSION_KEYS
            },
        )
        hot_keys = HotKeys(
            df, *([join_key, "sign"] for join_key in _DIMENSION_KEYS.values())
        )
        for feed, join_key in _DIMENSION_KEYS.items():
            dim_df = _aggregate_for_table(
                feed,
                build_signed_rows(
                    feed, self._tables[feed].parts(required_buckets[feed], batch_id)
                ),
                "sign",
            )
            df = join_dimension(
                df, dim_df, [join_key, "sign"], null_safe=True, hot=hot_keys
            )
        return _build_delta_records(df)


def _build_delta_records(joined_df: DataFrame) -> DataFrame:
    """Aggregate signed plays into per-song and per-listener deltas for each group. Listener deltas only count rows."""
    weight = F.col("sign") * F.col("plays") * at_least_one("profiles")
    row_count = weight * at_least_one("entries")
    measures = {
        "listens": F.when(present("track_id"), row_count).otherwise(0),
        "timed_rows": weight * F.col("timed_entries"),
        "listening_ms": weight * F.col("duration_ms"),
    }
    keys = list(KPI_GROUP_SCHEMA)
    is_song = F.grouping("user_id") == 1
    delta_df = joined_df.groupingSets(
        [[*keys, "track_name"], [*keys, "user_id"]], *keys, "track_name", "user_id"
    ).agg(
        is_song.alias("is_song"),
        F.sum(row_count).alias("joined_rows"),
        *(F.when(is_song, F.sum(expr)).alias(name) for name, expr in measures.items()),
    )
    return _drop_zero_rows("ledger", delta_df)


def _aggregate_for_table(name: str, rows: DataFrame, *further_keys: str) -> DataFrame:
    """Sum ``rows`` by the keys of table ``name`` plus ``further_keys``, dropping groups with no nonzero sum."""
    keys, sum_cols = _TABLE_SPECS[name]
    totals_df = rows.groupBy(*keys, *further_keys).agg(
        *(F.sum(column).alias(column) for column in sum_cols)
    )
    return _drop_zero_rows(name, totals_df)


def _drop_zero_rows(name: str, rows: DataFrame) -> DataFrame:
    return rows.filter(
        " OR ".join(f"{column} != 0" for column in _TABLE_SPECS[name][1])
    )
