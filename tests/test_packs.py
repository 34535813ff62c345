"""Tests that shuffling fact rows in compressed batches preserves results and reduces shuffle size."""

from pyspark.sql import functions as F

from tests.busy_tables import LISTENERS, PLAY_COUNT, write_dense_tables
from tests.costs import NO_BROADCAST_CONF, count_shuffled_rows, stages_run
from tests.support import assert_same_rows, collect_sorted_rows, settings
from tunemill.models.genre_sets import frequent_genre_sets
from tunemill.operators import packs
from tunemill.operators.enrich import listener_genre_plays
from tunemill.plans.sketches import approx_unique_listeners


def test_batched_join_matches_plain_join_with_nulls_duplicates_and_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(packs, "GATHERED_BYTES", 4000)
    monkeypatch.setattr(packs, "MAX_PACK_ROWS", 7)
    facts = spark.range(3000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, '1', string(nullif(id % 41, 3))) AS key",
        "nullif(id % 5, 0) AS user",
        "date_from_unix_date(int(nullif(id % 3, 0))) AS day",
    )
    dimension = spark.range(50).selectExpr(
        "string(nullif(id % 30, 4)) AS key", "id AS entry"
    )
    with settings(
        spark,
        {**NO_BROADCAST_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "100"},
    ):
        assert_same_rows(
            packs.join_in_compressed_batches(facts, dimension, "key"),
            facts.join(dimension, "key"),
        )
        assert packs.join_in_compressed_batches(
            facts.filter(F.col("key").isNull()), dimension, "key"
        ).isEmpty()


def test_listener_estimates_do_not_shuffle_one_row_per_play(spark, tmp_path):
    data_dir = write_dense_tables(tmp_path)
    with stages_run(spark) as stages:
        assert (
            sum(
                row.listen_count
                for row in approx_unique_listeners(spark, data_dir).collect()
            )
            == 9900
        )
    assert count_shuffled_rows(stages) < PLAY_COUNT / 5


def test_genre_sets_do_not_shuffle_one_row_per_play(spark, tmp_path):
    data_dir = write_dense_tables(tmp_path)
    with stages_run(spark) as stages:
        assert collect_sorted_rows(frequent_genre_sets(spark, data_dir)) == [
            (["pop"], 1, LISTENERS, 1.0)
        ]
    assert count_shuffled_rows(stages) < PLAY_COUNT / 5


def test_batched_sum_is_exact_with_nulls_and_hot_key(spark, monkeypatch):
    monkeypatch.setattr(packs, "GATHERED_BYTES", 1000)
    monkeypatch.setattr(packs, "MAX_PACK_ROWS", 7)
    facts = spark.range(3000, numPartitions=3).selectExpr(
        "string(nullif(id % 5, 0)) AS genre",
        "if(id % 2 = 0, 1, nullif(id % 41, 3)) AS user",
        "nullif(id % 41, 7) AS plays",
    )
    expected = facts.groupBy("genre", "user").agg(F.sum("plays").alias("plays"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        assert_same_rows(
            packs.sum_in_compressed_batches(facts, "user", "plays", 3), expected
        )
        assert packs.sum_in_compressed_batches(
            facts.filter("plays < 0"), "user", "plays", 3
        ).isEmpty()


def test_shuffle_bytes_stay_low_with_high_cardinality_keys(spark):
    play_count, track_count = 200_000, 10_000
    plays = spark.range(play_count, numPartitions=4).selectExpr(
        "pmod(xxhash64(id), 5000) AS user_id",
        f"left(md5(string(pmod(hash(id), {track_count}))), 22) AS track_id",
    )
    songs = spark.range(track_count, numPartitions=1).selectExpr(
        "left(md5(string(id)), 22) AS track_id",
        "concat('genre ', id % 20) AS track_genre",
    )
    with stages_run(spark) as stages:
        actual = collect_sorted_rows(listener_genre_plays(plays, songs))
    assert actual == collect_sorted_rows(
        plays.join(songs, "track_id").groupBy("user_id", "track_genre").count()
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) / play_count < 15
