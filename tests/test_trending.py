"""Check that trending track counts are aggregated per window without being reshuffled."""

from tests.costs import count_shuffled_rows, stages_run
from tests.support import records, utc, write_tables
from tunemill.streaming.windows import stream_trending_tracks


def test_counts_are_not_shuffled_once_per_window(spark, tmp_path):
    plays = records(
        "track_id listen_time", *((f"t{i}", utc("2025-01-04")) for i in range(5000))
    )
    with stages_run(spark) as stages:
        assert (
            stream_trending_tracks(spark, write_tables(tmp_path, plays=plays)).count()
            == 40
        )
    assert count_shuffled_rows(stages) < 4 * len(plays)
