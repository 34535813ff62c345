"""Tests that reading landing files does not launch one task per file."""

import pytest

from tests.costs import stages_run
from tests.support import records, settings, write_tables
from tunemill.cli import find_queries

FILE_COUNT = 200
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

STREAMS = [
    "stream_landing_to_serving",
    "stream_ingest_plays",
]


@pytest.mark.parametrize("name", STREAMS)
def test_no_stage_runs_one_task_per_landing_file(spark, tmp_path, name):
    files = (
        (f"ingestion_folder/streams/{i}.csv", f"user_id\n{i}\n")
        for i in range(FILE_COUNT)
    )
    data_dir = write_tables(
        tmp_path, landing_files=records("file_path content", *files)
    )
    with settings(spark, {LISTING_PARALLELISM_KEY: "10000"}), stages_run(
        spark
    ) as stages:
        find_queries()[name](spark, data_dir).collect()
        assert spark.conf.get(LISTING_PARALLELISM_KEY) == "10000"
    assert max(stage.numTasks() for stage in stages) < FILE_COUNT
