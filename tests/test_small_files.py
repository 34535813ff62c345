"""Tests for batched reads of small landing files. All file contents, including malformed ones, are synthetic."""

from random import Random

import pytest

from tests.costs import stages_run
from tests.support import collect_sorted_rows, settings, write_files
from tunemill.sources import csv_files, landing
from tunemill.sources.workspace import Workspace
from tunemill.streaming.plays import PlayIngest

ONE_TASK_PER_FILE_CONF = {"spark.sql.files.openCostInBytes": "128m"}
DEFAULT_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "10m"}


def test_small_file_reads_match_large_file_scan(spark, tmp_path, monkeypatch):
    rng = Random(7)
    fields = [
        "",
        "x",
        " é ",
        '""',
        '"a,b"',
        '"a""b"',
        '12" Mix',
        '"a"b',
        ' "a"',
        "\\",
        "#",
        "\t",
        "\0",
    ]
    lines = (",".join(rng.choices(fields, k=rng.randint(1, 5))) for _ in range(400))
    files = {
        "ragged.csv": "a,b,c\n"
        + "".join(line + rng.choice(["\n", "\r\n"]) for line in lines),
        "_junk.csv": "a,b,c\n" + "".join(rng.choices('x,"\n\r ', k=600)),
        "10:00 +%41 é.csv": "\ufeff\n \r\nc,a\r\n1,2\r\n\r\nc,a\r\n3",
        "folded.csv": 'a,"b\nb",c\n1,"two\n\nlines",3\n4,"never closed\n5,6\n',
        "noncharacter.csv": "a,b\n1\uffff2,3\n",
        "header.csv": "\ufeffa,b",
        "blank.csv": "\n \n",
        "empty.csv": "",
    }
    folder = tmp_path / "100% + [more]" / "ingestion_folder"
    write_files(
        folder,
        {
            "users/empty.csv": "",
            **{f"streams/{name}": text for name, text in files.items()},
        },
    )
    (folder / "streams/latin.csv").write_bytes(
        b"\xef\xbb\xbfa,b\ncaf\xe9,\xff\n1,\xe9\n2,3"
    )

    def read_with_threshold(small_file_bytes):
        monkeypatch.setattr(landing, "SMALL_FILE_BYTES", small_file_bytes)
        landing_area = landing.LandingArea(spark, str(folder.parent))
        feeds = landing_area.inspect(Workspace(spark, "test"))
        assert feeds["users"].exist() and not feeds["songs"].exist()
        streams = feeds["streams"]
        tables = (
            streams.headers,
            streams.by_name({name: name for name in "abc"}),
            streams.with_unclosed_quote(),
        )
        return [
            collect_sorted_rows(df.withColumn("file_uri", landing_area.file_path()))
            for df in tables
        ]

    expected = read_with_threshold(-1)
    assert read_with_threshold(2**20) == expected
    assert read_with_threshold(100) == expected


def test_small_files_are_batched_into_fewer_tasks(spark, tmp_path):
    write_files(
        tmp_path, {f"ingestion_folder/streams/{i}.csv": f"a\n{i}\n" for i in range(200)}
    )
    with settings(spark, ONE_TASK_PER_FILE_CONF), stages_run(spark) as stages:
        files = landing.LandingArea(spark, str(tmp_path)).inspect(
            Workspace(spark, "test")
        )["streams"]
        assert sorted(
            int(row.a) for row in files.by_name({"a": "a"}).collect()
        ) == list(range(200))
    assert max(stage.numTasks() for stage in stages) < 200


def test_ingest_does_not_collect_per_file_data_to_driver(spark, tmp_path):
    def measure_result_bytes(file_count):
        files = {
            f"ingestion_folder/streams/{i}.csv": f"user_id\n{i}\n"
            for i in range(file_count)
        }
        stream = PlayIngest(
            spark,
            write_files(tmp_path / f"landing{file_count}", files),
            f"{tmp_path}/output{file_count}",
        )
        with stages_run(spark) as stages:
            stream.catch_up()
        assert sorted(row.user_id for row in stream.read().collect()) == list(
            range(file_count)
        )
        return sum(stage.resultSize() for stage in stages)

    assert (measure_result_bytes(1100) - measure_result_bytes(100)) / 1000 < 30


@pytest.mark.parametrize("track", ["plain", '"two\nlines"'], ids=["plain", "folded"])
def test_ingest_does_not_broadcast_small_file_list(spark, tmp_path, track):
    templates = [
        f"user_id,track_id\n{{}},{track}\n",
        f"track_id,user_id\n{track},{{}}\n",
    ]
    file_count, rng = 200, Random(3)

    def measure_result_bytes(name_bytes):
        landing_dir = tmp_path / f"landing{name_bytes:03}"
        stream = PlayIngest(
            spark, str(landing_dir), f"{tmp_path}/output{name_bytes:03}"
        )
        with stages_run(spark) as stages, settings(spark, DEFAULT_BROADCAST_CONF):
            for batch in (range(file_count // 2), range(file_count // 2, file_count)):
                names = {i: f"{rng.randbytes(name_bytes).hex()}-{i}.csv" for i in batch}
                contents = {
                    name: templates[i % 2].format(i) for i, name in names.items()
                }
                write_files(landing_dir / "ingestion_folder/streams", contents)
                stream.catch_up()
        assert sorted(row.user_id for row in stream.read().collect()) == list(
            range(file_count)
        )
        return sum(stage.resultSize() for stage in stages)

    assert (measure_result_bytes(120) - measure_result_bytes(1)) / file_count < 30


def test_oversized_header_falls_back_to_scan_with_columns_aligned(spark, tmp_path):
    long_name = "x" * csv_files.MAX_PACKED_HEADER_CHARS
    contents = {
        "1.csv": "a,b\n1,2\n",
        "2.csv": "b,a\n4,3\n",
        "long.csv": f"\ufeff\n{long_name},b,a\n0,6,5\n",
    }
    write_files(tmp_path / "ingestion_folder/streams", contents)
    files = landing.LandingArea(spark, str(tmp_path)).inspect(Workspace(spark, "test"))[
        "streams"
    ]
    assert [path.rpartition("/")[2] for path in files.source.paths] == ["long.csv"]
    assert collect_sorted_rows(
        files.by_name({"a": "a", "b": "b"}).drop("file_uri")
    ) == [("1", "2"), ("3", "4"), ("5", "6")]
