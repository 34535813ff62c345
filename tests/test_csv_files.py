"""Tests for reading CSV columns by header name. All file contents, including malformed ones, are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import in_order, collect_sorted_rows, settings, write_files
from tunemill.functions.parsing import parse_as
from tunemill.sources import csv_files
from tunemill.sources.workspace import Workspace

NAMES = {name: name for name in "abc"}


def inspect(spark, directory, contents):
    source = csv_files.CsvSource([write_files(directory, contents)])
    return csv_files.inspect_csv(Workspace(spark, "test"), {"all": source})["all"]


def random_csv_file(rng, alphabet, header, line_ending):
    def random_field():
        return "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 90])))

    rows = [{name: random_field() for name in header} for _ in range(60)]
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, lineterminator=line_ending)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue(), [
        tuple(row.get(name) or None for name in NAMES) for row in rows
    ]


@pytest.fixture(params=[False, True], ids=["few", "many and large"])
def any_size(request, monkeypatch):
    """Read files with line breaks in their fields as they are, and as if they were many and large."""
    if request.param:
        monkeypatch.setattr(csv_files, "MAX_FILTERED_FILES", 0)
        monkeypatch.setattr(csv_files, "STRETCH_BYTES", 300)


def test_files_round_trip_when_input_splits_start_inside_quoted_fields(
    spark, tmp_path, any_size
):
    rng = random.Random(4)
    single_line_chars, multiline_chars = list('x ,"\\#é\t'), [*'x ,"\\#é\n\n\r', "\r\n"]
    generated_files = [
        random_csv_file(rng, alphabet, header, line_ending)
        for alphabet in (single_line_chars, multiline_chars)
        for header, line_ending in (("abc", "\n"), ("cadb", "\r\n"), ("ba", "\n"))
    ]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        files = inspect(
            spark,
            tmp_path,
            {f"{i}.csv": text for i, (text, _) in enumerate(generated_files)},
        )
        assert files.folded_files == 3
        assert collect_sorted_rows(files.by_name(NAMES).drop("file_uri")) == in_order(
            row for _, rows in generated_files for row in rows
        )


def test_unescaped_quotes_and_mixed_line_endings_do_not_drop_records(
    spark, tmp_path, any_size
):
    text = '\ufeff\na,b,c\r\n1,12" Mix,x\n2,"two\n\nlines",7" Single\r\n\r\n3\n4,"",z,surplus\na,b,c'
    assert collect_sorted_rows(
        inspect(spark, tmp_path, {"f.csv": text}).by_name(NAMES).drop("file_uri")
    ) == [
        ("1", '12" Mix', "x"),
        ("2", "two\n\nlines", '7" Single'),
        ("3", None, None),
        ("4", None, "z"),
        ("a", "b", "c"),
    ]


@pytest.mark.parametrize("block_bytes", ["8", "1m"])
def test_unclosed_quote_is_reported_without_dropping_records(
    spark, tmp_path, block_bytes
):
    contents = {
        "bad.csv": 'a,b\n1,"two\nlines"\n2,"never closed\n3,x\n4,y\n',
        "good.csv": 'a,b\n5,"x\n"\n',
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        files = inspect(spark, tmp_path, contents)
        actual = collect_sorted_rows(files.by_name(NAMES).select("a", "b"))
        assert actual == [
            ("1", "two\nlines"),
            ("2", "never closed"),
            ("3", "x"),
            ("4", "y"),
            ("5", "x\n"),
        ]
        assert [
            uri.rpartition("/")[2]
            for (uri,) in collect_sorted_rows(files.with_unclosed_quote())
        ] == ["bad.csv"]


def test_recursively_reads_only_files_with_lowercase_csv_extension(spark, tmp_path):
    names = ["a.csv", "sub/sub/b.csv", "c.CSV", "d.txt", "e.csv.tmp"]
    files = inspect(
        spark, tmp_path / "odd [name]*", {name: f"a\n{name}\n" for name in names}
    )
    assert collect_sorted_rows(files.by_name({"a": "a"}).select("a")) == [
        ("a.csv",),
        ("sub/sub/b.csv",),
    ]


def test_empty_file_exists_but_has_no_header(spark, tmp_path):
    files = inspect(spark, tmp_path / "empty", {"a.csv": ""})
    assert files.exist() and not files.column_names and files.by_name(NAMES).isEmpty()
    assert not inspect(spark, tmp_path / "other", {"a.txt": "a\n1"}).exist()


@pytest.mark.parametrize(
    ("data_type", "fit", "unfit"),
    [
        (
            "int",
            {"12": 12, "-012.0": -12},
            ["12.5", "12.00", " 12", "12\n", "1e2", "", "٣", "2147483648"],
        ),
        ("bigint", {"9223372036854775807.0": 2**63 - 1}, ["9223372036854775808"]),
        ("boolean", {"True": True, "fALSE": False}, ["yes", "1", "t", "true "]),
        (
            "date",
            {"2024-02-29T23:59:59": date(2024, 2, 29)},
            ["2025-02-29", "2025-01-06 25:00:00", "0000-01-01"],
        ),
        (
            "timestamp",
            {"2025-01-06": datetime(2025, 1, 6)},
            ["2025-1-6", "2025-01-06 10:00", "now"],
        ),
        (
            "timestamp",
            {"2025-01-06T10:00:59": datetime(2025, 1, 6, 10, 0, 59)},
            ["2025-01-06 10:00:60"],
        ),
    ],
)
def test_parse_as_accepts_only_landing_format(spark, data_type, fit, unfit):
    raw_df = spark.createDataFrame([(text,) for text in (*fit, *unfit)], "text string")
    parsed_df = raw_df.withColumn("value", parse_as(F.col("text"), data_type))
    assert dict(collect_sorted_rows(parsed_df)) == {**fit, **dict.fromkeys(unfit)}
