"""Read sets of CSV files with different headers.

A single Spark scan maps every file's fields by position and silently swaps reordered columns. To avoid this, a
first pass reads each file's header and detects multiline fields, and a second pass selects the fields by name.
All files are scanned together regardless of the number of layouts, and large files are split across tasks.

Spark's readers spend far longer listing and opening a small file than reading it, and they list it on the driver.
Small files are therefore best packed: read once into a table of lines, which both passes then scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.sources import csv_records
from tunemill.sources.filesystem import listing_in_few_tasks, literal_glob
from tunemill.sources.workspace import Workspace

CSV_SUFFIX = ".csv"
CSV_LOOKUP = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{CSV_SUFFIX}"}

# Select up to this many files with a path filter, which prunes the rest from the scan. Above this, use a join.
MAX_FILTERED_FILES = 1000

# Salt the file metadata join with byte ranges of this size, so a very large file does not become a hot key.
STRETCH_BYTES = 64 * 1024 * 1024

# Every packed line repeats its file's header, so files with a header longer than this are scanned directly.
MAX_PACKED_HEADER_CHARS = 4096

# from_csv treats this character as a line separator, but Spark's file reader does not.
_FROM_CSV_LINE_END = "\uffff"


@dataclass(frozen=True)
class CsvSource:
    """The CSV files at or under ``paths``, which must exist, plus those ``packed`` by :func:`explode_lines`."""

    paths: Sequence[str]
    packed: DataFrame | None = None

    def union(
        self,
        read_paths: Callable[[], DataFrame],
        read_packed: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Union the rows read from ``paths`` with those read from the ``packed`` lines."""
        if self.packed is None:
            return read_paths()
        packed_df = read_packed(self.packed)
        return read_paths().unionByName(packed_df) if self.paths else packed_df

    def has_files(self, spark: SparkSession) -> bool:
        """Return whether the source has any files, including empty ones."""
        return (self.packed is not None and not self.packed.isEmpty()) or bool(
            self.lines(spark).inputFiles()
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read each line under ``paths`` as ``value``, with its ``file_uri``, ``block`` and ``file_size``."""
        return self.scan(spark, spark.read.format("text").option("lineSep", "\n"))

    def scan(self, spark: SparkSession, reader: DataFrameReader) -> DataFrame:
        """Load ``paths`` with ``reader``, adding the ``file_uri``, ``block`` and ``file_size`` columns."""
        with listing_in_few_tasks(spark):
            df = reader.load([literal_glob(path) for path in self.paths], **CSV_LOOKUP)
        return df.selectExpr(
            "*",
            "_metadata.file_path AS file_uri",
            "_metadata.file_block_start AS block",
            "_metadata.file_size",
        )


@dataclass(frozen=True)
class CsvFiles:
    """The CSV files of a ``source`` and their header metadata, as returned by :func:`inspect_csv`.

    ``headers`` has one row per non-empty file: its ``file_uri``, ``file_size``, ``header`` names and a ``folded``
    flag, which marks files with multiline fields. ``scanned_headers`` is the subset for files that are not packed.
    ``layouts`` lists the distinct headers, most common first.
    """

    spark: SparkSession
    source: CsvSource
    headers: DataFrame
    scanned_headers: DataFrame
    layouts: Sequence[list[str]]
    folded_files: int

    @property
    def column_names(self) -> list[str]:
        """The distinct column names across all headers."""
        return list(dict.fromkeys(name for layout in self.layouts for name in layout))

    def exist(self) -> bool:
        """Return whether there are any files, including empty ones."""
        return bool(self.layouts) or self.source.has_files(self.spark)

    def by_position(self, min_fields: int = 1) -> DataFrame:
        """Read the data records as ``file_uri``, ``block`` and a ``fields`` array. Empty fields are null.

        The array is as long as the widest header, and at least ``min_fields``. Extra fields are dropped.
        """
        return self._records(min_fields)

    def by_name(
        self, names: Mapping[str, str], null_tokens: Sequence[str] = ()
    ) -> DataFrame:
        """Read ``file_uri`` and a string column per entry in ``names``, which maps header names to output names.

        A column is null for files that lack it, and where its value is one of ``null_tokens``.
        """
        default_layout = self.layouts[0] if self.layouts else []
        positions = [
            F.lit(default_layout.index(name) if name in default_layout else -1)
            for name in names
        ]
        if len(self.layouts) > 1:
            header_positions = F.array(
                *((F.array_position("header", name) - 1).cast("int") for name in names)
            )
            records_df = self._records(facts=[header_positions.alias("places")])
            positions = [
                F.coalesce(F.col("places")[index], position)
                for index, position in enumerate(positions)
            ]
        else:
            records_df = self.by_position()
        fields = [F.get("fields", position) for position in positions]
        if null_tokens:
            fields = [F.when(~field.isin(*null_tokens), field) for field in fields]
        return records_df.select("file_uri", *fields).toDF("file_uri", *names.values())

    def folded_records(self) -> DataFrame:
        """Return the unparsed records of the multiline files; see :func:`csv_records.merge_multiline_records`."""

        def read_paths() -> DataFrame:
            text_df = self._of_files(
                self.source.lines(self.spark), folded=True, join=False
            )
            return self._of_files(csv_records.add_line_numbers(text_df), folded=True)

        def read_packed(lines_df: DataFrame) -> DataFrame:
            return lines_df.filter("folded").select(
                "file_uri", "block", "line_no", "line"
            )

        return csv_records.merge_multiline_records(
            self.source.union(read_paths, read_packed)
        )

    def with_unclosed_quote(self) -> DataFrame:
        """Return the ``file_uri`` of each file that ends inside a quoted field."""
        return self.folded_records().filter("unclosed").select("file_uri").distinct()

    def _records(self, min_fields: int = 1, facts: Sequence[Column] = ()) -> DataFrame:
        """Read records as in :meth:`by_position`, adding the ``facts`` columns derived from each file's ``header``.

        These columns may be null for files with the most common layout.

        Metadata for packed files is never broadcast, since that would collect one row per file on the driver. Their
        lines already include the header, and multiline records, which are shuffled anyway, get it from a sort-merge
        join. Scanned files are looked up only if they differ from the most common layout, so their records are not
        shuffled unless very many files differ.
        """
        num_fields = max([min_fields, *map(len, self.layouts)])
        columns = {f"field_{position}": "string" for position in range(num_fields)}
        reader = (
            self.spark.read.format("csv")
            .schema(schemas.to_ddl(columns))
            .options(header=True, **csv_records.DIALECT)
        )

        def add_metadata(df: DataFrame, headers_df: DataFrame) -> DataFrame:
            return (
                join_file_metadata(
                    df,
                    headers_df.filter(F.col("header") != F.lit(self.layouts[0])),
                    *facts,
                )
                if facts
                else df
            )

        def read_paths() -> DataFrame:
            df = self.source.scan(self.spark, reader).drop("file_size")
            return add_metadata(
                self._of_files(df, folded=False) if self.folded_files else df,
                self.scanned_headers,
            )

        def parse_records(
            df: DataFrame, record: Column, *extra_cols: Column
        ) -> DataFrame:
            row = F.from_csv(record, schemas.to_ddl(columns), csv_records.DIALECT)
            return (
                df.filter(~F.col("is_header"))
                .withColumn("row", row)
                .select("file_uri", "block", "row.*", *extra_cols)
            )

        def read_packed(lines_df: DataFrame) -> DataFrame:
            single_line_df = lines_df.filter(
                ~F.col("folded") & csv_records.has_content(F.col("line"))
            )
            return parse_records(
                single_line_df, csv_records.strip_line_ending(F.col("line")), *facts
            )

        records_df = self.source.union(read_paths, read_packed)
        if self.folded_files:
            multiline_df = parse_records(self.folded_records(), F.col("record"))
            records_df = records_df.unionByName(
                add_metadata(multiline_df, self.headers.hint("merge"))
            )
        return records_df.withColumn("fields", F.array(*columns)).drop(*columns)

    def _of_files(self, rows: DataFrame, folded: bool, join: bool = True) -> DataFrame:
        """Filter ``rows`` to the multiline files if ``folded`` is true, or to the other files if not.

        With ``join=False``, return ``rows`` unchanged when there are too many multiline files for a path filter.
        """
        if self.folded_files <= MAX_FILTERED_FILES:
            is_multiline = F.col("file_uri").isin(self._folded_uris)
            return rows.filter(is_multiline if folded else ~is_multiline)
        if not join:
            return rows
        return join_file_metadata(
            rows, self.headers.filter("folded"), how="semi" if folded else "anti"
        )

    @cached_property
    def _folded_uris(self) -> list[str]:
        return [
            row.file_uri
            for row in self.headers.filter("folded").select("file_uri").collect()
        ]


def join_file_metadata(
    records_df: DataFrame, headers_df: DataFrame, *facts: Column, how: str = "left"
) -> DataFrame:
    """Join records to the per-file ``facts`` columns selected from a subset of :attr:`CsvFiles.headers`."""
    salts = F.explode(
        F.sequence(F.lit(0), F.floor(F.col("file_size") / STRETCH_BYTES))
    ).alias("stretch")
    salted_df = records_df.withColumn(
        "stretch", F.floor(F.col("block") / STRETCH_BYTES)
    )
    return salted_df.join(
        headers_df.select("file_uri", salts, *facts), ["file_uri", "stretch"], how
    ).drop("stretch")


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode the binary ``content`` of CSV ``files``, identified by ``file_uri``, into one row per ``line``.

    Each row has ``block``, ``line_no`` and ``is_header``, plus the file's ``file_size``, ``header`` names and
    ``folded`` (multiline) flag. A file that must be scanned directly, such as one with null content, yields a single
    row with a null line.
    """
    content = F.col("content").cast("string")
    text = F.col("text")
    without_bom = F.when(
        content.startswith("\ufeff"), F.substr(content, F.lit(2))
    ).otherwise(content)
    has_long_header = content.rlike(
        rf"\A\ufeff?+(?:[\x00-\x20]*\n)?+[^\n]{{{MAX_PACKED_HEADER_CHARS + 1}}}"
    )
    text_df = files.withColumn(
        "text",
        F.when(~content.contains(_FROM_CSV_LINE_END) & ~has_long_header, without_bom),
    )
    with_metadata_df = text_df.withColumn("lines", F.split(text, "\n")).withColumns(
        {
            "file_size": F.octet_length("content").cast("bigint"),
            "folded": F.exists("lines", _has_multiline_field),
            "header_no": F.regexp_count(
                F.regexp_extract(text, r"\A[\x00-\x20]*+", 0), F.lit("\n")
            ),
        }
    )
    with_header_df = with_metadata_df.withColumn(
        "header", csv_records.parse_header(F.get("lines", "header_no"))
    )
    return with_header_df.select(
        "*", F.posexplode_outer("lines").alias("line_no", "line")
    ).select(
        *files.drop("content").columns,
        "file_size",
        "header",
        "folded",
        F.lit(0).cast("bigint").alias("block"),
        F.col("line_no").cast("bigint").alias("line_no"),
        "line",
        (F.col("line_no") == F.col("header_no")).alias("is_header"),
    )


def inspect_csv(
    workspace: Workspace, sources: Mapping[str, CsvSource]
) -> dict[str, CsvFiles]:
    """Read the headers of several CSV sources in one job."""
    spark = workspace.spark
    dfs = (
        _read_headers(source, spark).withColumn("group", F.lit(name))
        for name, source in sources.items()
    )
    headers_df, metrics = workspace.materialize_measured(
        reduce(DataFrame.union, dfs), cut=F.count_if("header_is_cut")
    )
    groups = _summarise_headers(headers_df, sources)
    if not metrics["cut"]:
        return groups

    # A column name contains a line break, so the header parsed from the first line is truncated.
    records_df = reduce(
        DataFrame.union,
        (group.folded_records() for group in groups.values() if group.folded_files),
    )
    full_df = records_df.filter("is_header").select(
        "file_uri", csv_records.parse_header(F.col("record")).alias("whole")
    )
    repaired_df = headers_df.join(full_df, "file_uri", "left").withColumn(
        "header", F.coalesce("whole", "header")
    )
    return _summarise_headers(workspace.materialize(repaired_df), sources)


def _summarise_headers(
    df: DataFrame, sources: Mapping[str, CsvSource]
) -> dict[str, CsvFiles]:
    """Collect the layouts that make up each source's schema: one row per distinct header, regardless of file count."""
    counts_df = df.groupBy("group", "header").agg(
        F.count("*").alias("files"), F.count_if("folded").alias("folded")
    )
    layouts = sorted(
        counts_df.collect(), key=lambda layout: (-layout.files, layout.header)
    )
    columns = ["file_uri", "file_size", "header", "folded"]
    return {
        name: CsvFiles(
            df.sparkSession,
            source,
            df.filter(F.col("group") == name).select(columns),
            df.filter((F.col("group") == name) & ~F.col("is_packed")).select(columns),
            [layout.header for layout in layouts if layout.group == name],
            sum(layout.folded for layout in layouts if layout.group == name),
        )
        for name, source in sources.items()
    }


def _read_headers(source: CsvSource, spark: SparkSession) -> DataFrame:
    def read_paths() -> DataFrame:
        return _read_first_lines(source.lines(spark)).withColumn(
            "is_packed", F.lit(False)
        )

    def read_packed(lines_df: DataFrame) -> DataFrame:
        df = lines_df.filter("is_header").select(
            "file_uri", F.col("line").alias("first_line"), "folded", "file_size"
        )
        return df.withColumn("is_packed", F.lit(True))

    files_df = source.union(read_paths, read_packed)
    first_line = F.col("first_line")
    return files_df.filter(csv_records.has_content(first_line)).select(
        "file_uri",
        csv_records.parse_header(first_line).alias("header"),
        "folded",
        "file_size",
        "is_packed",
        csv_records.ends_inside_quotes(first_line).alias("header_is_cut"),
    )


def _read_first_lines(text: DataFrame) -> DataFrame:
    line = F.col("line")
    line_position = F.when(
        (F.col("block") == 0) & csv_records.has_content(line), F.col("line_no")
    )
    # collect_set forces hash aggregation; min_by on a string column alone would sort every line.
    lines_df = text.withColumns(
        {"line": F.col("value"), "line_no": F.monotonically_increasing_id()}
    )
    return lines_df.groupBy("file_uri").agg(
        F.min_by(line, line_position).alias("first_line"),
        F.array_max(F.collect_set(_has_multiline_field(line))).alias("folded"),
        F.max("file_size").alias("file_size"),
    )


def _has_multiline_field(line: Column) -> Column:
    return csv_records.ends_inside_quotes(line) | csv_records.strip_line_ending(
        line
    ).contains("\r")
