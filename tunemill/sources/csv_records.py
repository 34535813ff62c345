"""The feeds' CSV dialect, and parallel parsing of files with multiline fields.

Spark reads a multiline file in a single task, because a task that starts mid-file cannot know whether it is
inside quotes. Here each block computes its final quote state for both possible start states. A small window
over the blocks then resolves each block's actual start state, and the lines are merged into records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Quotes inside a field are escaped by doubling, and whitespace is preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Return a text scan's ``file_uri``, ``block`` and ``line``, with a ``line_no`` that increases within a block."""
    line_no = F.monotonically_increasing_id().alias("line_no")
    return text_df.select("file_uri", "block", line_no, F.col("value").alias("line"))


def has_content(line: Column) -> Column:
    """Return whether a line contains anything other than whitespace."""
    return line.rlike(r"[^\x00-\x20]")


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a line ends inside a quoted field, assuming it starts a record."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def strip_line_ending(record: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def parse_header(record: Column) -> Column:
    """Parse a header record of any width into an array of unquoted column names."""
    fields = F.regexp_extract_all(
        F.concat(strip_line_ending(record), F.lit(",")), F.lit(f"({_FIELD}),")
    )
    quoted_pattern = r'(?s)\A"(.*)"\z'
    return F.transform(
        fields,
        lambda field: F.when(
            field.rlike(quoted_pattern),
            F.replace(
                F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
            ),
        ).otherwise(field),
    )


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines from :func:`add_line_numbers` into non-blank records.

    The result has ``file_uri``, ``block``, ``record``, ``is_header`` and ``unclosed``. An unterminated quote would
    merge the rest of the file into one value, so those lines are kept as separate records and flagged ``unclosed``.
    """
    line = F.col("line")
    window = (
        Window.partitionBy("file_uri", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    transitions_df = lines_df.repartition("file_uri", "block").withColumns(
        {
            "opens": ends_inside_quotes(line),
            "stays_open": ends_inside_quotes(F.concat(F.lit('"'), line)),
        }
    )
    line_states_df = _with_quote_state(transitions_df, window)

    is_header = (
        (F.col("block") == 0)
        & has_content(line)
        & (F.count_if(has_content(line)).over(window) == 1)
    )
    ends_record = ~F.when(F.col("starts_open"), F.col("open_if_open")).otherwise(
        F.col("open_if_closed")
    )
    record_no = (
        F.col("records_before")
        + F.count_if(ends_record).over(window)
        - ends_record.cast("int")
    )
    record = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))["line"], "\n"
    )
    # Use a sort-merge join: the lines are already sorted by block, so a broadcast would save no work.
    return (
        line_states_df.join(
            _compute_block_start_states(line_states_df).hint("merge"),
            ["file_uri", "block"],
        )
        .withColumns({"record_no": record_no, "is_header": is_header})
        .withColumn("unclosed", F.col("record_no") == F.col("whole_records"))
        .withColumn("lone_line", F.when(F.col("unclosed"), F.col("line_no")))
        .groupBy("file_uri", "record_no", "unclosed", "lone_line")
        .agg(
            F.min("block").alias("block"),
            strip_line_ending(record).alias("record"),
            F.bool_or("is_header").alias("is_header"),
        )
        .filter(has_content(F.col("record")))
        .drop("record_no", "lone_line")
    )


def _with_quote_state(
    transitions_df: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Add the quote state after each row, for both a closed and an open initial state.

    ``opens`` is true if a row ends inside quotes when it starts outside them, and ``stays_open`` if it does so when
    it starts inside. Each row therefore preserves the state, toggles it or resets it to a constant. The state after
    a row is the value of the last reset, inverted once for each toggle since.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggled = F.col("flipped")
    parity_df = transitions_df.withColumn(
        "flipped", F.count_if(opens & ~stays_open).over(running_window) % 2 == 1
    )
    base_state = F.last(
        F.when(opens == stays_open, opens != toggled), ignorenulls=True
    ).over(running_window)
    return parity_df.withColumns(
        {
            "open_if_closed": F.coalesce(base_state, F.lit(False)) != toggled,
            "open_if_open": F.coalesce(base_state, F.lit(True)) != toggled,
        }
    )


def _compute_block_start_states(line_states_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and record offset, and its file's count of complete records."""
    blocks_df = line_states_df.groupBy("file_uri", "block").agg(
        F.max_by("open_if_closed", "line_no").alias("opens"),
        F.max_by("open_if_open", "line_no").alias("stays_open"),
        F.count_if(~F.col("open_if_closed")).alias("records_if_closed"),
        F.count_if(~F.col("open_if_open")).alias("records_if_open"),
    )
    file_window = Window.partitionBy("file_uri").orderBy("block")
    starts_open = F.lag("open_if_closed", 1, False).over(file_window)
    block_states_df = _with_quote_state(blocks_df, file_window).withColumn(
        "starts_open", starts_open
    )
    record_count = F.when(F.col("starts_open"), F.col("records_if_open")).otherwise(
        F.col("records_if_closed")
    )
    record_offset = (F.sum(record_count).over(file_window) - record_count).alias(
        "records_before"
    )
    total_records = (
        F.sum(record_count).over(Window.partitionBy("file_uri")).alias("whole_records")
    )
    return block_states_df.select(
        "file_uri", "block", "starts_open", record_offset, total_records
    )
