"""Strict parsing of landed string columns into typed values.

Spark's casts are lenient: they trim, accept ``2025-3-1`` and read ``yes`` as true. Each value is
therefore validated against the landing format first. Invalid values become null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.schemas import Columns, quoted

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign, ignoring the trailing ``.0`` left by exports of nullable integers."""
    return F.when(
        matches(text, r"-?[0-9]+(?:\.0)?"),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return F.when(matches(text, "(?i)true|false"), text.try_cast("boolean"))


def parse_date(text: Column) -> Column:
    """Parse a date from ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``."""
    return F.when(
        _matches_timestamp_pattern(text), F.substring(text, 1, 10).try_cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in the format :func:`parse_date` accepts. The time defaults to midnight."""
    utc_suffix = F.when(F.octet_length(text) == 10, " 00:00:00Z").otherwise("Z")
    return F.when(
        _matches_timestamp_pattern(text),
        F.concat(text, utc_suffix).try_cast("timestamp"),
    )


def is_iso_date(text: Column) -> Column:
    """Return whether ``text`` is a valid date formatted exactly as ``yyyy-MM-dd``."""
    return matches(text, _DATE_PATTERN) & text.try_cast("date").isNotNull()


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as one of the data types used in the feed schemas."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "boolean":
            return parse_boolean(text)
        case "date":
            return parse_date(text)
        case "timestamp":
            return parse_timestamp(text)
    raise ValueError(f"The landing format has no values of type {data_type}")


def parse_columns(df: DataFrame, schema: Columns) -> DataFrame:
    """Parse string columns into the types declared in ``schema``, leaving other columns unchanged."""
    parsed = {
        name: parse_as(F.col(name), schema[name])
        for name, data_type in df.dtypes
        if data_type == "string" and schema.get(name, "string") != "string"
    }
    return df.withColumns(parsed)


def format_as_strings(df: DataFrame) -> DataFrame:
    """Format every column as a string in the landing format. This is the inverse of :func:`parse_columns`."""
    csv_options = f"map('timeZone', 'UTC', 'timestampFormat', '{TIMESTAMP_FORMAT}')"
    string_exprs = (
        (
            f"nullif(to_csv(struct({quoted(name)}), {csv_options}), '')"
            if dtype == "timestamp"
            else f"string({quoted(name)})"
        )
        for name, dtype in df.dtypes
    )
    return df.selectExpr(*string_exprs).toDF(*df.columns)


def _matches_timestamp_pattern(text: Column) -> Column:
    return matches(text, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?")
