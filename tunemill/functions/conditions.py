"""Filter predicates and conditional aggregates shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def present(*columns: str) -> Column:
    """Return a predicate that all ``columns`` are non-null. Unlike ``dropna``, it is pushed down to Parquet scans."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, dropping rows where any of them is null."""
    return df.filter(present(*columns)).select(*columns)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``; other rows contribute 0."""
    return F.sum(
        F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(
            0
        )
    )
