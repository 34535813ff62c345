"""Top-k selection, with and without ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.operators.joins import join_on


def top_with_ties(
    df: DataFrame, group_cols: Sequence[str], measure: str, k: int
) -> DataFrame:
    """Return the rows in each group whose ``rank`` by descending ``measure`` is at most ``k``.

    Ties share a rank and leave gaps, so counts of 5, 4, 4, 4 are all in the top three. Spark applies the
    rank limit within each input partition first, so only a group's top candidates are shuffled to one task.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(measure))
    return df.withColumn("rank", F.rank().over(window)).filter(F.col("rank") <= k)


def rank_distinct_values(df: DataFrame, group_col: str, measure: str) -> DataFrame:
    """Compute the ``rank`` of each distinct ``measure`` value per ``group_col`` without sorting the input rows."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(F.desc(measure))
    ) - F.col("count")
    return (
        df.groupBy(group_col, measure)
        .count()
        .select(group_col, measure, (preceding_count + 1).try_cast("int").alias("rank"))
    )


def daily_top_with_many_ties(
    df: DataFrame, date_col: str, measure: str, k: int
) -> DataFrame:
    """Compute :func:`top_with_ties` per ``date_col`` for a measure on which most of a day's rows may tie.

    A window would shuffle all of a day's tied top rows to one task. Instead, the top-ranked values
    (at most ``k`` per calendar day) are broadcast and joined back to the input.
    """
    top_values = rank_distinct_values(df, date_col, measure).filter(F.col("rank") <= k)
    return join_on(
        df, F.broadcast(top_values), [date_col, measure], "inner", null_safe=True
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group with their ``position``. Spark also applies the limit before the shuffle."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= k
    )


def top_k_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows overall, numbered by ``position``, without a global sort."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def collect_ranked_names(name_col: str, k: int) -> Column:
    """Return an aggregate that collects the non-null ``name_col`` values whose ``rank`` is at most ``k``."""
    is_included = (F.col("rank") <= k) & F.col(name_col).isNotNull()
    return F.collect_list(
        F.when(is_included, F.struct("rank", F.col(name_col).alias("name")))
    )


def concat_ranked_names(ranked_names: Column, separator: str) -> Column:
    """Concatenate collected names into one string, ordered by rank and then by code point."""
    return F.array_join(F.sort_array(ranked_names)["name"], separator)
