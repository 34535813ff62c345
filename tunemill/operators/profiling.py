"""Column statistics: count, mean, sample standard deviation, minimum and maximum."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.schemas import quoted

# Optional frequency weight column: each row is profiled as if it occurred this many times.
WEIGHT = "_weight"

_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def profile(tables: Mapping[str, list[DataFrame]]) -> DataFrame:
    """Return one row of statistics for every numeric and string column of each named table.

    Each table is a list of DataFrames containing different subsets of its columns. With a ``WEIGHT``
    column on each, a join can be profiled from its inputs without being materialised.
    """
    moments = reduce(
        DataFrame.unionByName,
        (
            _moments(df).withColumn("table_name", F.lit(name))
            for name, dfs in tables.items()
            for df in dfs
        ),
    )
    group_cols = ["table_name", "column_name"]
    weighted_count = F.col("values") * F.col(WEIGHT)
    window = Window.partitionBy(*group_cols)
    overall_mean = F.try_divide(
        F.sum(weighted_count * F.col("mean")).over(window),
        F.sum(weighted_count).over(window),
    )
    squared_error = F.sum(
        weighted_count
        * (F.col("variance") + (F.col("mean") - F.col("overall_mean")) ** 2)
    )
    return (
        moments.withColumn("overall_mean", overall_mean)
        .groupBy(*group_cols)
        .agg(
            F.sum(weighted_count).alias("non_null_count"),
            F.max("overall_mean").alias("mean"),
            F.when(
                F.sum(weighted_count) > 1,
                F.sqrt(squared_error / (F.sum(weighted_count) - 1)),
            ).alias("stddev"),
            F.min("least")["text"].alias("min_value"),
            F.max("greatest")["text"].alias("max_value"),
        )
    )


def _moments(df: DataFrame) -> DataFrame:
    """Compute each column's count, mean, variance, minimum and maximum per distinct weight in a single scan.

    Variances are pooled from these afterwards, because sums of squares would lose precision on large IDs.
    """
    dtypes = {
        name: dtype
        for name, dtype in df.dtypes
        if name != WEIGHT and dtype in _NUMERIC_TYPES | {"string"}
    }
    stat_exprs = [
        F.expr(_moments_sql(name, dtype)).withField("column_name", F.lit(name))
        for name, dtype in dtypes.items()
    ]
    column_stats = F.array(*stat_exprs).alias("columns")
    unit_weight = F.lit(1).cast("bigint").alias(WEIGHT)
    if WEIGHT in df.columns:
        # Union an aggregate over zero rows so that every column is reported even if the table is empty.
        summary = (
            df.groupBy(WEIGHT)
            .agg(column_stats)
            .unionByName(df.limit(0).agg(unit_weight, column_stats))
        )
    else:
        summary = df.agg(unit_weight, column_stats)
    return summary.select(WEIGHT, F.inline("columns"))


def _moments_sql(name: str, data_type: str) -> str:
    column = quoted(name)
    numeric_expr = column if data_type in _NUMERIC_TYPES else "double(NULL)"

    def build_extremum_sql(agg_func: str) -> str:
        value = f"{agg_func}({column})"
        sort_key = f"try_cast({agg_func}({numeric_expr}) AS decimal(38, 18))"
        return f"if({value} IS NULL, NULL, named_struct('order', {sort_key}, 'text', string({value})))"

    return (
        f"named_struct('values', count({column}), 'mean', avg({numeric_expr}), 'variance', var_pop({numeric_expr}), "
        f"'least', {build_extremum_sql('min')}, 'greatest', {build_extremum_sql('max')})"
    )
