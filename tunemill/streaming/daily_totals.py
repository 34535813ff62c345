"""Running totals per sign-up day, partitioned so that each batch reads only the affected days."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.sources.batch_log import RunningTotals

# A batch writes a file per affected partition and can span many sign-up days, so group days to avoid small files.
# Use 1 if batches are large enough to fill a file per day.
DAYS_PER_PARTITION = 7

_NULL_DAY_SENTINEL = -(2**31)


def epoch_day() -> Column:
    """Return ``created_date`` as days since the Unix epoch, mapping null to a sentinel value."""
    return F.coalesce(F.unix_date("created_date"), F.lit(_NULL_DAY_SENTINEL))


class DailyTotals:
    """:class:`RunningTotals` partitioned by ``created_date`` range. ``days_per_partition`` must never change."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Columns,
        merge_fn: Callable[[DataFrame], DataFrame],
        days_per_partition: int,
    ):
        self._days_per_partition = days_per_partition
        self._totals = RunningTotals(
            spark,
            path,
            schema,
            merge_fn,
            span=F.floor(epoch_day() / days_per_partition),
        )

    def add(self, df: DataFrame, batch_id: int) -> list[int]:
        """Add one batch to the totals and return its distinct :func:`epoch_day` values."""
        return self._totals.add(df, batch_id, days=F.collect_set(epoch_day()))["days"]

    def parts(self, days: Collection[int] | None = None) -> DataFrame:
        """Return the unmerged partial aggregates for the given epoch ``days`` (default: all)."""
        if days is None:
            return self._totals.parts()
        return self._totals.parts(
            {day // self._days_per_partition for day in days}
        ).filter(build_day_filter(days))


def build_day_filter(days: Collection[int]) -> Column:
    """Build a ``created_date`` filter for the given epoch ``days`` that can be pushed down to Parquet scans."""
    dates_sql = (
        ", ".join(
            f"date_from_unix_date({day})" for day in days if day != _NULL_DAY_SENTINEL
        )
        or "NULL"
    )
    return F.expr(
        f"created_date IN ({dates_sql}) OR (created_date IS NULL AND {_NULL_DAY_SENTINEL in days})"
    )
