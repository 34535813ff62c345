"""The serving table, from which applications look up KPIs by date and genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.concurrency import run_concurrently
from tunemill.functions.conditions import present
from tunemill.functions.measures import exact_seconds_per_listener
from tunemill.sources.batch_log import BatchLog
from tunemill.sources.keyed_table import KeyedTable

SERVING_KEY = ("date", "track_genre")
_MONTH_LENGTH = len("yyyy-MM")


def to_serving_items(kpis_df: DataFrame, date_col: str = "created_date") -> DataFrame:
    """Convert KPI rows to the serving table schema. Nulls are preserved, including in key columns."""
    return kpis_df.select(
        F.col(date_col).cast("string").alias("date"),
        "track_genre",
        "listen_count",
        "unique_listeners",
        "total_listening_time",
        exact_seconds_per_listener(),
        F.col("top_3").alias("top_3_songs"),
        "top_5_genres",
    )


def has_serving_key() -> Column:
    """Return a condition that is true when both key columns required to serve an item are present."""
    return present("date", "track_genre")


class ServingTable:
    """Stores served items in ``<path>/items`` and items with an incomplete key in ``<path>/rejects``.

    Each day has at most one item per genre, so items are partitioned by month.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_type: type[KeyedTable] = KeyedTable
    ):
        month = F.coalesce(
            F.nullif(F.substring("date", 1, _MONTH_LENGTH), F.lit("")), F.lit("none")
        )
        self._items = table_type(
            spark, f"{path}/items", schemas.SERVED_KPI_SCHEMA, SERVING_KEY, month=month
        )
        self._rejects = BatchLog(spark, f"{path}/rejects", schemas.SERVED_KPI_SCHEMA)

    def load(self, items_df: DataFrame) -> None:
        """Initialize a new serving table with existing items."""
        self._items.overwrite_partitions(items_df)

    def publish(self, items_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert items, writing those with an incomplete key to the rejects log under ``batch_id``."""
        with self._items.changing(items_df) as (existing_df, updates_df):
            merged_df = self._items.replaced(
                existing_df, updates_df.filter(has_serving_key())
            )
            run_concurrently(
                self._items.spark,
                lambda: self._items.overwrite_partitions(merged_df),
                lambda: self._rejects.write(
                    updates_df.filter(~has_serving_key()), batch_id
                ),
            )

    def read(self) -> DataFrame:
        """Read all served items."""
        return self._items.read()

    def lookup(self, date: str, genre: str | None = None) -> DataFrame:
        """Return the items for ``date``, optionally filtered by ``genre``. Only that month's partition is read."""
        items_df = self._items.read([date[:_MONTH_LENGTH]]).filter(
            F.col("date") == date
        )
        return (
            items_df
            if genre is None
            else items_df.filter(F.col("track_genre") == genre)
        )

    def rejects(self) -> DataFrame:
        """Read the rejected items from all batches."""
        return self._rejects.read()
