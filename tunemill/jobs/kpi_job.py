"""KPI job: compute KPIs and upsert them into the serving table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.concurrency import run_concurrently
from tunemill.functions.parsing import parse_columns
from tunemill.jobs.ingest import SNAPSHOT_RUN_TIME, batch_id
from tunemill.operators.kpis import (
    SIGNUP_DAY,
    PREAGGREGATE_COLUMNS,
    Period,
    genre_kpis,
    preaggregate_rows,
)
from tunemill.plans.kpis import daily_genre_kpis
from tunemill.sources.catalog import register_table, table_name_for
from tunemill.sources.filesystem import StoragePath
from tunemill.sources.serving import (
    SERVING_KEY,
    ServingTable,
    has_serving_key,
    to_serving_items,
)
from tunemill.sources.tables import read_table, table_path
from tunemill.sources.workspace import Workspace


def run_kpi_job(
    spark: SparkSession,
    source_table: str,
    serving: ServingTable,
    run_time: datetime,
    period: Period = SIGNUP_DAY,
) -> None:
    """Compute and publish KPIs for the enriched plays in ``source_table``."""
    publish_kpis(spark.table(source_table), serving, run_time, period)


def publish_kpis(
    plays_df: DataFrame,
    serving: ServingTable,
    run_time: datetime,
    period: Period = SIGNUP_DAY,
) -> None:
    """Compute and publish KPIs for enriched plays. Input columns may be unparsed strings."""
    typed_df = parse_columns(
        plays_df.select(*PREAGGREGATE_COLUMNS, period.source),
        schemas.ENRICHED_PLAY_SCHEMA,
    )
    serving.publish(
        to_serving_items(
            genre_kpis(preaggregate_rows(typed_df, period), period), period.name
        ),
        int(batch_id(run_time)),
    )


def publish_with_change_log(
    serving: ServingTable, items_df: DataFrame, run_time: datetime, workspace: Workspace
) -> DataFrame:
    """Publish ``items_df`` and return a change log marking each key as inserted, replaced, kept or rejected."""

    def select_listen_counts(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *SERVING_KEY,
            F.col("listen_count").alias(f"{side}_listen_count"),
            F.lit(True).alias(side),
        )

    before_df = workspace.materialize(select_listen_counts(serving.read(), "old"))
    serving.publish(items_df, int(batch_id(run_time)))
    action = (
        F.when(~has_serving_key(), "rejected")
        .when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        before_df.join(select_listen_counts(items_df, "new"), list(SERVING_KEY), "full")
        .join(select_listen_counts(serving.read(), "served"), list(SERVING_KEY), "left")
        .select(
            *SERVING_KEY,
            action.alias("action"),
            "old_listen_count",
            "new_listen_count",
            "served_listen_count",
        )
    )


def restored_serving_table(
    workspace: Workspace, data_dir: str, name: str = "serving"
) -> ServingTable:
    """Restore the ``kpi_store`` snapshot as a serving table in ``workspace``."""
    serving = ServingTable(workspace.spark, workspace.path(name))
    serving.load(read_table(workspace.spark, data_dir, "kpi_store"))
    return serving


def serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving items for the production KPIs without writing them."""
    return to_serving_items(daily_genre_kpis(spark, data_dir)).filter(has_serving_key())


def catalog_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``staged_plays`` in the catalog, run the KPI job on it, and return the updated serving snapshot."""
    serving = restored_serving_table(Workspace(spark, "kpi-job"), data_dir)
    location = StoragePath(spark, table_path(data_dir, "staged_plays")).qualified()
    table_name = table_name_for("staged_plays", location)
    register_table(spark, table_name, location, "parquet")
    run_kpi_job(spark, table_name, serving, SNAPSHOT_RUN_TIME)
    return serving.read()


def kpi_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed production KPIs into the serving snapshot and return the per-key change log."""
    workspace = Workspace(spark, "kpi-changes")
    serving, items_df = run_concurrently(
        spark,
        lambda: restored_serving_table(workspace, data_dir),
        lambda: workspace.materialize(
            to_serving_items(daily_genre_kpis(spark, data_dir))
        ),
    )
    return publish_with_change_log(serving, items_df, SNAPSHOT_RUN_TIME, workspace)
