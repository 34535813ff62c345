"""Spark session setup with the settings the jobs are tuned for."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results never depend on these settings; they only affect performance and how timestamps are displayed.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, tasks are small and share a heap: use small memory pages and splits, and a throughput-oriented GC.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(os.cpu_count()),
    "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages",
}

# Landed files are intentionally read by column position and aligned afterwards. This logger would warn on every file.
CSV_HEADER_LOGGER = "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker"


def build_session(
    app_name: str = "tunemill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        CSV_HEADER_LOGGER, "ERROR"
    )
    return spark
