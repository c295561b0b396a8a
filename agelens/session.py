"""Spark session configuration tuned for these jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full prediction run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Allow one sketch per category and day before a task falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # A log of a few megabytes holds millions of rows, so it is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Boosting launches short Python tasks in every iteration, and TCP adds latency to each one.
    "spark.python.unix.domain.socket.enabled": "true",
    # Streaming queries run in a cloned session; avoid recompiling the same generated code there.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set and on the spark-submit master otherwise."""
    builder = SparkSession.builder.appName("agelens").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
