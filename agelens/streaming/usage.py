"""Streaming jobs over the usage log. Each returns the contents of its store when the stream terminates.

Rows arrive weeks late, and devices with a reset clock report dates years in the past, so no watermark could expire
state without dropping rows. State is therefore kept in Parquet stores shared with the batch merges, not in executor
memory. Each micro-batch is processed as a regular delivery, with its own pre-aggregation and hot key detection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from agelens.operators.audience import STATISTICS
from agelens.operators.catalogue import Catalogue
from agelens.operators.usage_features import USAGE_FEATURES
from agelens.sources.deliveries import get_accepted_rows, get_rejected_lines
from agelens.sources.exports import parse_lines
from agelens.sources.inputs import Inputs
from agelens.sources.schemas import RAW_LINES, USAGE
from agelens.stores.activity import DailyCategoryStore, ActivitySpellStore
from agelens.stores.batch_table import BatchTable
from agelens.stores.features import AudienceStore, UsageFeatureStore
from agelens.stores.usage_log import UsageLogStore
from agelens.streaming.files import run_stream, stream_lines, stream_table
from agelens.workspace import ScratchTable, resolve_result_folder

_USAGE_LOG_TABLE = "user_app_usage"


def _merge_log(
    inputs: Inputs,
    merge: Callable[[str, DataFrame], None],
    store_dir: str,
    interval: str | None,
) -> None:
    """Stream the usage log, passing each micro-batch to a store's `merge` as a separate delivery."""
    run_stream(
        stream_table(inputs.spark, inputs.folder, _USAGE_LOG_TABLE),
        merge,
        store_dir,
        interval,
    )


def stream_user_usage_features(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update per-user usage features from the usage stream."""
    inputs = Inputs(spark, data_dir)
    store_dir = f"{resolve_result_folder(spark, result_dir)}/user_usage_stream"
    store = UsageFeatureStore(spark, store_dir, Catalogue(inputs.app_info))
    _merge_log(inputs, store.merge, store_dir, interval)
    return store.read().select("uid", *USAGE_FEATURES)


def stream_daily_category_usage(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update daily totals per category and age group, correcting past days when late rows arrive."""
    inputs = Inputs(spark, data_dir)
    store_dir = f"{resolve_result_folder(spark, result_dir)}/daily_category_stream"
    store = DailyCategoryStore(
        spark, store_dir, Catalogue(inputs.app_info), inputs.labelled
    )
    _merge_log(inputs, store.merge, store_dir, interval)
    return store.read()


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each user's intervals of consecutive active days; a late row may merge two intervals."""
    store_dir = f"{resolve_result_folder(spark, result_dir)}/activity_spell_stream"
    store = ActivitySpellStore(spark, store_dir)
    _merge_log(Inputs(spark, data_dir), store.merge, store_dir, interval)
    return store.read()


def stream_app_audience_stats(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each app's audience statistics from the usage stream."""
    inputs = Inputs(spark, data_dir)
    store_dir = f"{resolve_result_folder(spark, result_dir)}/app_audience_stream"
    store = AudienceStore(spark, store_dir, inputs.devices)
    _merge_log(inputs, store.merge, store_dir, interval)
    return store.read().select("appid", "event_cnt", *STATISTICS)


def stream_usage_landing(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest raw usage lines into a typed, deduplicated table and quarantine invalid lines."""
    store_dir = f"{resolve_result_folder(spark, result_dir)}/usage_landing_stream"
    store = UsageLogStore(spark, f"{store_dir}/usage_log")
    quarantine = BatchTable(
        spark, f"{store_dir}/quarantine", f"{RAW_LINES.toDDL()}, status string"
    )

    def ingest_batch(batch_name: str, lines: DataFrame) -> None:
        with ScratchTable(
            parse_lines(lines, _USAGE_LOG_TABLE), "parsed-lines"
        ) as parsed:
            quarantine.add(batch_name, lambda: get_rejected_lines(parsed))
            store.merge(batch_name, get_accepted_rows(parsed, _USAGE_LOG_TABLE))

    run_stream(
        stream_lines(spark, data_dir, _USAGE_LOG_TABLE),
        ingest_batch,
        store_dir,
        interval,
    )
    return store.read().select(*USAGE.names)
