"""Jobs that ingest raw deliveries, run data quality checks, and merge new usage data into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from agelens.operators import quality
from agelens.operators.audience import STATISTICS
from agelens.operators.catalogue import Catalogue
from agelens.operators.matrix import union_cohorts
from agelens.operators.usage_features import USAGE_FEATURES
from agelens.sources.deliveries import summarize_line_statuses, load_delivery
from agelens.sources.exports import BLANK
from agelens.sources.inputs import Inputs
from agelens.stores.deliveries import merge_next_delivery
from agelens.stores.features import AudienceStore, UsageFeatureStore, merge_action
from agelens.stores.usage_log import UsageLogStore
from agelens.workspace import resolve_result_folder


def _load_export(
    spark: SparkSession, data_dir: str, result_dir: str | None, export: str
) -> DataFrame:
    lines = Inputs(spark, data_dir).raw_lines([export])
    validated_lines = load_delivery(
        lines, resolve_result_folder(spark, result_dir), [export]
    )[export]
    return validated_lines.where(col("status") != BLANK).drop("file_name", "raw_line")


def load_usage_csv(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Load the usage export into a typed table, quarantine rejects, and return each line's status and values."""
    return _load_export(spark, data_dir, result_dir, "user_app_usage")


def load_profile_csv(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Load the device export deduplicated by user, quarantine rejects, and return each line's status and values."""
    return _load_export(spark, data_dir, result_dir, "user_basic_info")


def load_csv_delivery(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Load all seven exports into typed tables, quarantine rejects, and summarize all lines by status."""
    return summarize_line_statuses(
        load_delivery(
            Inputs(spark, data_dir).raw_lines(),
            resolve_result_folder(spark, result_dir),
        )
    )


def input_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicates, invalid measures and unmatched keys in the inputs."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "basic": inputs.devices,
        "behavior": inputs.behaviour,
        "usage": inputs.usage,
        "list": inputs.installed.where(col("appid").isNotNull()),
    }
    cohort_report = quality.check_cohorts(
        union_cohorts(inputs.labelled, inputs.unlabelled), sources
    )
    return quality.check_usage_log(
        inputs.usage, inputs.app_info, inputs.devices
    ).unionByName(cohort_report)


def misspelt_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List app ids that fail the catalogue lookup only because of case or whitespace, so they can be corrected."""
    inputs = Inputs(spark, data_dir)
    return quality.find_misspelt_app_ids(
        inputs.usage, inputs.installed, inputs.app_info
    )


def profile_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the completeness, cardinality and range of each raw device and behaviour attribute, per cohort."""
    inputs = Inputs(spark, data_dir)
    return quality.summarize_columns(
        union_cohorts(inputs.labelled, inputs.unlabelled),
        inputs.devices,
        inputs.behaviour,
    )


def cohort_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in device and location attributes between the training and test cohorts."""
    inputs = Inputs(spark, data_dir)
    return quality.compute_profile_drift(
        union_cohorts(inputs.labelled, inputs.unlabelled), inputs.devices
    )


def usage_log_merge(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge the usage log and its next delivery into a deduplicated store, and summarize each stored day."""
    store = UsageLogStore(
        spark, f"{resolve_result_folder(spark, result_dir)}/usage_log"
    )
    return store.describe_days(
        merge_next_delivery(store, Inputs(spark, data_dir), delivery)
    )


def user_usage_features_merge(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert the next usage delivery into the stored per-user features, and report each user's merge action."""
    inputs = Inputs(spark, data_dir)
    store_dir = f"{resolve_result_folder(spark, result_dir)}/user_usage_store"
    store = UsageFeatureStore(spark, store_dir, Catalogue(inputs.app_info))
    delivery = merge_next_delivery(store, inputs, delivery)
    return store.read().select("uid", *USAGE_FEATURES, merge_action(delivery))


def app_audience_stats_merge(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert the next usage delivery into the stored per-app statistics, and report each app's merge action."""
    inputs = Inputs(spark, data_dir)
    store = AudienceStore(
        spark,
        f"{resolve_result_folder(spark, result_dir)}/app_audience_store",
        inputs.devices,
    )
    delivery = merge_next_delivery(store, inputs, delivery)
    return store.read().select(
        "appid", "event_cnt", *STATISTICS, merge_action(delivery)
    )
