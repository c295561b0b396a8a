"""Aggregate the usage log into eleven features per user.

The log is first aggregated into two narrow summaries, which together scan each measure column once and use
map-side aggregation before the shuffle. No step buffers all of a user's rows or apps in one task, so a
high-volume device does not cause skew. Summaries of separate deliveries can be unioned and merged, which lets
the incremental and streaming jobs avoid rescanning historical rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    max_by,
    try_divide,
    when,
)

from agelens.functions.calendar import day_count, day_mask, period_index
from agelens.functions.numbers import expand_measure_exprs
from agelens.operators.catalogue import Catalogue
from agelens.operators.joins import lookup_once

MEASURES = ("duration", "times")
CATEGORY_FEATURES = ("usage_category_cnt", "usage_most_used_category")
USAGE_FEATURES = (
    "usage_cnt",
    "usage_appid_cnt",
    "usage_date_cnt",
    *[f"{measure}_{stat}" for measure in MEASURES for stat in ("mean", "max", "std")],
    *CATEGORY_FEATURES,
)


def summarize_apps(usage: DataFrame) -> DataFrame:
    """Count events per user and app. Events without an app are counted under a null `appid`."""
    return (
        usage.where("uid IS NOT NULL")
        .groupBy("uid", "appid")
        .agg(count("*").alias("event_cnt"))
    )


def merge_app_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("uid", "appid").agg(F.sum("event_cnt").alias("event_cnt"))


def summarize_periods(usage: DataFrame) -> DataFrame:
    """Aggregate usage per user and calendar period: a bitmask of active days, and each measure's count, sum,
    maximum and scatter (sum of squared deviations)."""
    moments = expand_measure_exprs(
        MEASURES,
        "count({0}) AS {0}_cnt",
        "sum(double({0})) AS {0}_sum",
        "max({0}) AS {0}_max",
        "var_pop({0}) * count({0}) AS {0}_scatter",
    )
    return (
        usage.where("uid IS NOT NULL")
        .groupBy("uid", period_index("use_date").alias("period"))
        .agg(day_mask("use_date").alias("days"), *moments)
    )


def _merge_period_moments(
    summaries: DataFrame, group_keys: Sequence[str], days_agg: Column
) -> DataFrame:
    """Merge each group's partial moments (Chan, Golub and LeVeque), avoiding the catastrophic cancellation of a
    naive sum of squares. A group has one partial aggregate per period and delivery, regardless of event count.
    """
    window = Window.partitionBy(*group_keys)
    pooled_means = {
        f"{measure}_pooled": try_divide(
            F.sum(f"{measure}_sum").over(window), F.sum(f"{measure}_cnt").over(window)
        )
        for measure in MEASURES
    }
    moments = expand_measure_exprs(
        MEASURES,
        "sum({0}_cnt) AS {0}_cnt",
        "sum({0}_sum) AS {0}_sum",
        "max({0}_max) AS {0}_max",
        "sum({0}_scatter + {0}_cnt * pow(try_divide({0}_sum, {0}_cnt) - {0}_pooled, 2)) AS {0}_scatter",
    )
    return (
        summaries.withColumns(pooled_means).groupBy(*group_keys).agg(days_agg, *moments)
    )


def merge_period_summaries(summaries: DataFrame) -> DataFrame:
    return _merge_period_moments(
        summaries, ["uid", "period"], bit_or("days").alias("days")
    )


def build_app_and_category_features(
    app_summary: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Compute each user's event count, distinct app and category counts, and top category from `summarize_apps`.

    When ranking categories, an event counts once per catalogue row of its app. Ties are broken by the lowest code.
    """
    # Count an app with multiple categories only under its primary category.
    is_primary = coalesce("is_primary", col("appid").isNotNull())
    category_code = col("category_code")
    rank_key = col("vote_cnt") * catalogue.category_cnt - category_code
    return (
        lookup_once(app_summary, catalogue.listings(), "appid")
        .groupBy("uid", category_code)
        .agg(
            F.sum(when(is_primary, col("event_cnt")).otherwise(0)).alias("event_cnt"),
            count_if(is_primary).alias("app_cnt"),
            F.sum(col("event_cnt") * col("listing_cnt")).alias("vote_cnt"),
        )
        .groupBy("uid")
        .agg(
            F.sum("event_cnt").alias("usage_cnt"),
            F.sum("app_cnt").alias("usage_appid_cnt"),
            count(category_code).alias("usage_category_cnt"),
            max_by(category_code, rank_key).alias("usage_most_used_category"),
        )
    )


def build_features_from_summaries(
    app_summary: DataFrame, period_summary: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Build the eleven usage features from the two summaries, each of which must have unique keys."""
    stat_exprs = expand_measure_exprs(
        MEASURES,
        "try_divide({0}_sum, {0}_cnt) AS {0}_mean",
        "CASE WHEN {0}_cnt > 1 THEN sqrt({0}_scatter / ({0}_cnt - 1)) END AS {0}_std",
    )
    return (
        _merge_period_moments(
            period_summary, ["uid"], day_count("days").alias("usage_date_cnt")
        )
        .select("*", *stat_exprs)
        .join(build_app_and_category_features(app_summary, catalogue), "uid")
        .select("uid", *USAGE_FEATURES)
    )


def build_usage_features(usage: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Build one feature row per user in the log. Duplicate rows are counted, and all statistics ignore nulls."""
    return build_features_from_summaries(
        summarize_apps(usage), summarize_periods(usage), catalogue
    )


def build_category_features(usage: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Build the two category features for every user in the log, scanning only `uid` and `appid`."""
    features = build_app_and_category_features(summarize_apps(usage), catalogue)
    return features.select("uid", *CATEGORY_FEATURES)
