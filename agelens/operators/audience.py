"""Per-app usage and user device statistics.

Every aggregate is a count, sum, minimum or maximum, so popular apps are partially aggregated across executors
before the shuffle, and summaries from separate batches can be unioned and merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, min_by, when

from agelens.functions.numbers import duration_per_launch, expand_measure_exprs
from agelens.operators.catalogue import Catalogue
from agelens.operators.joins import HotKeys, lookup, lookup_once
from agelens.operators.usage_features import CATEGORY_FEATURES
from agelens.workspace import materialize

EVENT_MEASURES = ("duration", "duration_average", "times")
DEVICE_MEASURES = (
    "gender",
    "ramcapacity",
    "ramleftration",
    "romcapacity",
    "romleftration",
    "fontsize",
    "os",
)
MEASURES = EVENT_MEASURES + DEVICE_MEASURES
STATISTICS = tuple(
    f"{measure}_{stat}" for measure in MEASURES for stat in ("max", "min", "mean")
)
FIRST_USER_ATTRIBUTES = ("city", "prodname", "color", "ct", "carrier")

# Sorts by date, then user, with nulls last. Unlike a struct, a single numeric key allows hash aggregation.
_FIRST_SEEN_SORT_KEY = (
    "coalesce(unix_date(first_date), 1e10BD) * 1e20BD + coalesce(uid, 1e19BD)"
)


def _event_measures(usage: DataFrame) -> DataFrame:
    """Return the usage log with its three event measures as doubles."""
    return usage.withColumns(
        {
            "duration_average": duration_per_launch(),
            "duration": col("duration").cast("double"),
            "times": col("times").cast("double"),
        }
    )


def _device_measures(devices: DataFrame) -> DataFrame:
    return devices.select(
        "uid", *expand_measure_exprs(DEVICE_MEASURES, "double({0}) AS {0}")
    )


def summarize_audience(
    usage: DataFrame,
    devices: DataFrame,
    extra_aggs: Sequence[Column] = (),
    with_unnamed: bool = False,
) -> DataFrame:
    """Compute each app's event count and the count, sum, minimum and maximum of each measure over its events.

    The log is pre-aggregated by user and app to reduce the shuffle in the device join. `extra_aggs` are evaluated
    over these pairs and can reference `first_date`. `with_unnamed` includes a row for the null `appid`.

    Event measures do not depend on the user, so they are aggregated under a null `uid` for each app. The other
    pairs, which are nearly as numerous as the raw events before the shuffle, carry only a count and a date.
    """
    event_aggs = expand_measure_exprs(
        EVENT_MEASURES,
        "count({0}) AS {0}_cnt",
        "sum({0}) AS {0}_sum",
        "min({0}) AS {0}_min",
        "max({0}) AS {0}_max",
    )
    device_aggs = expand_measure_exprs(
        DEVICE_MEASURES,
        "sum(if({0} IS NULL, 0, event_cnt)) AS {0}_cnt",
        "sum({0} * event_cnt) AS {0}_sum",
        "min({0}) AS {0}_min",
        "max({0}) AS {0}_max",
    )
    is_user_row = col("for_user")
    user_app_pairs = (
        _event_measures(
            usage if with_unnamed else usage.where(col("appid").isNotNull())
        )
        .withColumn("for_user", explode(lit([True, False])))
        .withColumns(
            {name: when(is_user_row, col(name)) for name in ("uid", "use_date")}
        )
        .withColumns({name: when(~is_user_row, col(name)) for name in EVENT_MEASURES})
        .groupBy("uid", "appid")
        .agg(
            count_if(is_user_row).alias("event_cnt"),
            F.min("use_date").alias("first_date"),
            *event_aggs,
        )
    )
    return (
        lookup_once(user_app_pairs, _device_measures(devices), "uid")
        .groupBy("appid")
        .agg(*_summary_merge_exprs(EVENT_MEASURES), *device_aggs, *extra_aggs)
    )


def _summary_merge_exprs(measures: Sequence[str]) -> list[Column]:
    templates = (
        "sum({0}_cnt) AS {0}_cnt",
        "sum({0}_sum) AS {0}_sum",
        "min({0}_min) AS {0}_min",
        "max({0}_max) AS {0}_max",
    )
    return [
        F.sum("event_cnt").alias("event_cnt"),
        *expand_measure_exprs(measures, *templates),
    ]


def merge_audience_summaries(
    summaries: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial summaries into one row per app, including any `extra_aggs`."""
    return summaries.groupBy("appid").agg(*_summary_merge_exprs(MEASURES), *extra_aggs)


def with_means(summaries: DataFrame) -> DataFrame:
    """Add the mean of each measure, averaged over events rather than users."""
    return summaries.select(
        "*", *expand_measure_exprs(MEASURES, "try_divide({0}_sum, {0}_cnt) AS {0}_mean")
    )


def audience_statistics(usage: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each app's event count and the maximum, minimum and mean of each measure."""
    return with_means(summarize_audience(usage, devices)).select(
        "appid", "event_cnt", *STATISTICS
    )


def statistics_and_first_user(usage: DataFrame, devices: DataFrame) -> DataFrame:
    """Materialize the audience statistics with each app's first user (earliest date, then lowest `uid`)."""
    summaries = summarize_audience(
        usage, devices, [min_by("uid", expr(_FIRST_SEEN_SORT_KEY)).alias("uid")]
    )
    return materialize(
        with_means(summaries).select("appid", "uid", *STATISTICS), "app-statistics"
    )


def audience_profiles(
    apps: DataFrame,
    devices: DataFrame,
    catalogue: Catalogue,
    user_categories: DataFrame,
    ranks: DataFrame,
) -> DataFrame:
    """Enrich `statistics_and_first_user` output with each app's category, install rank and first user's attributes.

    `user_categories` holds the two category features per user, and `ranks` holds `number_sort` per app.
    """
    hot_uids = HotKeys(apps, "uid")
    apps = lookup(
        apps, devices.select("uid", *FIRST_USER_ATTRIBUTES), "uid", hot=hot_uids
    )
    apps = lookup(apps, user_categories, "uid", hot=hot_uids)
    return catalogue.with_codes(
        catalogue.with_primary_category(apps.join(ranks, "appid", "left"))
    ).select(
        "appid",
        col("category_code").alias("category"),
        *CATEGORY_FEATURES,
        *FIRST_USER_ATTRIBUTES,
        *STATISTICS,
        "number_sort",
        "app_cate",
    )
