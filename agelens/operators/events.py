"""Enrich usage events with app and user attributes and aggregates.

Per-user and per-app statistics are aggregated and joined back. A window function would be more concise,
but it would send all rows of the hottest key to a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from agelens.functions.numbers import duration_per_launch
from agelens.operators.audience import STATISTICS, summarize_audience, with_means
from agelens.operators.catalogue import Catalogue
from agelens.operators.joins import HotKeys, lookup, materialize_unless_small
from agelens.operators.usage_features import (
    CATEGORY_FEATURES,
    build_app_and_category_features,
)
from agelens.sources.schemas import DEVICE_COLUMNS, USAGE
from agelens.workspace import materialize


def _with_user_and_categories(
    usage: DataFrame,
    per_user: DataFrame,
    catalogue: Catalogue,
    get_hot_keys: Callable[[str], HotKeys],
) -> DataFrame:
    # The catalogue join fans out rows, so it runs after the user join, which may need a shuffle.
    with_user = lookup(
        usage, per_user, "uid", hot=get_hot_keys("uid"), spread_by=USAGE.names
    )
    return lookup(
        with_user,
        catalogue.with_codes(catalogue.rows),
        "appid",
        hot=get_hot_keys("appid"),
        spread_by=USAGE.names,
    )


def enrich_events(
    usage: DataFrame, catalogue: Catalogue, devices: DataFrame
) -> DataFrame:
    """Add category, duration per launch and device attributes. Events repeat for each matching catalogue row."""
    return _with_user_and_categories(
        usage, devices, catalogue, partial(HotKeys, usage)
    ).select(
        *USAGE.names,
        "category",
        "category_code",
        duration_per_launch().alias("duration_average"),
        *DEVICE_COLUMNS,
    )


def with_user_categories(usage: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add the category code and the user's two category features. Events repeat for each matching catalogue row."""
    user_apps = materialize(
        usage.groupBy("uid", "appid").agg(count("*").alias("event_cnt")), "user-apps"
    )
    per_user = build_app_and_category_features(
        user_apps.where("uid IS NOT NULL"), catalogue
    ).select("uid", *CATEGORY_FEATURES)
    get_hot_keys = partial(HotKeys, user_apps, weight="event_cnt")
    return _with_user_and_categories(
        usage,
        materialize_unless_small(per_user, "user-categories"),
        catalogue,
        get_hot_keys,
    ).select(*USAGE.names, col("category_code").alias("category"), *CATEGORY_FEATURES)


def with_app_statistics(usage: DataFrame, devices: DataFrame) -> DataFrame:
    """Replace each event's measures with the aggregate statistics of its app."""
    summaries = materialize(
        with_means(summarize_audience(usage, devices, with_unnamed=True)),
        "app-statistics",
    )
    per_app = summaries.select("appid", *STATISTICS)
    hot_keys = HotKeys(summaries, "appid", "event_cnt")
    joined = lookup(usage, per_app, "appid", hot=hot_keys, spread_by=USAGE.names)
    return joined.select("uid", "appid", "use_date", *STATISTICS)
