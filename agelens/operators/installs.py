"""Explode installed-app lists and derive install counts, rankings, category counts and usage overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    sequence,
    size,
    transform,
    try_divide,
    when,
)

from agelens.functions.app_lists import SEPARATOR, distinct_apps, token_count
from agelens.functions.numbers import build_array
from agelens.operators.catalogue import Catalogue
from agelens.operators.joins import lookup
from agelens.operators.numbering import with_row_number

# A counter per category is fastest, but Spark cannot compile an aggregate with thousands of them.
MAX_CATEGORY_COUNTERS = 96


def count_installed_apps(installed: DataFrame) -> DataFrame:
    """Reduce each app list to its length so that downstream joins do not shuffle long strings."""
    return installed.select("uid", token_count("appid").alias("installed_app_cnt"))


def filter_nonempty_app_lists(installed: DataFrame) -> DataFrame:
    """Keep rows whose app list contains at least one app."""
    return installed.where(col("appid").rlike(f"[^{SEPARATOR}]"))


def explode_installs(installed: DataFrame) -> DataFrame:
    """Explode to one row per user and distinct app. Other columns, such as a previously joined label, are repeated."""
    return installed.withColumn("appid", explode(distinct_apps("appid")))


def rank_by_installs(installed: DataFrame) -> DataFrame:
    """Count installs per app and add `number_sort`, a 1-based rank by descending count with ties broken by app ID."""
    counts = (
        explode_installs(installed)
        .groupBy("appid")
        .agg(count("*").alias("install_cnt"))
    )
    return with_row_number(counts, [desc("install_cnt"), "appid"], "number_sort")


def _count_per_category(category_cnt: int) -> Column:
    """Build an aggregate over one user's apps that returns an array of row counts indexed by `category_code`."""
    if category_cnt <= MAX_CATEGORY_COUNTERS:
        return build_array("count_if(category_code = {0})", category_cnt)
    codes = collect_list("category_code")
    all_codes = sequence(lit(0), lit(category_cnt - 1))
    return transform(
        all_codes, lambda code: size(codes) - size(array_remove(codes, code))
    )


def count_installed_categories(installed: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return each user's app count, uncatalogued app count, per-category counts and top category.

    App lists are aggregated map-side, so only one row per user is shuffled.
    """
    apps = installed.withColumn("appid", explode_outer(distinct_apps("appid")))
    max_cnt = array_max("category_counts")
    users = (
        lookup(apps, catalogue.listings(), "appid")
        .groupBy("uid")
        .agg(
            (count("appid") - count_if(~col("is_primary")))
            .cast("int")
            .alias("app_cnt"),
            (count("appid") - count("category_code"))
            .cast("int")
            .alias("uncatalogued_cnt"),
            _count_per_category(catalogue.category_cnt)
            .cast("array<int>")
            .alias("category_counts"),
        )
        .withColumn(
            "category_code",
            when(max_cnt > 0, array_position("category_counts", max_cnt) - 1).cast(
                "int"
            ),
        )
    )
    return (
        catalogue.with_names(users)
        .drop("category_code")
        .withColumnRenamed("category", "top_category")
    )


def compute_install_usage_overlap(installed: DataFrame, usage: DataFrame) -> DataFrame:
    """For each user in either table, count apps that are installed, used, both, installed only and used only."""
    installed_apps = installed.select(
        "uid",
        explode_outer(distinct_apps("appid")).alias("appid"),
        lit(True).alias("is_listed"),
    )
    used_apps = usage.where(col("uid").isNotNull()).select(
        "uid", "appid", lit(False).alias("is_listed")
    )
    # Rows with a null appid keep their user in the result but are not counted.
    has_appid = col("appid").isNotNull()
    return (
        installed_apps.unionByName(used_apps)
        .groupBy("uid", "appid")
        .agg(
            bool_or("is_listed").alias("is_listed"),
            bool_or(~col("is_listed")).alias("is_used"),
        )
        .groupBy("uid")
        .agg(
            count_if(has_appid & col("is_listed")).alias("installed_cnt"),
            count_if(has_appid & col("is_used")).alias("used_cnt"),
            count_if(has_appid & col("is_listed") & col("is_used")).alias("both_cnt"),
        )
        .withColumns(
            {
                "idle_cnt": col("installed_cnt") - col("both_cnt"),
                "unlisted_cnt": col("used_cnt") - col("both_cnt"),
                "used_share": try_divide("both_cnt", "installed_cnt"),
            }
        )
    )
