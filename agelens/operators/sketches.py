"""Bounded-size sketches for metrics that would shuffle most of the usage log if computed exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from agelens.functions.calendar import week_start
from agelens.operators.catalogue import Catalogue

# HyperLogLog with 2**14 registers: at most 16 kB per sketch, and a standard error under 1%.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

HEAVY_HITTER_SHARE = 0.01
# Maximum number of sketches that one task merges at the two lower levels of the tree aggregation.
SUMMARY_FAN_IN = 128


def _estimate_distinct_count(column: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))


def estimate_app_reach(usage: DataFrame) -> DataFrame:
    """Return each app's exact event count and approximate distinct counts of users and user-days."""
    user_day = when(
        col("uid").isNotNull() & col("use_date").isNotNull(),
        xxhash64("uid", "use_date"),
    )
    return (
        usage.where(col("appid").isNotNull())
        .groupBy("appid")
        .agg(
            count("*").alias("event_cnt"),
            _estimate_distinct_count(col("uid")).alias("user_reach"),
            _estimate_distinct_count(user_day).alias("user_days"),
        )
    )


def build_daily_category_sketches(usage: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Build a HyperLogLog sketch of users per category and day. Sketches can be merged over any date range."""
    valid_usage = usage.where(col("uid").isNotNull() & col("use_date").isNotNull())
    return (
        catalogue.once_per_category(valid_usage)
        .groupBy("category", "use_date")
        .agg(hll_sketch_agg("uid", SKETCH_BITS).alias("users"))
    )


def estimate_weekly_category_reach(daily_sketches: DataFrame) -> DataFrame:
    return daily_sketches.groupBy(
        "category", week_start("use_date").alias("week_start")
    ).agg(
        count("*").cast("int").alias("day_cnt"),
        hll_sketch_estimate(hll_union_agg("users")).alias("user_reach"),
    )


def estimate_duration_quantiles(usage: DataFrame) -> DataFrame:
    """Return the count and approximate `QUANTILES` of each app's non-null durations."""
    estimates = percentile_approx(
        "duration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        usage.where(col("appid").isNotNull() & col("duration").isNotNull())
        .groupBy("appid")
        .agg(
            count("*").alias("value_cnt"),
            *[
                estimates[index].alias(f"duration_{name}")
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def find_heavy_hitter_apps(
    usage: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the apps that account for at least `min_share` of the usage log's rows.

    The first pass builds a fixed-size top-k sketch per partition and merges them by tree aggregation, with no false
    negatives. The second counts only those candidates, so counts are exact and no task needs a counter for every app.
    """
    app_events = usage.where(col("appid").isNotNull())
    # The sketch's relative error is at most 3.5 / `counter_cnt`, and it reports every app with twice that share.
    counter_cnt = math.ceil(8 / min_share)
    sketches = app_events.groupBy(
        floor(spark_partition_id() / SUMMARY_FAN_IN).alias("branch")
    ).agg(expr(f"approx_top_k_accumulate(appid, {counter_cnt}) AS summary"))
    merge_expr = expr(f"approx_top_k_combine(summary, {counter_cnt}) AS summary")
    for branch in (floor(col("branch") / SUMMARY_FAN_IN), lit("root")):
        sketches = sketches.groupBy(branch.alias("branch")).agg(merge_expr)
    top_k = sketches.selectExpr(
        f"inline(approx_top_k_estimate(summary, {counter_cnt}))"
    )
    candidates = [row.item for row in top_k.collect()]
    return (
        app_events.groupBy(
            when(col("appid").isin(candidates), col("appid")).alias("appid")
        )
        .agg(count("*").alias("event_estimate"))
        .agg(
            collect_list(struct("appid", "event_estimate")).alias("candidates"),
            F.sum("event_estimate").alias("total_cnt"),
        )
        .select(inline("candidates"), "total_cnt")
        .where(
            col("appid").isNotNull()
            & (col("event_estimate") / col("total_cnt") >= min_share)
        )
    )
