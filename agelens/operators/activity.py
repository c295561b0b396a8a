"""User and app activity metrics: usage breakdowns, activity patterns, rolling weekly windows and retention.

Windows and collected sets operate on the aggregated log and hold at most one entry per calendar day or category,
so their size is independent of the number of events per user or app.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    get,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from agelens.functions.calendar import (
    WEEK_DAYS,
    day_count,
    day_mask,
    is_weekend,
    period_index,
    week_start,
)
from agelens.functions.numbers import expand_measure_exprs, sum_or_zero
from agelens.operators.catalogue import Catalogue
from agelens.operators.joins import HotKeys
from agelens.operators.usage_features import MEASURES

TOP_APP_CNT = 5


def _filter_not_null(usage: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this supports predicate pushdown."""
    return usage.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def _totals_per_period(usage: DataFrame) -> DataFrame:
    """Aggregate event count, duration, launches and an active-day bitmask by user, app and calendar period."""
    return usage.groupBy("uid", "appid", period_index("use_date").alias("period")).agg(
        count("*").alias("event_cnt"),
        sum_or_zero("duration").alias("duration_sum"),
        sum_or_zero("times").alias("times_sum"),
        day_mask("use_date").alias("days"),
    )


def top_apps(usage: DataFrame, app_cnt: int = TOP_APP_CNT) -> DataFrame:
    """Return each user's top apps by total duration, breaking ties by ID. Spark also applies the limit pre-shuffle."""
    rank_window = Window.partitionBy("uid").orderBy(desc("duration_sum"), "appid")
    return (
        _totals_per_period(_filter_not_null(usage, "uid", "appid"))
        .groupBy("uid", "appid")
        .agg(
            *expand_measure_exprs(MEASURES, "sum({0}_sum) AS {0}_sum"),
            day_count("days").alias("day_cnt"),
        )
        .select(
            "uid",
            row_number().over(rank_window).alias("app_rank"),
            "appid",
            "duration_sum",
            "times_sum",
            "day_cnt",
        )
        .where(col("app_rank") <= app_cnt)
    )


def category_usage(usage: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Aggregate events, apps, active days, duration, launches and share of user events by user and category."""
    sum_exprs = expand_measure_exprs(
        ("event_cnt", "app_cnt", "duration_sum", "times_sum"), "sum({0}) AS {0}"
    )
    is_first_period = (
        row_number().over(Window.partitionBy("uid", "appid").orderBy("period")) == 1
    )
    period_totals = _totals_per_period(_filter_not_null(usage, "uid")).withColumn(
        "app_cnt", (is_first_period & col("appid").isNotNull()).cast("long")
    )
    return (
        catalogue.once_per_category(period_totals, HotKeys(usage, "appid"))
        .groupBy("uid", "category", "period")
        .agg(bit_or("days").alias("days"), *sum_exprs)
        .repartition("uid")
        .groupBy("uid", "category")
        .agg(day_count("days").alias("day_cnt"), *sum_exprs)
        .withColumn(
            "event_share",
            col("event_cnt") / F.sum("event_cnt").over(Window.partitionBy("uid")),
        )
        .select(
            "uid",
            "category",
            "event_cnt",
            "app_cnt",
            "day_cnt",
            "duration_sum",
            "times_sum",
            "event_share",
        )
    )


def activity_rhythm(usage: DataFrame) -> DataFrame:
    """Compute each user's active and weekend days, longest streak and gap, recency, and weekday/weekend duration."""
    valid_usage = _filter_not_null(usage, "uid", "use_date")
    latest_date = valid_usage.agg(F.max("use_date")).scalar()
    user_window = Window.partitionBy("uid").orderBy("use_date")
    streak_start = F.max(when(~col("pause").eqNullSafe(0), col("use_date"))).over(
        user_window
    )
    weekend = is_weekend("use_date")
    return (
        valid_usage.groupBy("uid", "use_date")
        .agg(F.sum("duration").alias("duration"))
        .withColumn(
            "pause", datediff("use_date", lag("use_date").over(user_window)) - 1
        )
        .withColumn("streak", datediff("use_date", streak_start) + 1)
        .groupBy("uid")
        .agg(
            count("*").cast("int").alias("active_days"),
            count_if(weekend).cast("int").alias("weekend_days"),
            F.max("streak").alias("longest_streak"),
            coalesce(F.max("pause"), lit(0)).alias("longest_pause"),
            datediff(latest_date, F.max("use_date")).alias("days_since_last"),
            sum_or_zero(when(~weekend, col("duration"))).alias("weekday_duration"),
            sum_or_zero(when(weekend, col("duration"))).alias("weekend_duration"),
        )
    )


def _build_visit_and_expiry_events(usage: DataFrame) -> DataFrame:
    """Emit a visit event per user, app and active day, plus an expiry event after a week of inactivity.

    `change` is +1 when the pair enters the seven-day window and -1 when it leaves. Its running sum is an exact
    sliding distinct count, without copying each row into seven windows. `gap` is the days since the previous visit.
    """
    prev_gap = datediff("use_date", get("dates", col("position") - 1))
    next_gap = datediff(get("dates", col("position") + 1), "use_date")
    enters_window, exits_window = (
        days.isNull() | (days >= WEEK_DAYS) for days in (prev_gap, next_gap)
    )
    is_visit = col("is_visit")
    return (
        _filter_not_null(usage, "uid", "appid", "use_date")
        .groupBy("uid", "appid")
        .agg(sort_array(collect_set("use_date")).alias("dates"))
        .select(
            "uid", "appid", "dates", posexplode("dates").alias("position", "use_date")
        )
        .withColumn(
            "is_visit",
            explode(when(exits_window, lit([True, False])).otherwise(lit([True]))),
        )
        .select(
            "uid",
            "appid",
            "is_visit",
            date_add("use_date", when(is_visit, 0).otherwise(WEEK_DAYS)).alias(
                "use_date"
            ),
            when(is_visit, enters_window.cast("int")).otherwise(-1).alias("change"),
            prev_gap.alias("gap"),
        )
    )


def rolling_usage(usage: DataFrame) -> DataFrame:
    """Compute trailing seven-day usage features for each user and active day."""
    events = _filter_not_null(usage, "uid", "use_date").withColumn(
        "is_event", lit(True)
    )
    deltas = (
        _build_visit_and_expiry_events(usage)
        .where(col("change") != 0)
        .select("uid", "use_date", "change")
    )
    cumulative_window = Window.partitionBy("uid").orderBy("day")
    week_window = cumulative_window.rangeBetween(1 - WEEK_DAYS, 0)

    daily_aggs, weekly_aggs = [], []
    for measure in MEASURES:
        count_col = f"{measure}_cnt"
        sum_col = f"{measure}_sum"
        max_col = f"{measure}_max"
        daily_aggs += [
            count(measure).alias(count_col),
            F.sum(col(measure).cast("double")).alias(sum_col),
            F.max(measure).alias(max_col),
        ]
        weekly_aggs += [
            try_divide(
                F.sum(sum_col).over(week_window), F.sum(count_col).over(week_window)
            ).alias(f"{measure}_mean"),
            F.max(max_col).over(week_window).alias(max_col),
        ]
    return (
        events.unionByName(deltas, allowMissingColumns=True)
        .groupBy("uid", unix_date("use_date").alias("day"))
        .agg(
            F.max("is_event").alias("is_active"),
            count("appid").alias("usage_cnt"),
            sum_or_zero("change").alias("change"),
            *daily_aggs,
        )
        .select(
            "uid",
            date_from_unix_date("day").alias("use_date"),
            "is_active",
            F.sum("usage_cnt").over(week_window).alias("usage_cnt"),
            F.sum("change").over(cumulative_window).alias("usage_appid_cnt"),
            count("is_active").over(week_window).alias("usage_date_cnt"),
            *weekly_aggs,
        )
        .where("is_active")
        .drop("is_active")
    )


def daily_audience(usage: DataFrame) -> DataFrame:
    """Compute exact daily, new, returning and trailing seven-day user counts for each app and active day."""
    is_visit = col("is_visit")
    return (
        _build_visit_and_expiry_events(usage)
        .groupBy("appid", "use_date")
        .agg(
            count_if(is_visit).alias("user_cnt"),
            count_if(is_visit & col("gap").isNull()).alias("new_user_cnt"),
            count_if(is_visit & (col("gap") == 1)).alias("returning_user_cnt"),
            F.sum("change").alias("change"),
        )
        .withColumn(
            "week_user_cnt",
            F.sum("change").over(Window.partitionBy("appid").orderBy("use_date")),
        )
        .where(col("user_cnt") > 0)
        .drop("change")
    )


def weekly_retention(usage: DataFrame) -> DataFrame:
    """Compute weekly retention per app, grouping users into cohorts by their first week of use."""
    cohort_size = F.max("active_cnt").over(Window.partitionBy("appid", "first_week"))
    return (
        _filter_not_null(usage, "uid", "appid", "use_date")
        .groupBy("uid", "appid")
        .agg(collect_set(week_start("use_date")).alias("weeks"))
        .select(
            "appid",
            array_min("weeks").alias("first_week"),
            explode("weeks").alias("week"),
        )
        .groupBy("appid", "first_week", "week")
        .agg(count("*").alias("active_cnt"))
        .select(
            "appid",
            "first_week",
            (datediff("week", "first_week") / WEEK_DAYS)
            .cast("int")
            .alias("week_offset"),
            cohort_size.alias("starter_cnt"),
            "active_cnt",
        )
        .withColumn("retention", col("active_cnt") / col("starter_cnt"))
    )


def build_daily_intervals(usage: DataFrame) -> DataFrame:
    """Build a one-day interval for each user and active day, as input to `merge_intervals`."""
    return (
        _filter_not_null(usage, "uid", "use_date")
        .groupBy(
            "uid",
            col("use_date").alias("start_date"),
            col("use_date").alias("end_date"),
        )
        .agg(
            count("*").alias("event_cnt"), sum_or_zero("duration").alias("duration_sum")
        )
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each user's adjacent or overlapping intervals, summing their event counts and durations."""
    user_window = Window.partitionBy("uid").orderBy("start_date", "end_date")
    prev_max_end = F.max("end_date").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = prev_max_end.isNull() | (datediff("start_date", prev_max_end) > 1)
    return (
        intervals.withColumn("beginning", when(is_new_interval, col("start_date")))
        .withColumn("start_date", F.max("beginning").over(user_window))
        .groupBy("uid", "start_date")
        .agg(
            F.max("end_date").alias("end_date"),
            (datediff(F.max("end_date"), "start_date") + 1).alias("day_cnt"),
            F.sum("event_cnt").alias("event_cnt"),
            F.sum("duration_sum").alias("duration_sum"),
        )
    )
