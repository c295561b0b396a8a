"""Data quality checks on the raw inputs, before imputation and categorical encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    least,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

from agelens.functions.numbers import sum_or_zero
from agelens.operators.installs import explode_installs
from agelens.operators.matrix import (
    ENCODED_COLUMNS,
    PROFILE_FEATURES,
    TEST,
    TRAIN,
    filter_cohort,
)

CATEGORICAL_COLUMNS = ("gender", *ENCODED_COLUMNS)


def _aggregate_checks(
    df: DataFrame, checked_cnt: Column, failed_cnts: Mapping[str, Column]
) -> DataFrame:
    """Return one report row per check, summing the per-row checked and failed counts in a single aggregation."""
    results = [
        struct(
            lit(name).alias("check_name"),
            sum_or_zero(checked_cnt).alias("checked_cnt"),
            sum_or_zero(failed_cnt.cast("long")).alias("failed_cnt"),
        )
        for name, failed_cnt in failed_cnts.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _check_unmatched_keys(
    check_name: str, usage: DataFrame, reference: DataFrame, join_key: str
) -> DataFrame:
    key_cnts = _count_row_occurrences(usage.select(join_key)).join(
        reference.selectExpr(join_key, "true AS is_known").distinct(), join_key, "left"
    )
    is_unmatched = col(join_key).isNotNull() & col("is_known").isNull()
    return _aggregate_checks(
        key_cnts, col("copies"), {check_name: when(is_unmatched, col("copies"))}
    )


def check_usage_log(
    usage: DataFrame, app_info: DataFrame, devices: DataFrame
) -> DataFrame:
    """Count null keys, invalid measures, duplicates and unmatched keys in the usage log, and catalogue duplicates."""
    row_cnt = col("copies")
    row_checks = {
        "usage_null_key": when(
            isnull("uid") | isnull("appid") | isnull("use_date"), row_cnt
        ),
        "usage_negative": when(least("duration", "times") < 0, row_cnt),
        "usage_zero_times": when(col("times") == 0, row_cnt),
        "usage_repeated": row_cnt - 1,
    }
    reports = [
        _aggregate_checks(_count_row_occurrences(usage), row_cnt, row_checks),
        _check_unmatched_keys("usage_unknown_app", usage, app_info, "appid"),
        _check_unmatched_keys("usage_unknown_user", usage, devices, "uid"),
        _aggregate_checks(
            _count_row_occurrences(app_info),
            row_cnt,
            {"catalogue_repeated": row_cnt - 1},
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def check_cohorts(cohort: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the users who appear in both cohorts, and the cohort users missing from each of `sources`."""
    user_sources = [cohort.select("uid", col("cohort").alias("source"))]
    user_sources += [
        df.select("uid", lit(name).alias("source")) for name, df in sources.items()
    ]
    users = (
        reduce(DataFrame.unionByName, user_sources)
        .groupBy("uid")
        .agg(
            *[
                bool_or(col("source") == name).alias(name)
                for name in (TRAIN, TEST, *sources)
            ]
        )
        .where(col(TRAIN) | col(TEST))
    )
    coverage_checks = {f"cohort_no_{name}": ~col(name) for name in sources}
    return _aggregate_checks(
        users, lit(1), {"cohort_overlap": col(TRAIN) & col(TEST)} | coverage_checks
    )


def find_misspelt_app_ids(
    usage: DataFrame, installed: DataFrame, app_info: DataFrame
) -> DataFrame:
    """Return app ids that match the catalogue only after trimming and lowercasing, with event and install counts.

    `catalogue_appid` is the suggested correction. If several catalogue ids match, the lowest is used.
    """
    normalized_id = lower(trim("appid")).alias("folded")
    canonical_ids = app_info.groupBy(normalized_id).agg(
        F.min("appid").alias("catalogue_appid")
    )
    return (
        usage.selectExpr("appid", "true AS is_event")
        .union(explode_installs(installed).selectExpr("appid", "false"))
        .groupBy("appid")
        .agg(
            count_if("is_event").alias("event_cnt"),
            count_if(~col("is_event")).alias("install_cnt"),
        )
        .join(app_info, "appid", "left_anti")
        .select("*", normalized_id)
        .join(canonical_ids, "folded")
        .select("appid", "catalogue_appid", "event_cnt", "install_cnt")
    )


def unpivot_profiles(
    profiles: DataFrame, columns: Sequence[str], id_col: str = "cohort"
) -> DataFrame:
    """Unpivot to one row per user and column, keeping `id_col`. Strings go in `text`, other values in `number`."""
    dtypes = dict(profiles.dtypes)
    stack_args = [
        (
            f"'{name}', {name}, NULL"
            if dtypes[name] == "string"
            else f"'{name}', NULL, double({name})"
        )
        for name in columns
    ]
    return profiles.selectExpr(
        id_col,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text, number)",
    )


def summarize_columns(
    cohort: DataFrame, devices: DataFrame, behaviour: DataFrame
) -> DataFrame:
    """Compute null counts, exact distinct counts, and numeric min, max and mean per cohort and profile column."""
    user_cnt, value = col("copies"), col("number")
    is_null = isnull("text") & value.isNull()
    return (
        _count_row_occurrences(
            unpivot_profiles(
                cohort.join(devices, "uid", "left").join(behaviour, "uid", "left"),
                PROFILE_FEATURES,
            )
        )
        .groupBy("cohort", "column_name")
        .agg(
            F.sum(user_cnt).alias("user_cnt"),
            sum_or_zero(when(is_null, user_cnt)).alias("null_cnt"),
            count_if(~is_null).alias("distinct_cnt"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * user_cnt) / F.sum(when(value.isNotNull(), user_cnt))).alias(
                "mean_value"
            ),
        )
    )


def compute_profile_drift(cohort: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute drift between the cohorts for each categorical column.

    Reports the total variation distance and the number of test users whose value was not seen in training.
    """
    train_cnt, test_cnt = col(TRAIN), col(TEST)
    train_share, test_share = (
        try_divide(name, filter_cohort(cohort, name).agg(count("*")).scalar())
        for name in (TRAIN, TEST)
    )
    distance = F.sum("difference") / 2
    return (
        unpivot_profiles(cohort.join(devices, "uid", "left"), CATEGORICAL_COLUMNS)
        .groupBy("column_name", "text", "number")
        .agg(*[count_if(col("cohort") == name).alias(name) for name in (TRAIN, TEST)])
        .withColumn("difference", F.abs(train_share - test_share))
        .groupBy("column_name")
        .agg(
            count_if(train_cnt > 0).alias("train_value_cnt"),
            count_if(test_cnt > 0).alias("test_value_cnt"),
            sum_or_zero(when(train_cnt == 0, test_cnt)).alias("unseen_user_cnt"),
            when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        )
    )
