"""Multinomial naive Bayes over installed apps. Counts are stored in a DataFrame to scale to any number of apps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, coalesce, col, count, lit, when

from agelens.functions.labels import AGE_GROUPS, count_per_group, array_per_group
from agelens.operators.demographics import app_age_counts
from agelens.operators.installs import explode_installs
from agelens.operators.joins import LongTailJoiner
from agelens.workspace import materialize

# Scores within this tolerance are tied, so floating-point summation order cannot change the predicted label.
TIE_TOLERANCE = 1e-9


def predict_by_app_counts(
    labelled_df: DataFrame, users_df: DataFrame, installed_df: DataFrame
) -> DataFrame:
    """Return each user's known-app count, predicted age group and log score, using Laplace (add-one) smoothing."""
    app_counts_df = materialize(
        app_age_counts(labelled_df, installed_df), "app-age-counts"
    )
    app_cnt, install_cnts = app_counts_df.agg(
        count("*"), array_per_group("coalesce(sum(counts[{0}]), 0)")
    ).first()
    group_sizes = labelled_df.agg(count_per_group()).first()[0]
    if not any(group_sizes):
        raise ValueError("There are no labelled users to learn from")

    user_apps_df = explode_installs(installed_df.join(users_df, "uid", "left_semi"))
    log_counts_df = (
        LongTailJoiner(user_apps_df, "appid", counted_in=explode_installs(installed_df))
        .lookup(app_counts_df, "inner")
        .groupBy("uid")
        .agg(
            count("*").cast("int").alias("known_app_cnt"),
            array_per_group("sum(log1p(counts[{0}]))").alias("log_counts"),
        )
    )
    groups = [group for group in AGE_GROUPS if group_sizes[group]]
    log_scores = [
        math.log(group_sizes[group] / sum(group_sizes))
        + coalesce(col("log_counts")[group], lit(0.0))
        - col("known_app_cnt") * math.log(max(install_cnts[group] + app_cnt, 1))
        for group in groups
    ]
    is_best = [
        col("scores")[index] >= col("log_score") - TIE_TOLERANCE
        for index in range(len(groups))
    ]
    return (
        users_df.join(log_counts_df, "uid", "left")
        .fillna(0, ["known_app_cnt"])
        .withColumn("scores", array(*log_scores))
        .withColumn("log_score", array_max("scores"))
        .select(
            "uid",
            "known_app_cnt",
            coalesce(*map(when, is_best, groups)).alias("label"),
            "log_score",
        )
    )
