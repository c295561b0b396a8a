"""Classification metrics. Scores are derived from the confusion counts, so the predictions are scanned once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
)

from agelens.functions.labels import AGE_GROUPS
from agelens.functions.text import to_category_string


def confusion_counts(predictions_df: DataFrame, by: str) -> DataFrame:
    """Count users per value of `by`, actual `age_group` and `prediction`."""
    return predictions_df.groupBy(by, "age_group", "prediction").agg(
        count("*").alias("user_cnt")
    )


def _compute_group_metrics(predictions_df: DataFrame, by: str) -> DataFrame:
    """Compute counts, F1 and the confusion matrix row (`cells`) per value of `by` and non-empty age group."""
    actual = col("age_group")
    predicted = col("prediction")
    user_cnt = col("user_cnt")
    is_actual = col("group") == actual
    is_predicted = col("group") == predicted

    def count_users_where(condition: Column) -> Column:
        return F.sum(when(condition, user_cnt).otherwise(0))

    return (
        confusion_counts(predictions_df, by)
        .withColumn("group", explode(array_distinct(array(actual, predicted))))
        .groupBy(by, "group")
        .agg(
            count_users_where(is_actual).alias("actual_cnt"),
            count_users_where(is_predicted).alias("predicted_cnt"),
            count_users_where(is_actual & is_predicted).alias("correct_cnt"),
            collect_list(
                when(is_actual, struct(actual * len(AGE_GROUPS) + predicted, user_cnt))
            ).alias("cells"),
        )
        .withColumnsRenamed({"group": "age_group", "actual_cnt": "user_cnt"})
        .where(user_cnt > 0)
        .withColumn("f1", 2 * col("correct_cnt") / (user_cnt + col("predicted_cnt")))
    )


def scores_per_group(predictions_df: DataFrame, by: str) -> DataFrame:
    """Return actual, predicted and correct counts and F1 per `by` value and age group, plus the support-weighted F1."""
    window = Window.partitionBy(by)
    weighted_f1 = F.sum(col("f1") * col("user_cnt")).over(window) / F.sum(
        "user_cnt"
    ).over(window)
    return (
        _compute_group_metrics(predictions_df, by)
        .drop("cells")
        .withColumn("weighted_f1", weighted_f1)
    )


def fold_scores(predictions_df: DataFrame) -> DataFrame:
    """Return the user count, flattened confusion matrix, error rate and weighted F1 for each non-empty fold."""
    cell_indices = sequence(lit(0), lit(len(AGE_GROUPS) ** 2 - 1))
    return (
        _compute_group_metrics(predictions_df, "fold")
        .groupBy("fold")
        .agg(
            F.sum("user_cnt").alias("user_cnt"),
            map_from_entries(flatten(collect_list("cells"))).alias("confusion"),
            (F.sum(col("user_cnt") - col("correct_cnt")) / F.sum("user_cnt")).alias(
                "error_rate"
            ),
            (F.sum(col("f1") * col("user_cnt")) / F.sum("user_cnt")).alias(
                "weighted_f1"
            ),
        )
        .withColumn(
            "confusion",
            transform(cell_indices, lambda i: coalesce(col("confusion")[i], lit(0))),
        )
    )


def weighted_f1_per_fold(predictions_df: DataFrame) -> list[float]:
    return [
        f1
        for _, f1 in sorted(
            fold_scores(predictions_df).select("fold", "weighted_f1").collect()
        )
    ]


def calibration(predictions_df: DataFrame) -> DataFrame:
    """Return the user count, mean predicted probability and observed frequency per age group and probability bin
    of width 0.1. For a well-calibrated model, the mean probability matches the observed frequency.
    """
    return (
        predictions_df.selectExpr(
            "age_group AS label",
            "posexplode(probabilities) AS (age_group, probability)",
        )
        .where("probability > 0")
        .groupBy(
            "age_group", expr("least(int(probability * 10), 9) AS probability_band")
        )
        .agg(
            count("*").alias("user_cnt"),
            avg("probability").alias("mean_probability"),
            expr("avg(int(label = age_group)) AS observed_share"),
        )
    )


def errors_per_segment(
    predictions_df: DataFrame, devices_df: DataFrame, active_users_df: DataFrame
) -> DataFrame:
    """Count all errors and those off by 2+ groups, by age group, gender, carrier and presence in `active_users_df`."""
    abs_error = F.abs(col("prediction") - col("age_group"))
    return (
        predictions_df.select("uid", "age_group", "prediction")
        .join(devices_df, "uid", "left")
        .join(
            active_users_df.select("uid", lit("yes").alias("has_usage")), "uid", "left"
        )
        .select(
            abs_error.alias("miss"),
            *[
                to_category_string(name).alias(name)
                for name in ("age_group", "gender", "carrier")
            ],
            coalesce("has_usage", lit("no")).alias("has_usage"),
        )
        .unpivot("miss", None, "attribute", "segment")
        .groupBy("attribute", "segment")
        .agg(
            count("*").alias("user_cnt"),
            count_if(col("miss") >= 1).alias("wrong_cnt"),
            count_if(col("miss") >= 2).alias("far_cnt"),
        )
        .withColumn("error_rate", col("wrong_cnt") / col("user_cnt"))
    )
