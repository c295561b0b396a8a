"""Impute missing numeric device attributes with the median for the user's phone model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    spark_partition_id,
    struct,
)

from agelens.operators.joins import lookup_once
from agelens.workspace import materialize

IMPUTED_COLUMNS = (
    "ramcapacity",
    "ramleftration",
    "romcapacity",
    "romleftration",
    "fontsize",
    "os",
)


def compute_lower_medians(df: DataFrame) -> DataFrame:
    """Compute the exact lower `median` of `value` per `group`. Neither input column may be null.

    Values are counted first, and the counts are range-partitioned. Cumulative partition totals locate the one
    containing each group's median, so no task processes more than one range of a group, however large the group.
    """
    counts = materialize(df.groupBy("group", "value").count(), "value-counts")
    ranges = materialize(
        counts.orderBy("group", "value").withColumn("range", spark_partition_id()),
        "value-ranges",
    )
    window = Window.partitionBy("group")
    total = F.sum("count")
    median_ranges = (
        ranges.groupBy("group", "range")
        .agg(total.alias("count"))
        .withColumn(
            "place",
            ceil(total.over(window) / 2)
            - total.over(window.orderBy("range"))
            + col("count"),
        )
        .where("place BETWEEN 1 AND count")
        .drop("count")
    )
    return (
        ranges.join(median_ranges, ["group", "range"])
        .withColumn("reached", total.over(window.orderBy("value")))
        .where("reached >= place")
        .groupBy("group")
        .agg(F.min("value").alias("median"))
    )


def fit_phone_medians(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute attribute medians for `users` per `prodname`. The null `prodname` row holds the global medians."""
    model_and_global_keys = array_distinct(array("prodname", lit(None)))
    values = (
        devices.join(users, "uid", "left_semi")
        .unpivot("prodname", list(IMPUTED_COLUMNS), "attribute", "value")
        .where("value IS NOT NULL")
        .withColumn("prodname", explode(model_and_global_keys))
        .select(struct("prodname", "attribute").alias("group"), "value")
    )
    medians = compute_lower_medians(values).select("group.*", "median")
    return materialize(
        medians.groupBy("prodname")
        .pivot("attribute", list(IMPUTED_COLUMNS))
        .min("median"),
        "medians",
    )


def impute_with_medians(
    cohort: DataFrame, devices: DataFrame, medians: DataFrame
) -> DataFrame:
    """Add device attributes to the cohort, filling nulls with the phone model median, then the global median, then 0.

    `filled_cnt` counts each row's imputed values, and `phone_filled_cnt` those taken from the phone model median.
    """
    global_medians = medians.where("prodname IS NULL").first() or dict.fromkeys(
        IMPUTED_COLUMNS
    )
    users = cohort.join(
        devices.select("uid", "prodname", *IMPUTED_COLUMNS), "uid", "left"
    )
    phone_lookup = medians.select("prodname", struct(*IMPUTED_COLUMNS).alias("typical"))
    phone_medians = col("typical")
    imputed = [
        coalesce(name, phone_medians[name], lit(global_medians[name] or 0.0)).alias(
            name
        )
        for name in IMPUTED_COLUMNS
    ]
    null_cnt = sum(isnull(name).cast("int") for name in IMPUTED_COLUMNS)
    phone_filled_cnt = sum(
        (isnull(name) & phone_medians[name].isNotNull()).cast("int")
        for name in IMPUTED_COLUMNS
    )
    return lookup_once(users, phone_lookup, "prodname").select(
        *cohort.columns,
        *imputed,
        null_cnt.alias("filled_cnt"),
        phone_filled_cnt.alias("phone_filled_cnt"),
    )
