"""Quantile binning: compute edges that split each feature into bins with roughly equal row counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lead,
    lit,
    log2,
    posexplode,
    rint,
    row_number,
    sort_array,
    try_divide,
    when,
)

from agelens.operators.matrix import feature_vector
from agelens.workspace import ScratchTable

# Values that match to this many significant bits share a coarse bucket (the `cell` column) and are ranked in one task.
SIGNIFICANT_BITS = 12


def _round_to_significant_bits(value: Column) -> Column:
    step = F.pow(2, floor(log2(F.abs(value))) - SIGNIFICANT_BITS)
    return coalesce(rint(try_divide(value, step)) * step, lit(0.0))


def _build_coarse_buckets(values_df: DataFrame, max_bins: int) -> DataFrame:
    """Compute each bucket's value range and row count. `is_divided` flags buckets that may span multiple bins."""
    feature_window = Window.partitionBy("feature")
    low = F.min("value").alias("low")
    high = F.max("value").alias("high")
    buckets_df = values_df.groupBy("feature", "cell").agg(
        low, high, count("*").alias("row_cnt")
    )
    running_cnt = F.sum("row_cnt").over(feature_window.orderBy("cell")).cast("double")
    total_cnt = F.sum("row_cnt").over(feature_window)
    has_edge = floor((running_cnt - col("row_cnt")) * max_bins / total_cnt) < floor(
        running_cnt * max_bins / total_cnt
    )
    has_few_buckets = count("*").over(feature_window) <= max_bins
    return buckets_df.withColumn(
        "is_divided", (col("low") < col("high")) & (has_edge | has_few_buckets)
    )


def _build_value_ranges(values_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Build value ranges that each fall within a single bin.

    Buckets flagged `is_divided` (at most `max_bins` per feature) are split into one range per distinct value.
    Every other bucket becomes a single range.
    """
    split_buckets_df = broadcast(
        buckets_df.where("is_divided").select("feature", "cell")
    )
    value_counts_df = (
        values_df.join(split_buckets_df, ["feature", "cell"], "left_semi")
        .groupBy("feature", "cell", col("value").alias("low"))
        .agg(count("*").alias("row_cnt"))
        .withColumn("high", col("low"))
    )
    return (
        buckets_df.where("NOT is_divided")
        .drop("is_divided")
        .unionByName(value_counts_df)
    )


def _edges(ranges_df: DataFrame, max_bins: int) -> list[np.ndarray]:
    feature_window = Window.partitionBy("feature")
    bucket_window = Window.partitionBy("feature", "cell").orderBy("low")
    buckets_df = ranges_df.groupBy("feature", "cell").agg(
        F.sum("row_cnt").alias("rows"), count("row_cnt").alias("values")
    )
    for name in ("rows", "values"):
        offset = F.sum(name).over(feature_window.orderBy("cell")) - col(name)
        buckets_df = buckets_df.withColumns(
            {f"{name}_before": offset, f"all_{name}": F.sum(name).over(feature_window)}
        )

    mid_rank = (
        col("rows_before") + F.sum("row_cnt").over(bucket_window) - col("row_cnt") / 2
    )
    per_value_bin = when(
        col("all_values") <= max_bins,
        col("values_before") + row_number().over(bucket_window),
    )
    bins_df = (
        ranges_df.join(buckets_df, ["feature", "cell"])
        .withColumn(
            "bin_no",
            per_value_bin.otherwise(floor(mid_rank * max_bins / col("all_rows"))),
        )
        .groupBy("feature", "bin_no")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    midpoint = (
        col("high") / 2
        + lead("low", default=float("inf")).over(feature_window.orderBy("bin_no")) / 2
    )
    edges_df = (
        bins_df.withColumn("edge", midpoint)
        .groupBy("feature")
        .agg(sort_array(collect_list("edge")))
    )
    return [np.array(feature_edges) for _, feature_edges in sorted(edges_df.collect())]


def fit_bin_edges(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Return the ascending upper edges of at most `max_bins` bins per feature. The last edge is infinity.

    A feature with at most `max_bins` distinct values gets one bin per value. Ranks are exact, so the edges do not
    depend on row order or partitioning. A bounded set of log-scale buckets provides each bucket's rank offset, and
    only values in buckets that may contain an edge are shuffled and ranked. This scans `df` twice.
    """
    values_df = df.select(
        posexplode(feature_vector(features)).alias("feature", "value")
    )
    values_df = values_df.withColumn("cell", _round_to_significant_bits(col("value")))
    with ScratchTable(
        _build_coarse_buckets(values_df, max_bins), "value-cells"
    ) as buckets_df:
        return _edges(_build_value_ranges(values_df, buckets_df), max_bins)
