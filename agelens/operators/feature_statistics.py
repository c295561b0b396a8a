"""Feature matrix analysis: summary statistics, ANOVA by age group, correlations and PCA."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, try_divide, var_pop, when

from agelens.functions.labels import AGE_GROUPS
from agelens.operators.linear_algebra import (
    compute_gram_matrix,
    leading_eigenvectors,
    multiply_by_matrix,
)
from agelens.operators.matrix import TRAIN, feature_vector, filter_cohort
from agelens.operators.scaling import (
    Scale,
    unpivot_features,
    fit_scales,
    sample_stddev,
    standardize,
)
from agelens.operators.small_tables import create_small_table

COMPONENT_CNT = 5


def compute_summary_statistics(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation, minimum and maximum per cohort."""
    return (
        unpivot_features(matrix, features, keep=["cohort"])
        .groupBy("cohort", "feature")
        .agg(
            count("*").alias("user_cnt"),
            avg("value").alias("mean_value"),
            sample_stddev("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def compute_age_group_anova(
    labelled_matrix: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Run a one-way ANOVA for each feature across age groups.

    Constant features are detected from their min and max, because rounding error can leave a nonzero sum of squares.
    """
    size = col("size")
    mean = col("mean")
    feature_window = Window.partitionBy("feature")
    ss_between = F.sum(size * F.pow(mean - col("overall_mean"), 2))
    ss_within = F.sum("scatter")
    group_cnt = count("*")
    f_ratio = try_divide(
        ss_between * (F.sum(size) - group_cnt), ss_within * (group_cnt - 1)
    )
    return (
        unpivot_features(labelled_matrix, features, keep=["age_group"])
        .groupBy("feature", "age_group")
        .agg(
            count("*").alias("size"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn(
            "scatter",
            when(col("high") > col("low"), col("variance") * size).otherwise(0.0),
        )
        .withColumn(
            "overall_mean",
            F.sum(size * mean).over(feature_window) / F.sum(size).over(feature_window),
        )
        .groupBy("feature")
        .agg(
            array(
                *[F.max(when(col("age_group") == group, mean)) for group in AGE_GROUPS]
            ).alias("group_means"),
            when(
                F.max("high") > F.min("low"),
                try_divide(ss_between, ss_between + ss_within),
            ).alias("explained_share"),
            f_ratio.alias("f_ratio"),
        )
    )


def _compute_standardized_gram(
    matrix: DataFrame, scales: Mapping[str, Scale]
) -> np.ndarray:
    return compute_gram_matrix(
        standardize(matrix, scales), feature_vector(list(scales)), len(scales)
    )


def compute_correlations(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations, null if either feature is constant. Scans `matrix` twice."""
    names = sorted(features)
    gram = _compute_standardized_gram(matrix, fit_scales(matrix, names))
    norm_products = np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    rows = [
        (
            names[a],
            names[b],
            (
                float(np.clip(gram[a, b] / norm_products[a, b], -1, 1))
                if norm_products[a, b]
                else None
            ),
        )
        for a, b in combinations(range(len(names)), 2)
    ]
    return create_small_table(
        matrix.sparkSession,
        rows,
        "feature_a string, feature_b string, correlation double",
    )


def compute_principal_components(
    matrix: DataFrame, features: Sequence[str], component_cnt: int = COMPONENT_CNT
) -> DataFrame:
    """Fit PCA on the standardized training rows and project every row. Scans `matrix` three times."""
    training = filter_cohort(matrix, TRAIN)
    scales = fit_scales(training, features)
    _, axes = leading_eigenvectors(
        _compute_standardized_gram(training, scales), component_cnt
    )
    projected = standardize(matrix, scales).withColumn(
        "components", multiply_by_matrix(feature_vector(features), axes)
    )
    return projected.select(
        "cohort",
        "uid",
        *[col("components")[n].alias(f"pc{n + 1}") for n in range(component_cnt)],
    )
