"""Iterative models on the bipartite graph of users and installed apps: label propagation and latent factors.

Both propagate vectors from apps to users and back. Each direction uses map-side aggregation before its shuffle,
so a very popular app never collects all of its users' vectors in one task, as it would in ALS. The app vectors
are materialized after every iteration, which keeps the query plan short and recovery from executor loss cheap.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from agelens.functions.labels import (
    AGE_GROUPS,
    count_per_group,
    array_per_group,
    sum_over_groups,
)
from agelens.functions.numbers import build_array
from agelens.operators.demographics import app_age_counts
from agelens.operators.installs import filter_nonempty_app_lists, explode_installs
from agelens.operators.joins import LongTailJoiner
from agelens.operators.linear_algebra import (
    compute_gram_matrix,
    leading_eigenvectors,
    multiply_by_matrix,
)
from agelens.operators.small_tables import create_small_table
from agelens.workspace import materialize

log = logging.getLogger(__name__)

PROPAGATION_STEPS = 10

FACTOR_CNT = 16
# Oversampling by a few dimensions makes the leading components converge in fewer iterations.
OVERSAMPLING_CNT = 8
POWER_ITERATIONS = 3
FACTOR_SEED = 1030

# The factors have converged if the last iteration increases the explained sum of squares by at most this fraction.
CONVERGENCE_TOLERANCE = 0.05


class _Graph:
    def __init__(self, app_lists_df: DataFrame, dim: int):
        self._lists, self._width = app_lists_df, dim
        self._edges = LongTailJoiner(explode_installs(app_lists_df), "appid")

    def to_users(self, apps_df: DataFrame, agg_func: str) -> DataFrame:
        """Aggregate each user's app vectors element-wise with `agg_func`, either 'sum' or 'avg'."""
        edges_df = self._edges.lookup(apps_df)
        return edges_df.groupBy("uid").agg(
            build_array(agg_func + "(vector[{0}])", self._width).alias("vector")
        )

    def to_apps(
        self, users_df: DataFrame, offsets_df: DataFrame | None = None
    ) -> DataFrame:
        """Sum each app's user vectors element-wise, adding its vector from `offsets_df` if provided."""
        edges_df = explode_installs(self._lists.join(users_df, "uid")).select(
            "appid", "vector"
        )
        if offsets_df is not None:
            edges_df = edges_df.unionByName(offsets_df)
        return edges_df.groupBy("appid").agg(
            build_array("sum(vector[{0}])", self._width).alias("vector")
        )


def propagate_labels(
    labelled_df: DataFrame, installed_df: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Return a score and its lift over the prior for each age group and unlabelled user with apps.

    Each iteration sets every app's scores to the mean over its users, then every unlabelled user's scores to the
    mean over their apps. Labelled users are fixed, so their contribution to each app is computed before the loop.
    The result is empty if no labelled user has apps.
    """
    group_sizes = (
        labelled_df.join(filter_nonempty_app_lists(installed_df), "uid", "left_semi")
        .agg(count_per_group())
        .first()[0]
    )
    if not sum(group_sizes):
        return create_small_table(
            labelled_df.sparkSession,
            [],
            "uid long, age_group int, score double, lift double",
        )
    priors = lit([size / sum(group_sizes) for size in group_sizes])
    label_counts_df = app_age_counts(labelled_df, installed_df).select(
        "appid", col("counts").cast("array<double>")
    )
    label_counts_df = materialize(
        label_counts_df.toDF("appid", "vector"), "app-age-counts"
    )
    app_lists_df = materialize(
        filter_nonempty_app_lists(installed_df).join(labelled_df, "uid", "left_anti"),
        "unlabelled-lists",
    )

    graph = _Graph(app_lists_df, len(AGE_GROUPS))
    # Each user's scores sum to 1, so an app's total across all groups equals its user count.
    mean_scores = array_per_group("vector[{0}] / user_cnt").alias("vector")
    users_df = app_lists_df.select("uid", priors.alias("vector"))
    for _ in range(steps):
        app_sums_df = graph.to_apps(users_df, label_counts_df).withColumn(
            "user_cnt", sum_over_groups("vector")
        )
        users_df = graph.to_users(
            materialize(app_sums_df.select("appid", mean_scores), "app-scores"), "avg"
        )

    prior = priors[col("age_group")]
    scores_df = users_df.select(
        "uid", posexplode("vector").alias("age_group", "score")
    ).where(prior > 0)
    return scores_df.withColumn("lift", col("score") / prior)


def _compute_orthonormalizer(
    apps_df: DataFrame, dim: int, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix mapping app vectors to their top `rank` orthonormal components, and the singular values."""
    eigvals, eigvecs = leading_eigenvectors(
        compute_gram_matrix(apps_df, col("vector"), dim), rank
    )
    # Zero out components that are only floating-point noise, e.g. when there are fewer apps than factors.
    is_nonzero = eigvals > eigvals[0] * 1e-12
    return eigvecs / np.sqrt(np.where(is_nonzero, eigvals, np.inf)), np.sqrt(
        np.where(is_nonzero, eigvals, 0)
    )


def compute_latent_factors(
    installed_df: DataFrame,
    factor_cnt: int = FACTOR_CNT,
    seed: int = FACTOR_SEED,
    power_steps: int = POWER_ITERATIONS,
) -> DataFrame:
    """Compute user and app factors whose dot products approximate the install matrix.

    This is a truncated SVD of the binary install matrix by randomized subspace iteration (Halko, Martinsson and
    Tropp, 2011). A user's vector is the sum of their apps' vectors, so new users need no refit. Logs a warning
    if the factors have not converged after `power_steps` iterations.
    """
    app_lists_df = filter_nonempty_app_lists(installed_df)
    dim = factor_cnt + OVERSAMPLING_CNT
    graph = _Graph(app_lists_df, dim)
    random_vector = build_array(f"xxhash64({seed}, {{0}}, uid) / pow(2, 63)", dim)
    users_df = app_lists_df.select("uid", random_vector.alias("vector"))
    explained = 0.0
    for step in range(power_steps + 1):
        app_sums_df = materialize(graph.to_apps(users_df), "app-factors")
        projection, singular_values = _compute_orthonormalizer(
            app_sums_df, dim, dim if step < power_steps else factor_cnt
        )
        projected_vector = multiply_by_matrix(col("vector"), projection)
        users_df = graph.to_users(app_sums_df, "sum").withColumn(
            "vector", projected_vector
        )
        previous_explained = explained
        explained = singular_values[:factor_cnt].sum()
    if explained > previous_explained * (1 + CONVERGENCE_TOLERANCE):
        log.warning("The factors have not settled in %d steps", power_steps)

    return (
        users_df.select(lit("user"), col("uid").cast("string"), "vector")
        .union(app_sums_df.select(lit("app"), "appid", projected_vector))
        .toDF("kind", "entity_id", "factors")
    )
