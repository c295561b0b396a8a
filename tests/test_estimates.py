"""Test sketches, user segments and latent factors against exact or dense reference computations."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from agelens.learning.install_graph import compute_latent_factors
from agelens.operators.sketches import estimate_app_reach, find_heavy_hitter_apps
from agelens.plans import users
from tests.comparison import run_reference_query
from tests.tables import spark_table, write_tables


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(
    estimated: pd.DataFrame, exact: pd.DataFrame, estimate_cols: list[str]
):
    """Assert that `estimate_cols` are within 5% or 2 of the exact values. Zeros and other columns must match."""
    key_cols = [name for name in exact.columns if name not in estimate_cols]
    estimated, exact = (
        df.set_index(key_cols).sort_index() for df in (estimated, exact)
    )
    assert list(estimated.index) == list(exact.index)
    assert (
        abs(estimated.values - exact.values)
        <= np.maximum(0.05 * exact.values, 2) * (exact.values > 0)
    ).all()


def test_reach_estimate_is_accurate_when_users_far_exceed_registers(spark):
    usage_df = spark.range(600_000).selectExpr(
        "id DIV 2 AS uid", "'a' AS appid", "DATE'2024-03-01' AS use_date"
    )
    assert estimate_app_reach(usage_df).collect() == [
        ("a", 600_000, approx(300_000, rel=0.03), approx(300_000, rel=0.03))
    ]


def test_heavy_hitters_are_found_regardless_of_row_position(spark):
    app_expr = "CASE WHEN id < 500 THEN 'early' WHEN id >= 49500 THEN 'late' WHEN id % 98 = 0 THEN 'spread' END"
    usage_df = spark.range(0, 50_000, numPartitions=4).selectExpr(
        f"coalesce({app_expr}, string(id)) AS appid"
    )
    assert sorted(find_heavy_hitter_apps(usage_df).collect()) == [
        (name, 500, 50_000) for name in ("early", "late", "spread")
    ]


def squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def converged_kmeans_cost(points, rng):
    centroids = rng.choice(np.unique(points, axis=0), 8, replace=False)
    prev_labels = None
    while not np.array_equal(
        labels := squared_distances(points, centroids).argmin(axis=1), prev_labels
    ):
        centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
        prev_labels = labels
    return squared_distances(points, centroids).min(axis=1).sum()


def test_segments_are_comparable_to_reference_kmeans(spark, data_dir):
    counts = (
        run_reference_query(data_dir, "user_installed_categories")
        .to_pandas()
        .dropna()
        .sort_values("uid")
    )
    shares = np.stack(counts.category_counts / counts.category_counts.map(sum))
    segments = users.user_segments(spark, data_dir).toPandas().sort_values("uid")
    assert list(segments.uid) == list(counts.uid) and set(segments.segment) == set(
        range(8)
    )

    distances = squared_distances(
        shares, pd.DataFrame(shares).groupby(segments.segment.values).mean().to_numpy()
    )
    np.testing.assert_allclose(
        segments.squared_distance,
        distances[range(len(shares)), segments.segment],
        atol=1e-12,
    )
    assert np.mean(distances.argmin(axis=1) == segments.segment) >= 0.95
    if len(shares) >= 1_000:
        rng = np.random.default_rng(0)
        assert segments.squared_distance.sum() <= 1.1 * min(
            converged_kmeans_cost(shares, rng) for _ in range(10)
        )


@pytest.mark.parametrize("mix_cnt", [0, 1, 8])
def test_each_category_distribution_gets_own_segment_when_at_most_k_exist(
    spark, tmp_path, mix_cnt
):
    app_lists = ["app0"] * 300 + [f"app{i}" for i in range(8)]
    catalogue = [(f"app{i}", f"category{i}") for i in range(mix_cnt)]
    segments = users.user_segments(
        spark,
        write_tables(
            tmp_path, user_app_actived=enumerate(app_lists), app_info=catalogue
        ),
    )
    assert segments.select("segment").distinct().count() == mix_cnt
    assert segments.where("squared_distance > 0").isEmpty()


def installs_and_scores(spark, data_dir):
    installs = run_reference_query(data_dir, "installed_apps").to_pandas()
    (user_idx, uids), (app_idx, appids) = (
        pd.factorize(installs[key], sort=True) for key in ("uid", "appid")
    )
    has_app = np.zeros((len(uids), len(appids)), bool)
    has_app[user_idx, app_idx] = True
    factors = {
        (kind, key): vector
        for kind, key, vector in users.user_app_factors(spark, data_dir).collect()
    }
    assert len(factors) == len(uids) + len(appids) and set(
        map(len, factors.values())
    ) == {16}
    return has_app, np.inner(
        [factors["user", str(uid)] for uid in uids],
        [factors["app", app] for app in appids],
    )


def test_factors_beat_popularity_baseline_on_install_recall(spark, sample_dir):
    has_app, scores = installs_and_scores(spark, sample_dir)

    def mean_recall(rankings):
        return np.mean(
            [
                installed[ranking[: installed.sum()]].mean()
                for installed, ranking in zip(has_app, rankings)
            ]
        )

    by_popularity = np.argsort(-has_app.sum(axis=0), kind="stable")
    assert (
        mean_recall(np.argsort(-scores, kind="stable"))
        >= mean_recall([by_popularity] * len(scores)) + 0.03
    )


def test_factors_reconstruct_installs_exactly_with_fewer_apps_than_factors(
    spark, tmp_path
):
    app_lists = ["a#b", "a#b", "b#c##c", "A", None, "#"]
    has_app, scores = installs_and_scores(
        spark, write_tables(tmp_path, user_app_actived=enumerate(app_lists))
    )
    np.testing.assert_allclose(scores, has_app, atol=1e-9)


@pytest.mark.parametrize("power_steps, has_settled", [(1, False), (3, True)])
def test_factor_non_convergence_is_logged(spark, caplog, power_steps, has_settled):
    installed_df = spark_table(
        spark, "user_app_actived", [(uid, f"a#b{uid % 5}") for uid in range(200)]
    )
    compute_latent_factors(installed_df, factor_cnt=2, power_steps=power_steps)
    assert ("not settled" not in caplog.text) == has_settled
