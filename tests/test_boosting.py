"""Tests for the boosted fold models, using synthetic users whose age group depends on two of four features."""

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, when
from pytest import approx

from agelens.learning import boosting
from agelens.learning.binning import fit_bin_edges
from agelens.learning.boosting import BoostingSettings, fit_boosted_folds
from agelens.learning.fold_models import FoldModels
from agelens.learning.trees import (
    MAX_HISTOGRAM_ROWS,
    FIXED_POINT_SCALE,
    BinLayout,
    add_scores,
    softmax,
)
from agelens.workspace import materialize
from tests.comparison import assert_same_rows

FEATURES = ("smooth", "steps", "noise", "fixed")
GROUPS = np.array([0, 2, 5])
SETTINGS = BoostingSettings(
    round_limit=200, patience=12, max_leaves=6, max_depth=3, min_leaf_rows=40
)


@pytest.fixture(scope="module")
def users(spark):
    rng, size = np.random.default_rng(0), 3_000
    continuous = rng.lognormal(size=size)
    discrete = rng.integers(-2, 3, size)
    labels = np.where(
        rng.random(size) < 0.15,
        rng.integers(3, size=size),
        1 * (continuous > 1.3) + (discrete > 0),
    )
    columns = {
        "uid": np.arange(size),
        "fold": np.arange(size) % 2,
        "age_group": GROUPS[labels].astype(np.int32),
    }
    feature_columns = dict(
        zip(FEATURES, [continuous, discrete, rng.normal(size=size), np.full(size, 7.0)])
    )
    return materialize(
        spark.createDataFrame(pa.table(columns | feature_columns)), "users"
    )


@pytest.fixture(scope="module")
def models(users):
    return fit_boosted_folds(users, FEATURES, 2, SETTINGS)


def to_training_arrays(users):
    pdf = users.toPandas()
    return np.ascontiguousarray(pdf[list(FEATURES)], float), np.searchsorted(
        GROUPS, pdf.age_group
    )


def assert_same_models(actual: FoldModels, expected: FoldModels):
    for actual_fold, expected_fold in zip(actual.folds, expected.folds, strict=True):
        assert actual_fold.wrong_cnts == expected_fold.wrong_cnts
        np.testing.assert_equal(
            list(map(vars, actual_fold.trees)), list(map(vars, expected_fold.trees))
        )


def test_held_out_accuracy_approaches_label_noise_ceiling(models):
    assert models.accuracy > 0.88


def test_trees_respect_leaf_and_depth_limits(users, models):
    for fold, model in enumerate(models.folds):
        rows, _ = to_training_arrays(users.where(col("fold") != fold))
        for tree in model.trees:
            leaves, row_cnts = np.unique(tree.leaves_of(rows), return_counts=True)
            assert (
                len(leaves) == tree.leaf_cnt <= 6
                and tree.depth <= 3
                and row_cnts.min() >= 40
            )


def test_error_curve_matches_held_out_errors_and_ends_at_early_stopping(users, models):
    for fold, model in enumerate(models.folds):
        rows, labels = to_training_arrays(users.where(col("fold") == fold))
        staged_margins = [
            add_scores(model.prior, rows, model.trees[: n + 1])
            for n in range(model.best_round)
        ]
        assert [
            np.sum(margins.argmax(axis=1) != labels) for margins in staged_margins
        ] == model.wrong_cnts[: model.best_round]
        assert (
            model.best_round
            == np.argmin(model.wrong_cnts) + 1
            == len(model.wrong_cnts) - SETTINGS.patience
        )


def test_leaf_scores_are_newton_steps_given_previous_trees(users):
    settings = replace(SETTINGS, round_limit=12, feature_fraction=0.5, l1=0, l2=0)
    model = fit_boosted_folds(users, FEATURES, 2, settings).folds[0]
    rows, labels = to_training_arrays(users.where("fold = 1"))
    assert len(model.trees) > 1
    for tree_idx, tree in enumerate(model.trees):
        probs = softmax(
            add_scores(
                np.tile(model.prior, (len(rows), 1)), rows, model.trees[:tree_idx]
            )
        ).T
        residuals = np.eye(3)[labels] - probs
        hessians = probs * (1 - probs)
        leaves = tree.leaves_of(rows)
        for leaf in np.unique(leaves):
            step = (
                residuals[leaves == leaf].sum(axis=0)
                / hessians[leaves == leaf].sum(axis=0)
                * 2
                / 3
            )
            assert tree.scores[leaf] == approx(0.1 * step, rel=0.005, abs=0.0005)


@pytest.mark.parametrize("seed", range(4))
def test_each_stump_uses_optimal_split_on_residuals(spark, seed):
    rng = np.random.default_rng(seed)
    rows = rng.integers(200, size=(4_000, 2)).astype(float)
    clean_labels = 1 * (rows[:, 0] >= 77) + (rows[:, 1] >= 141)
    labels = np.where(
        rng.random(4_000) < 0.3, rng.integers(3, size=4_000), clean_labels
    )
    columns = {
        "fold": np.arange(4_000) % 2,
        "age_group": labels.astype(np.int32),
        "x": rows[:, 0],
        "y": rows[:, 1],
    }
    settings = BoostingSettings(
        learning_rate=0.8,
        round_limit=6,
        max_leaves=2,
        feature_fraction=1,
        l2=0,
        seed=seed,
    )
    model = fit_boosted_folds(
        spark.createDataFrame(pa.table(columns)), ["x", "y"], 2, settings
    ).folds[0]

    rows, labels = np.ascontiguousarray(rows[1::2]), labels[1::2]
    for tree_idx, stump in enumerate(model.trees[:2]):
        margins = add_scores(
            np.tile(model.prior, (len(rows), 1)), rows, model.trees[:tree_idx]
        )
        residuals = np.eye(3)[labels] - softmax(margins).T
        errors = {
            (feature, threshold): sum(
                residuals[mask].var(axis=0).sum() * mask.sum()
                for mask in (column < threshold, column > threshold)
            )
            for feature, column in enumerate(rows.T)
            for threshold in np.arange(199) + 0.5
        }
        assert (stump.feature[0], stump.threshold[0]) == min(errors, key=errors.get)
    assert {stump.feature[0] for stump in model.trees[:2]} == {0, 1}


def test_each_internal_node_maximizes_split_gain(users):
    settings = replace(
        SETTINGS, round_limit=1, max_leaves=8, max_bins=3_000, feature_fraction=1, l2=0
    )
    (tree,) = fit_boosted_folds(users, FEATURES, 2, settings).folds[0].trees
    rows, labels = to_training_arrays(users.where("fold = 1"))
    visited = np.array(list(tree.descend(rows)))
    internal_nodes = np.flatnonzero(tree.gain)
    assert len(internal_nodes) > 3
    for node in internal_nodes:
        in_node = (visited == node).any(axis=0)
        best_gain = 0
        centred = np.eye(3)[labels[in_node]] - np.eye(3)[labels[in_node]].mean(axis=0)
        sizes = np.arange(1, in_node.sum())
        for column in rows[in_node].T:
            gains = (centred[column.argsort()].cumsum(axis=0)[:-1] ** 2).sum(axis=1) * (
                1 / sizes + 1 / sizes[::-1]
            )
            is_valid_split = (np.diff(np.sort(column)) > 0) & (
                np.minimum(sizes, sizes[::-1]) >= 40
            )
            best_gain = gains[is_valid_split].max(initial=best_gain)
        assert tree.gain[node] == approx(best_gain, rel=1e-3)


def test_models_do_not_depend_on_partitions_batches_checkpoints_or_cache(
    spark, users, models, configure, monkeypatch
):
    def clear_cache_and_sum(*args, sum_per_key=boosting.sum_per_key):
        spark.catalog.clearCache()
        return sum_per_key(*args)

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 150)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 7)
    monkeypatch.setattr(boosting, "sum_per_key", clear_cache_and_sum)
    assert_same_models(
        fit_boosted_folds(users.orderBy("noise"), FEATURES, 2, SETTINGS, task_cnt=9),
        models,
    )


def test_each_tree_is_applied_to_each_row_once(spark, users, monkeypatch):
    evaluation_cnt = spark.sparkContext.accumulator(0)

    def count_and_add_scores(margins, rows, trees):
        evaluation_cnt.add(len(rows) * len(trees))
        return add_scores(margins, rows, trees)

    monkeypatch.setattr(boosting, "add_scores", count_and_add_scores)
    fit_boosted_folds(users, FEATURES, 2, replace(SETTINGS, round_limit=3), task_cnt=4)
    assert evaluation_cnt.value == 2 * 3 * users.count()


def test_evicted_blocks_are_recomputed_from_last_checkpoint(spark, users, monkeypatch):
    def evict_blocks_and_sum(blocks, *args, sum_per_key=boosting.sum_per_key):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd_id, True
            )
        return sum_per_key(blocks, *args)

    settings = replace(SETTINGS, round_limit=5)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "sum_per_key", evict_blocks_and_sum)
    assert_same_models(
        *(
            fit_boosted_folds(users, FEATURES, 2, settings, task_cnt)
            for task_cnt in (4, 1)
        )
    )


def test_histograms_are_exact_at_max_row_count_and_gradient():
    class_gradients = np.array(
        [-FIXED_POINT_SCALE, FIXED_POINT_SCALE, FIXED_POINT_SCALE, -FIXED_POINT_SCALE]
    )
    rows = np.zeros(MAX_HISTOGRAM_ROWS, np.intp)
    layout = BinLayout(np.array([0]), np.array([2]))
    gradients = class_gradients[:, None].repeat(len(rows), axis=1)
    (histogram,) = layout.histograms(rows[:, None], gradients, rows, 1)
    assert histogram.tolist() == [
        [len(rows) * value, 0] for value in (1, *class_gradients)
    ]


def test_held_out_labels_do_not_leak_into_training(users):
    settings = replace(SETTINGS, round_limit=1)
    relabelled_df = users.withColumn(
        "age_group", when(col("fold") == 0, 2).otherwise(col("age_group"))
    )
    expected, actual = (
        fit_boosted_folds(df, FEATURES, 2, settings).folds[0]
        for df in (users, relabelled_df)
    )
    np.testing.assert_equal(
        [expected.prior, vars(expected.trees[0])], [actual.prior, vars(actual.trees[0])]
    )


def test_importances_rank_informative_features_first(users, models):
    importances = models.importances()
    assert list(importances)[2:] == ["noise", "fixed"] and importances["fixed"] == 0
    leaked_label_df = users.withColumn("noise", col("age_group"))
    assert (
        next(
            iter(
                fit_boosted_folds(leaked_label_df, FEATURES, 2, SETTINGS).importances()
            )
        )
        == "noise"
    )


def test_contributions_sum_to_centred_margin_of_predicted_group(users, models):
    sample_df = users.where("uid < 50").orderBy("uid")
    margins = np.mean(
        [model.margins(to_training_arrays(sample_df)[0]) for model in models.folds],
        axis=0,
    )
    explanations = models.explain(models.vote(sample_df)).toPandas()
    totals = explanations.groupby("uid").agg(
        {"label": "first", "baseline": "first", "contribution": "sum"}
    )
    centred_margins = margins[
        range(50), np.searchsorted(GROUPS, totals.label)
    ] - margins.mean(axis=1)
    np.testing.assert_allclose(
        totals.baseline + totals.contribution, centred_margins, atol=1e-5
    )
    assert not explanations.query("feature == 'fixed'").contribution.any()


def test_saved_models_load_unchanged(spark, users, models, tmp_path):
    models.save(spark, str(tmp_path))
    loaded = FoldModels.load(spark, str(tmp_path))
    assert_same_models(loaded, models)
    assert_same_rows(loaded.predict_held_out(users), models.predict_held_out(users))


def test_pickled_models_run_without_package_installed(models, tmp_path):
    script = "import pickle, sys, numpy; pickle.load(sys.stdin.buffer).folds[0].margins(numpy.zeros((1, 4)))"
    script += "; assert 'agelens' not in sys.modules"
    serialized = cloudpickle.dumps(models)
    subprocess.run(
        [sys.executable, "-c", script],
        input=serialized,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )


def test_bins_are_equal_frequency_or_one_per_value_for_low_cardinality(users):
    rows, _ = to_training_arrays(users)
    continuous_edges, discrete_edges, _, constant_edges = fit_bin_edges(
        users, FEATURES, max_bins=10
    )
    assert np.bincount(np.searchsorted(continuous_edges, rows[:, 0])) == approx(
        [300] * 10, abs=6
    )
    assert discrete_edges.tolist() == [
        -1.5,
        -0.5,
        0.5,
        1.5,
        np.inf,
    ] and constant_edges.tolist() == [np.inf]


def test_large_consecutive_integers_get_separate_bins(spark):
    (edges,) = fit_bin_edges(spark.range(1_000_000, 1_000_200), ["id"], max_bins=230)
    assert edges.tolist() == [*np.arange(1_000_000.5, 1_000_199), np.inf]


def test_fit_accepts_single_labelled_user_and_rejects_empty_input(users):
    single_user_df = users.where("uid = 0")
    predictions_df = fit_boosted_folds(
        single_user_df, FEATURES, 3, replace(SETTINGS, round_limit=3)
    ).vote(users)
    assert (
        predictions_df.select("label").distinct().collect()
        == single_user_df.select("age_group").collect()
    )
    with pytest.raises(ValueError, match="no labelled users"):
        fit_boosted_folds(users.where("uid < 0"), FEATURES, 3, SETTINGS)


@pytest.mark.parametrize(
    "name, value", [("round_limit", 0), ("max_bins", 2**16), ("feature_fraction", 1.5)]
)
def test_rejects_invalid_settings(name, value):
    with pytest.raises(ValueError, match=name):
        BoostingSettings(**{name: value})
