"""Tests for the per-pass and binning costs of gradient boosting, using synthetic data."""

import gc
import os
import pickletools
import socket
import threading
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from agelens.functions.arrow import to_lists
from agelens.learning import boosting, trees
from agelens.learning.binning import fit_bin_edges
from agelens.learning.fold_models import FoldModel
from agelens.learning.trees import FIXED_POINT_SCALE, BinLayout, Tree


def test_passes_do_not_reserialize_classes(spark, monkeypatch):
    pickled_names = set()

    def record_pickled_names(
        blocks, map_fn, task_cnt, sum_per_key=boosting.sum_per_key
    ):
        pickled_names.update(
            name
            for _, name, _ in pickletools.genops(cloudpickle.dumps(map_fn))
            if isinstance(name, str)
        )
        return sum_per_key(blocks, map_fn, task_cnt)

    monkeypatch.setattr(boosting, "sum_per_key", record_pickled_names)
    users = spark.range(600).selectExpr(
        "id", "int(id % 2) AS fold", "int(id / 200) AS age_group"
    )
    boosting.fit_boosted_folds(
        users, ["id"], 2, boosting.BoostingSettings(round_limit=1), task_cnt=4
    )
    assert pickled_names and not pickled_names & {"Tree", "BinLayout", "_FoldRows"}


@pytest.mark.parametrize("group_cnt, additions", [(3, 1), (4, 2), (7, 2)])
def test_one_packed_addition_sums_four_histogram_statistics_exactly(
    monkeypatch, group_cnt, additions
):
    rng, size = np.random.default_rng(0), 30_000
    bins = rng.integers(5, size=(size, 3), dtype=np.uint8)
    slots = rng.integers(-1, 2, size)
    gradients = rng.integers(
        -FIXED_POINT_SCALE, FIXED_POINT_SCALE + 1, (group_cnt, size), dtype=np.int16
    )
    with monkeypatch.context() as patch:
        patch.setattr(np, "add", add_spy := Mock(wraps=np.add))
        histograms = BinLayout(np.array([0, 2]), np.array([5, 5])).histograms(
            bins, gradients, slots, 2
        )

    stats = np.vstack([np.ones(size, int), gradients])
    for slot in range(2):
        bin_masks = [
            (slots == slot) & (bins[:, feature] == bin_idx)
            for feature in (0, 2)
            for bin_idx in range(5)
        ]
        np.testing.assert_equal(histograms[slot], stats @ np.transpose(bin_masks))
    assert sum(
        len(call.args[1]) for call in add_spy.at.call_args_list
    ) == additions * 2 * np.sum(slots >= 0)


@pytest.mark.parametrize("leaf_cnt", [1, 31, 128, 129])
@pytest.mark.parametrize("dtype", [np.uint8, float])
def test_column_major_leaf_assignment_matches_tree_traversal(leaf_cnt, dtype):
    rng = np.random.default_rng(0)
    tree = Tree(depth=8)
    for node in range(leaf_cnt - 1):
        tree.split(node, rng.integers(20), rng.integers(200, 300) / 2, 1.0)
    rows = rng.integers(256, size=(5_000, 20)).astype(dtype)
    np.testing.assert_equal(
        tree.leaves_of(np.asfortranarray(rows)), list(tree.descend(rows))[-1]
    )


def test_partition_is_split_into_size_bounded_blocks():
    bins = np.random.default_rng(0).integers(230, size=(200_000, 32), dtype=np.int16)
    batch = pa.record_batch(
        {"fold": bins[:, 0] % 3, "label": bins[:, 1] % 6, "bins": to_lists(bins)}
    )
    blocks = [block_bins for _, _, block_bins in boosting._iter_user_blocks([batch])]
    np.testing.assert_equal(np.concatenate(blocks), bins)
    assert max(block.nbytes for block in blocks) <= 2 * 2**20


def test_bin_edges_are_exact_without_shuffling_every_value(spark, shuffled_bytes):
    size, edges = 2**19, []
    df = spark.range(size, numPartitions=4).selectExpr(f"1 + id / {size} AS x")
    assert shuffled_bytes(lambda: edges.extend(fit_bin_edges(df, ["x"], 16))) < 2 * size
    assert edges[0].tolist() == [*(1 + np.arange(1, 16) / 16 - 0.5 / size), np.inf]


def test_leaf_contributions_accumulate_along_decision_path():
    rng = np.random.default_rng(0)
    tree = Tree(depth=5)
    for node in range(20):
        tree.split(node, rng.integers(4), rng.random(), 1.0)
    tree.scores, rows = rng.normal(size=(41, 3)), rng.random((500, 5))
    centred_scores = tree.scores - tree.scores.mean(axis=1, keepdims=True)
    expected = np.zeros((500, 3, 5))
    for parents, children in pairwise(tree.descend(rows)):
        expected[range(500), :, tree.feature[parents]] += (
            centred_scores[children] - centred_scores[parents]
        )
    np.testing.assert_allclose(
        tree.credits(5)[tree.leaves_of(rows)], expected, rtol=1e-12
    )


@pytest.mark.parametrize(
    "largest, unpackings", [(FIXED_POINT_SCALE // 4, 1), (FIXED_POINT_SCALE, 3)]
)
def test_packed_sums_are_unpacked_only_before_possible_overflow(
    monkeypatch, largest, unpackings
):
    rng = np.random.default_rng(0)
    size = 6 * trees.ROWS_PER_BATCH
    bins = (rng.random((size, 1)) < 0.01).astype(np.uint8)
    gradients = rng.integers(
        0.9 * largest, largest + 1, (6, size), np.int16
    ) * np.int16([[1], [-1], [-1]] * 2)
    monkeypatch.setattr(
        trees, "_add_unpacked", unpack_spy := Mock(wraps=trees._add_unpacked)
    )
    (histogram,) = BinLayout(np.array([0]), np.array([2])).histograms(
        bins, gradients, np.zeros(size, int), 1
    )
    np.testing.assert_equal(
        histogram, np.vstack([np.ones(size, int), gradients]) @ (bins == [0, 1])
    )
    assert unpack_spy.call_count == unpackings


def test_training_excludes_held_out_rows_and_validation_is_batched_across_rounds(
    spark, monkeypatch
):
    row_cnts = []

    def count_rows(blocks, map_fn, task_cnt, sum_per_key=boosting.sum_per_key):
        row_cnts.append(blocks.map(lambda block: len(block["labels"])).sum())
        return sum_per_key(blocks, map_fn, task_cnt)

    monkeypatch.setattr(boosting, "sum_per_key", count_rows)
    users = spark.range(600).selectExpr(
        "id", "int(id % 3) AS fold", "int(id / 300) AS age_group"
    )
    settings = boosting.BoostingSettings(patience=3, max_leaves=2)
    models = boosting.fit_boosted_folds(users, ["id"], 3, settings, task_cnt=6)
    assert [model.wrong_cnts for model in models.folds] == [[0] * 4] * 3
    assert set(row_cnts) == {200, 400} and row_cnts.count(200) == 3 * 2


def test_training_blocks_do_not_store_hessians():
    users = (
        np.ones(1_000, np.uint8),
        np.zeros(1_000, np.uint8),
        np.zeros((1_000, 32), np.uint8),
    )
    block = boosting._FoldRows.first(0, np.zeros(6, np.float32), users)
    assert sum(np.asarray(value).nbytes for value in vars(block).values()) == 1_000 * (
        32 + 1 + 6 * 4 + 6 * 2
    )


def test_model_scores_column_wise_without_tree_traversal(monkeypatch):
    rng = np.random.default_rng(0)
    tree = Tree(depth=5)
    for node in range(30):
        tree.split(node, rng.integers(5), rng.integers(9) / 2, 1.0)
    tree.scores, rows = rng.normal(size=(61, 3)), rng.choice(
        [*range(5), np.nan, np.inf, -np.inf], (500, 5)
    )
    expected = 1 + tree.scores[list(tree.descend(rows))[-1]]
    monkeypatch.setattr(Tree, "descend", Mock(side_effect=AssertionError))
    np.testing.assert_equal(
        FoldModel(np.ones(3), [tree], 0, []).margins(rows), expected
    )
