"""Quality classifier using histogram-based gradient-boosted trees on text statistics.

Spark computes the statistics and scores every document without a shuffle. The trees are fitted on a bounded sample
of labelled documents. They are complete binary trees, so they can be stored in three flat arrays, and a batch
traverses all trees at once with one lookup per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from agelens.functions.arrow import to_matrix
from agelens.llm.text_statistics import STATISTICS, text_statistics
from agelens.llm.training import (
    MAX_TRAINING_ROWS,
    logistic,
    prior_log_odds,
    sample_training_rows,
)

QUALITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class TreeSettings:
    tree_cnt: int = 80
    depth: int = 4
    bin_cnt: int = 256
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class QualityModel:
    """Tree ensemble stored as arrays with one row per tree.

    Node n has left child 2n + 1 and right child 2n + 2. Values above the node's threshold go right.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        tree_cnt, split_cnt = self.features.shape
        trees = np.arange(tree_cnt)
        rows = np.arange(len(statistics))[:, None]
        nodes = np.zeros((len(statistics), tree_cnt), np.int64)
        for _ in range(split_cnt.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    statistics[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return logistic(self.prior + self.leaves[trees, nodes - split_cnt].sum(axis=1))

    def score(self, text: Column | str) -> Column:
        """Predict the probability of label 1 using only the full text. Null text is scored as an empty string."""

        def score_batch(statistics: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(to_matrix(statistics)))

        return arrow_udf(score_batch, "double")(text_statistics(text))


def _compute_bin_edges(values: np.ndarray, bin_cnt: int) -> np.ndarray:
    """Return upper bin edges at the midpoints between distinct values, padded with infinity.

    If there are more distinct values than bins, the edges are chosen at quantiles.
    """
    distinct = np.unique(values).astype(np.float64)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > bin_cnt:
        quantiles = np.quantile(values, np.arange(1, bin_cnt) / bin_cnt, method="lower")
        lower_idx = np.intersect1d(lower_idx, np.searchsorted(distinct, quantiles))
    return np.append(
        (distinct[lower_idx] + distinct[lower_idx + 1]) / 2,
        np.full(bin_cnt - len(lower_idx), np.inf),
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    node_cnt: int,
    grad_hess: np.ndarray,
    settings: TreeSettings,
):
    """Return the best split feature and the last bin of the left child for each node in a level.

    If no split has a positive gain, all rows go left.
    """
    histograms = np.zeros((3, node_cnt, len(bins), settings.bin_cnt))
    for feature, feature_bins in enumerate(bins):
        flat_idx = nodes * settings.bin_cnt + feature_bins
        for histogram, weights in zip(histograms, (*grad_hess, None)):
            histogram[:, feature] = np.bincount(
                flat_idx, weights, node_cnt * settings.bin_cnt
            ).reshape(node_cnt, -1)

    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + settings.l2) for sums in (left, right, parent)
    )
    is_valid_split = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(
        is_valid_split, left_score + right_score - parent_score, 0
    ).reshape(node_cnt, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), settings.bin_cnt - 1),
        settings.bin_cnt,
    )


def boost_trees(
    statistics: np.ndarray, labels: np.ndarray, settings: TreeSettings = TreeSettings()
) -> QualityModel:
    """Fit trees by Newton boosting on the logistic loss, searching all features and bin edges for each split."""
    edges = np.array(
        [_compute_bin_edges(values, settings.bin_cnt) for values in statistics.T]
    )
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, statistics.T)
        ]
    )
    prior = prior_log_odds(labels)
    rows = np.arange(len(labels))
    leaf_cnt = 2**settings.depth
    margins, trees = np.full(len(labels), prior), []
    for _ in range(settings.tree_cnt):
        predicted = logistic(margins)
        grad_hess = np.array([predicted - labels, predicted * (1 - predicted)])
        nodes, features, thresholds = np.zeros(len(labels), np.int64), [], []
        for level in range(settings.depth):
            split_features, split_bins = _find_best_splits(
                bins, nodes, 2**level, grad_hess, settings
            )
            nodes = 2 * nodes + (bins[split_features[nodes], rows] > split_bins[nodes])
            features.extend(split_features)
            thresholds.extend(edges[split_features, split_bins])
        gradients, hessians = (
            np.bincount(nodes, weights, leaf_cnt) for weights in grad_hess
        )
        leaf_values = -settings.learning_rate * gradients / (hessians + settings.l2)
        margins += leaf_values[nodes]
        trees.append((features, thresholds, leaf_values))
    return QualityModel(prior, *map(np.array, zip(*trees)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: TreeSettings = TreeSettings(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a model to `labels` (`doc_id`, `label`) on at most `max_rows` documents chosen by `sample_training_rows`.

    If there are no usable labels, the model scores every text 0.5.
    """
    sample = (
        sample_training_rows(docs, labels, text_statistics("text"), max_rows)
        .toArrow()
        .sort_by("doc_id")
    )
    statistics = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return boost_trees(statistics, sample["label"].to_numpy(), settings)
