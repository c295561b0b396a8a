"""Score, explain, save and load fitted gradient boosting models, one per fold.

Model size is bounded by the round and leaf limits regardless of data volume, so the models ship in task closures.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    lit,
    posexplode,
    sort_array,
    transform,
)

from agelens.functions.arrow import to_lists, to_matrix
from agelens.functions.labels import AGE_GROUPS, likeliest_group, majority_vote
from agelens.learning.trees import Tree, add_scores, softmax
from agelens.operators.matrix import feature_vector
from agelens.operators.small_tables import create_small_table

_SAVED_DDL = """
    fold int, features array<string>, groups array<int>, best_round int, valid_cnt long, wrong_cnts array<long>,
    prior array<float>,
    trees array<struct<
        feature: array<int>, threshold: array<double>, left: array<int>, gain: array<double>,
        scores: array<array<float>>, depth: int
    >>
"""


def _tree_to_record(tree: Tree) -> dict:
    return {name: np.asarray(value).tolist() for name, value in vars(tree).items()}


def _tree_from_record(record: Row) -> Tree:
    *node_fields, scores, depth = record
    return Tree(*map(np.array, node_fields), np.array(scores, np.float32), depth)


@dataclass(frozen=True)
class FoldModel:
    """One fold's trees up to its best round, and its validation error counts for every round trained."""

    prior: np.ndarray
    trees: list[Tree]
    valid_cnt: int
    wrong_cnts: list[int]

    @property
    def best_round(self) -> int:
        return len(self.trees)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return add_scores(
            np.tile(self.prior, (len(rows), 1)), np.asfortranarray(rows), self.trees
        )


@dataclass(frozen=True)
class FoldModels:
    """The ensemble of per-fold models. `groups` lists the age groups seen in training, in score column order."""

    features: tuple[str, ...]
    groups: tuple[int, ...]
    folds: list[FoldModel]

    @property
    def accuracy(self) -> float:
        """The out-of-fold accuracy over all labelled users."""
        error_cnt = sum(model.wrong_cnts[model.best_round - 1] for model in self.folds)
        user_cnt = sum(model.valid_cnt for model in self.folds)
        return (user_cnt - error_cnt) / user_cnt

    def gain_shares(self) -> dict[str, list[float]]:
        """Return each feature's share of the total split gain per fold, or 0 for a model without splits."""
        gains = np.zeros((len(self.features), len(self.folds)))
        for fold, model in enumerate(self.folds):
            for tree in model.trees:
                gains[:, fold] += np.bincount(
                    tree.feature, tree.gain, len(self.features)
                )
        totals = gains.sum(axis=0)
        return dict(
            zip(self.features, (gains / np.where(totals > 0, totals, 1)).tolist())
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's mean gain share in descending order, breaking ties by name."""
        means = {
            feature: sum(shares) / len(shares)
            for feature, shares in self.gain_shares().items()
        }
        return dict(sorted(means.items(), key=lambda item: (-item[1], item[0])))

    def _probabilities(self, fold: int, rows: np.ndarray) -> np.ndarray:
        probabilities = np.zeros((len(rows), len(AGE_GROUPS)))
        probabilities[:, self.groups] = softmax(self.folds[fold].margins(rows)).T
        return probabilities

    def probabilities(self, fold: Column) -> Column:
        """Predict each row's seven age group probabilities with the model selected by `fold`."""

        @arrow_udf("array<double>")
        def probabilities(vectors: pa.Array, fold_ids: pa.Array) -> pa.Array:
            rows = to_matrix(vectors)
            fold_ids = fold_ids.to_numpy()
            result = np.empty((len(rows), len(AGE_GROUPS)))
            for fold_id in np.unique(fold_ids):
                result[fold_ids == fold_id] = self._probabilities(
                    fold_id, rows[fold_ids == fold_id]
                )
            return to_lists(result)

        return probabilities(feature_vector(self.features), fold)

    def probabilities_per_fold(self) -> Column:
        """Predict each row's seven age group probabilities with every fold's model."""

        @arrow_udf("array<array<double>>")
        def probabilities_per_fold(vectors: pa.Array) -> pa.Array:
            rows = to_matrix(vectors)
            return to_lists(
                np.stack(
                    [
                        self._probabilities(fold, rows)
                        for fold in range(len(self.folds))
                    ],
                    axis=1,
                )
            )

        return probabilities_per_fold(feature_vector(self.features))

    def predict_held_out(self, folds_df: DataFrame) -> DataFrame:
        """Add out-of-fold `probabilities` and `prediction`, scoring each row with the model that held it out."""
        scored_df = folds_df.withColumn(
            "probabilities", self.probabilities(col("fold"))
        )
        return scored_df.withColumn("prediction", likeliest_group("probabilities"))

    def vote(self, features_df: DataFrame) -> DataFrame:
        """Add each fold's predicted group as `votes` and their majority vote as `label`. Requires no shuffle."""
        return (
            features_df.withColumn("votes", self.probabilities_per_fold())
            .withColumn("votes", transform("votes", likeliest_group))
            .withColumn("label", majority_vote("votes"))
        )

    def _contributions(self, label: Column) -> Column:
        """Compute each feature's contribution to the row's margin for `label`, relative to the mean over all groups.

        Each score change along a decision path is attributed to the split feature, then averaged across folds.
        """

        @arrow_udf("array<double>")
        def contributions(vectors: pa.Array, labels: pa.Array) -> pa.Array:
            rows = np.asfortranarray(to_matrix(vectors))
            label_indices = np.searchsorted(self.groups, labels.to_numpy())
            contribution_sums = np.zeros(rows.shape)
            feature_cnt = len(self.features)
            for tree in (tree for model in self.folds for tree in model.trees):
                flat_indices = tree.leaves_of(rows) * len(self.groups) + label_indices
                contribution_sums += (
                    tree.credits(feature_cnt)
                    .reshape(-1, feature_cnt)
                    .take(flat_indices, axis=0)
                )
            return to_lists(contribution_sums / len(self.folds))

        return contributions(feature_vector(self.features), label)

    def _baselines(self) -> list[float]:
        """Return each age group's mean margin over the training users, relative to the mean over all groups."""
        root_margins = [
            model.prior.astype(float) + sum(tree.scores[0] for tree in model.trees)
            for model in self.folds
        ]
        baselines = np.zeros(len(AGE_GROUPS))
        baselines[list(self.groups)] = np.mean(root_margins, axis=0) - np.mean(
            root_margins
        )
        return baselines.tolist()

    def explain(self, predictions_df: DataFrame) -> DataFrame:
        """Explode the output of `vote` to one row per user and feature, ranked from 1 by descending contribution.

        A user's `baseline` and contributions sum to the label's fold-averaged margin minus the mean over all groups.
        """
        entries = arrays_zip(
            transform("contributions", lambda contribution: -contribution).alias(
                "pull"
            ),
            lit(list(self.features)).alias("feature"),
            feature_vector(self.features).alias("feature_value"),
        )
        return (
            predictions_df.withColumn(
                "contributions", self._contributions(col("label"))
            )
            .select(
                "uid",
                "label",
                posexplode(sort_array(entries)).alias("position", "entry"),
            )
            .select(
                "uid",
                "label",
                "entry.feature",
                "entry.feature_value",
                (-col("entry.pull")).alias("contribution"),
                (col("position") + 1).alias("contribution_rank"),
                lit(self._baselines())[col("label")].alias("baseline"),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a Parquet table with one row per fold, overwriting any existing one."""
        rows = [
            (
                fold,
                self.features,
                self.groups,
                model.best_round,
                model.valid_cnt,
                model.wrong_cnts,
                model.prior.tolist(),
                list(map(_tree_to_record, model.trees)),
            )
            for fold, model in enumerate(self.folds)
        ]
        create_small_table(spark, rows, _SAVED_DDL).write.mode("overwrite").parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FoldModels:
        rows = sorted(
            spark.read.schema(_SAVED_DDL).parquet(path).collect(),
            key=lambda row: row.fold,
        )
        models = [
            FoldModel(
                np.array(row.prior, np.float32),
                list(map(_tree_from_record, row.trees)),
                row.valid_cnt,
                row.wrong_cnts,
            )
            for row in rows
        ]
        return cls(tuple(rows[0].features), tuple(rows[0].groups), models)
