"""Multiclass gradient boosting implemented as a sequence of Spark aggregations, training all folds concurrently.

MLlib's boosting only supports binary labels and has no early stopping on multiclass validation error. Using it
one-vs-rest takes a pass over the data for every fold, class, tree and level. Here each leaf stores a score per age
group, so a round adds one tree, and a pass grows a fold's tree by one level. Each partition sums its gradients per
node, feature, bin and group, and Spark merges these histograms. Their size depends only on the settings, and rows
never leave their partition. Only the smaller child of a split is aggregated; its sibling uses histogram subtraction.

Training takes thousands of passes, so per-pass work is kept minimal. Folds run concurrently, each on its own share
of the tasks, and cache their rows as blocks of arrays, with gradients computed once per round. Validation rows are
excluded from these passes: their errors are evaluated for a batch of trees whenever training could stop.

Trees are fitted sequentially on the gradients of the current ensemble, and each split uses the best bin edge across
all groups jointly. The sums are integers, so the fitted models are identical for any number of tasks.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from numbers import Integral, Real
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, arrow_udf, col

from agelens.concurrency import map_concurrently
from agelens.functions.arrow import to_lists, to_matrix
from agelens.functions.constants import typed_literal
from agelens.learning.binning import fit_bin_edges
from agelens.learning.fold_models import FoldModel, FoldModels
from agelens.learning.trees import (
    MAX_HISTOGRAM_ROWS,
    FIXED_POINT_SCALE,
    BinLayout,
    Tree,
    add_scores,
    loss_hessians,
    loss_gradients,
    sums_per_cell,
)
from agelens.operators.array_sums import (
    Key,
    Measure,
    as_blocks,
    pickled_once,
    promptly,
    sum_per_key,
)
from agelens.operators.matrix import feature_vector
from agelens.workspace import remove_run_path, new_scratch_folder

log = logging.getLogger(__name__)

# Checkpoint interval. A block lost between checkpoints is recomputed by reapplying the newer trees.
ROUNDS_PER_CHECKPOINT = 32

# A task's histogram size is independent of its row count, so smaller tasks only add network traffic.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000

# A task processes one block while the next is being transferred, and a few megabytes fit in the CPU cache.
ROWS_PER_BLOCK = MAX_HISTOGRAM_ROWS // 4

# Bin indices are stored in 16 bits.
BIN_LIMIT = 2**15

# Each pass aggregates a single array, so one key is enough.
_SUM_INDICES = (0,)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. Training stops at `round_limit`, or after `patience` rounds without a lower validation error."""

    learning_rate: float = 0.1
    round_limit: int = 1000
    patience: int = 50
    max_leaves: int = 31
    max_depth: int | None = 20
    max_bins: int = 230
    min_leaf_rows: int = 50
    feature_fraction: float = 0.8
    l1: float = 0.1
    l2: float = 0.2
    seed: int = 1030

    def __post_init__(self):
        for name, value in vars(self).items():
            if name in ("learning_rate", "feature_fraction", "l1", "l2"):
                if not (isinstance(value, Real) and 0 <= value < math.inf):
                    raise ValueError(
                        f"{name} must be a finite number that is not negative"
                    )
            elif not (
                isinstance(value, Integral)
                and value >= 0
                or (name, value) == ("max_depth", None)
            ):
                raise ValueError(f"{name} must be a whole number that is not negative")
        for name in (
            "learning_rate",
            "round_limit",
            "patience",
            "max_leaves",
            "max_depth",
            "min_leaf_rows",
        ):
            if (value := getattr(self, name)) is not None and value <= 0:
                raise ValueError(f"{name} must be positive")
        if not 0 < self.max_bins <= BIN_LIMIT:
            raise ValueError(f"max_bins must lie between 1 and {BIN_LIMIT}")
        if not 0 < self.feature_fraction <= 1:
            raise ValueError("feature_fraction must lie in (0, 1]")


class _PassRequest(NamedTuple):
    """The aggregation for one pass of a fold: histograms for the `nodes` of `tree`, or leaf sums if there are none."""

    tree: Tree
    layout: BinLayout
    nodes: list[int]


class _GrowingTree:
    """A tree under construction, with the histograms of its most recently split nodes."""

    def __init__(self, layout: BinLayout, settings: BoostingSettings):
        self.work = _PassRequest(Tree(), layout, [0])
        self._settings = settings
        self._siblings: list[int] = []
        self._parents: list[np.ndarray] = []

    def deepen(self, histograms: np.ndarray) -> None:
        """Split the nodes of the current level in descending order of gain, up to the leaf limit."""
        (tree, layout, nodes), settings = self.work, self._settings
        left_sums = dict(zip(nodes, map(layout.left_sums, histograms)))
        for node, sibling, parent_sums in zip(nodes, self._siblings, self._parents):
            left_sums[sibling] = parent_sums - left_sums[node]
        splits = [
            (layout.best_split(sums, settings.min_leaf_rows, settings.l2), n)
            for n, sums in left_sums.items()
        ]

        nodes, self._siblings, self._parents = [], [], []
        for split, node in sorted(splits, reverse=True):
            if split.gain > 0 and tree.leaf_cnt < settings.max_leaves:
                left, right = tree.split(
                    node, split.feature, split.last_left_bin, split.gain
                )
                nodes.append(left if split.left_is_smaller else right)
                self._siblings.append(right if split.left_is_smaller else left)
                self._parents.append(left_sums[node])
        tree.depth += bool(nodes)
        reached_limit = (
            tree.leaf_cnt == settings.max_leaves or tree.depth == settings.max_depth
        )
        self.work = _PassRequest(tree, layout, [] if reached_limit else nodes)

    def finish(self, leaf_sums: np.ndarray) -> Tree:
        """Score each leaf with a regularized Newton step, and each internal node with the mean over its rows."""
        tree = self.work.tree
        settings = self._settings
        row_cnts = leaf_sums[0]
        gradient, hessian = np.split(leaf_sums[1:] / FIXED_POINT_SCALE, 2)
        # Scale by K / (K - 1): all class scores are updated, but only their differences matter (Friedman, 2001).
        hessian = hessian * len(gradient) / max(len(gradient) - 1, 1) + settings.l2
        thresholded_gradient = np.sign(gradient) * np.maximum(
            np.abs(gradient) - settings.l1, 0
        )
        scores = (
            -settings.learning_rate
            * (thresholded_gradient / np.maximum(hessian, 1 / FIXED_POINT_SCALE)).T
        )
        for node, left in reversed(list(enumerate(tree.left))):
            if left != node:
                row_cnts[node] = row_cnts[left] + row_cnts[left + 1]
                scores[node] = (
                    row_cnts[left : left + 2] @ scores[left : left + 2] / row_cnts[node]
                )
        return replace(tree, scores=np.ascontiguousarray(scores, np.float32))


class _FoldTrainingState:
    """The training state of one fold between passes."""

    def __init__(
        self,
        fold: int,
        prior: np.ndarray,
        bin_cnts: np.ndarray,
        settings: BoostingSettings,
    ):
        self.fold = fold
        self.prior = prior
        self._bin_cnts = bin_cnts
        self._settings = settings
        self.trees: list[Tree] = []
        self.wrong_cnts: list[int] = []
        self._random = np.random.default_rng([settings.seed, fold])

    def _plant(self) -> _GrowingTree:
        sample_size = max(
            1, int(self._settings.feature_fraction * len(self._bin_cnts) + 0.5)
        )
        features = np.sort(
            self._random.choice(len(self._bin_cnts), sample_size, replace=False)
        )
        return _GrowingTree(
            BinLayout(features, self._bin_cnts[features]), self._settings
        )

    @property
    def best_round(self) -> int:
        return int(np.argmin(self.wrong_cnts)) + 1 if self.wrong_cnts else 0

    @property
    def _last_round(self) -> int:
        """The round at which training stops, unless the validation error improves by then."""
        return min(
            self._settings.round_limit, self.best_round + self._settings.patience
        )

    def run(self, rows: _LocalRows | _DistributedRows) -> None:
        """Run training passes until early stopping or the round limit."""
        growing_tree = self._plant()
        while len(self.wrong_cnts) < self._last_round:
            sums = rows.measure(growing_tree.work)
            if growing_tree.work.nodes:
                growing_tree.deepen(sums)
                if len(self.trees) == self._last_round:
                    self.wrong_cnts += rows.judge(
                        self.trees[len(self.wrong_cnts) :]
                    ).tolist()
            else:
                self.trees.append(growing_tree.finish(sums))
                rows.add(self.trees[-1])
                growing_tree = self._plant()
                if len(self.trees) % ROUNDS_PER_CHECKPOINT == 0:
                    log.info(
                        "Fold %d: %d trees, best so far at %d",
                        self.fold,
                        len(self.trees),
                        self.best_round,
                    )


@dataclass(frozen=True)
class _FoldRows:
    """An executor-side block of a fold's training rows. Kept minimal because every pass reads it."""

    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    gradients: np.ndarray

    @classmethod
    def at(cls, bins: np.ndarray, labels: np.ndarray, margins: np.ndarray) -> _FoldRows:
        return cls(bins, labels, margins, loss_gradients(margins, labels))

    @classmethod
    def first(
        cls, fold: int, prior: np.ndarray, user_block: Sequence[np.ndarray]
    ) -> _FoldRows:
        return cls.at(*_init_block_arrays(user_block, user_block[0] != fold, prior))

    def after(self, tree: Tree) -> _FoldRows:
        return self.at(
            self.bins, self.labels, add_scores(self.margins, self.bins, [tree])
        )

    def measure(self, request: _PassRequest) -> np.ndarray:
        """Compute this block's partial histograms or leaf sums for the requested pass."""
        leaf_ids = request.tree.leaves_of(self.bins)
        node_cnt = len(request.tree.left)
        if not request.nodes:
            return sums_per_cell(
                leaf_ids, [*self.gradients, *loss_hessians(self.margins)], node_cnt
            )
        node_to_index = np.full(node_cnt, -1)
        node_to_index[request.nodes] = np.arange(len(request.nodes))
        return request.layout.histograms(
            self.bins, self.gradients, node_to_index[leaf_ids], len(request.nodes)
        )


@dataclass(frozen=True)
class _ValidationBlock:
    """An executor-side block of a fold's validation rows, with error counts after each tree of the latest batch."""

    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    wrong_cnts: np.ndarray | None = None

    @classmethod
    def first(
        cls, fold: int, prior: np.ndarray, user_block: Sequence[np.ndarray]
    ) -> _ValidationBlock:
        return cls(*_init_block_arrays(user_block, user_block[0] == fold, prior))

    def after(self, trees: Sequence[Tree]) -> _ValidationBlock:
        margins, error_cnts = self.margins, []
        for tree in trees:
            margins = add_scores(margins, self.bins, [tree])
            error_cnts.append(np.sum(margins.argmax(axis=1) != self.labels))
        return replace(self, margins=margins, wrong_cnts=np.array(error_cnts))


def _init_block_arrays(
    user_block: Sequence[np.ndarray], mask: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the column-major bins, labels and initial margins of the rows selected by `mask`."""
    _, labels, bins = user_block
    return np.asfortranarray(bins[mask]), labels[mask], np.tile(prior, (mask.sum(), 1))


def _iter_user_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Downcast a partition's columns to their smallest dtypes and yield them in evenly sized blocks."""
    chunks = [
        (batch["fold"].to_numpy(), batch["label"].to_numpy(), to_matrix(batch["bins"]))
        for batch in batches
    ]
    columns = [
        column.astype(np.min_scalar_type(column.max()))
        for column in map(np.concatenate, zip(*chunks))
    ]
    if columns:
        block_cnt = math.ceil(len(columns[0]) / ROWS_PER_BLOCK)
        yield from map(
            list, zip(*(np.array_split(column, block_cnt) for column in columns))
        )


def _build_binned_table(
    df: DataFrame, features: Sequence[str], edges: list[np.ndarray], groups: list[int]
) -> DataFrame:
    """Build the training table with each user's fold, label index and bin indices."""

    @arrow_udf("array<smallint>")
    def bin_features(vectors: pa.Array) -> pa.Array:
        return to_lists(
            np.column_stack(
                list(map(np.searchsorted, edges, to_matrix(vectors).T))
            ).astype(np.int16)
        )

    return df.select(
        "fold",
        (array_position(typed_literal(groups, "array<int>"), col("age_group")) - 1)
        .cast("int")
        .alias("label"),
        bin_features(feature_vector(features)).alias("bins"),
    )


def _checkpoint_blocks(blocks: RDD, folder: str, task_cnt: int) -> RDD:
    """Truncate the RDD lineage by writing the blocks to a new folder and reading them back."""
    blocks.saveAsPickleFile(folder, batchSize=1)
    return blocks.context.pickleFile(folder, 1).coalesce(task_cnt)


class _BlockOperations:
    """Executor-side operations on a fold's blocks. They take plain arrays to avoid pickling classes with the data."""

    @classmethod
    def take(cls, operation: str, *args) -> Iterator:
        return getattr(cls, operation)(*args)

    @staticmethod
    def learners(
        fold: int, prior: np.ndarray, user_blocks: Iterator[list]
    ) -> Iterator[dict]:
        return (vars(_FoldRows.first(fold, prior, block)) for block in user_blocks)

    @staticmethod
    def measure(
        tree: dict, layout: tuple, nodes: list[int], block: dict
    ) -> Iterator[tuple[Key, np.ndarray]]:
        yield _SUM_INDICES, _FoldRows(**block).measure(
            _PassRequest(Tree(**tree), BinLayout(*layout), nodes)
        )

    @staticmethod
    def add(tree: dict, blocks: Iterator[dict]) -> Iterator[dict]:
        return (
            vars(_FoldRows(**block).after(Tree(**tree))) for block in promptly(blocks)
        )

    @staticmethod
    def held_out(
        fold: int, prior: np.ndarray, user_blocks: Iterator[list]
    ) -> Iterator[dict]:
        return (
            vars(_ValidationBlock.first(fold, prior, block)) for block in user_blocks
        )

    @staticmethod
    def judge(trees: list[dict], blocks: Iterator[dict]) -> Iterator[dict]:
        return (
            vars(_ValidationBlock(**block).after([Tree(**tree) for tree in trees]))
            for block in blocks
        )

    @staticmethod
    def errors(block: dict) -> Iterator[tuple[Key, np.ndarray]]:
        yield _SUM_INDICES, block["wrong_cnts"]


class _CachedBlocks:
    """An iteratively updated RDD of blocks. The first pass over each version caches it and unpersists the previous."""

    def __init__(self, spark: SparkSession, blocks: RDD, folder: str, task_cnt: int):
        self._spark = spark
        self._folder = folder
        self._task_cnt = task_cnt
        self._step_cnt = 0
        self._held = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]

    def change(self, transform: Callable[..., Iterator[dict]]) -> None:
        blocks = self._held[-1]
        self._step_cnt += 1
        if self._step_cnt % ROUNDS_PER_CHECKPOINT == 0:
            blocks = _checkpoint_blocks(
                blocks, f"{self._folder}-{self._step_cnt}", self._task_cnt
            )
            if previous_checkpoint := self._step_cnt - ROUNDS_PER_CHECKPOINT:
                remove_run_path(self._spark, f"{self._folder}-{previous_checkpoint}")
        self._held.append(
            blocks.mapPartitions(transform).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )

    def total(self, measure: Measure) -> np.ndarray:
        sums = sum_per_key(self._held[-1], measure, self._task_cnt)
        if len(self._held) > 1:
            self._held.pop(0).unpersist()
        return sums[_SUM_INDICES]

    def close(self) -> None:
        for blocks in self._held:
            blocks.unpersist()


class _DistributedRows(NamedTuple):
    """A fold's training and validation blocks, distributed across tasks. `take` dispatches the block operations."""

    learners: _CachedBlocks
    held_out: _CachedBlocks
    take: Callable

    def measure(self, request: _PassRequest) -> np.ndarray:
        tree, layout, nodes = request
        return self.learners.total(
            partial(
                self.take,
                "measure",
                vars(tree),
                (layout.features, layout.bin_cnts),
                nodes,
            )
        )

    def add(self, tree: Tree) -> None:
        self.learners.change(partial(self.take, "add", vars(tree)))

    def judge(self, trees: Sequence[Tree]) -> np.ndarray:
        self.held_out.change(partial(self.take, "judge", list(map(vars, trees))))
        return self.held_out.total(partial(self.take, "errors"))


class _LocalRows:
    """A fold's training and validation rows, held in memory by a single task."""

    def __init__(self, fold: int, prior: np.ndarray, block: Sequence[np.ndarray]):
        self._learners = _FoldRows.first(fold, prior, block)
        self._held_out = _ValidationBlock.first(fold, prior, block)

    def measure(self, request: _PassRequest) -> np.ndarray:
        return self._learners.measure(request)

    def add(self, tree: Tree) -> None:
        self._learners = self._learners.after(tree)

    def judge(self, trees: Sequence[Tree]) -> np.ndarray:
        self._held_out = self._held_out.after(trees)
        return self._held_out.wrong_cnts


def _boost_distributed(
    rows: DataFrame, fold_states: Sequence[_FoldTrainingState], task_cnt: int
) -> None:
    """Train the folds concurrently, each with `task_cnt` tasks."""
    spark = rows.sparkSession
    folder = new_scratch_folder(rows.sparkSession, "boosting")
    dispatch = pickled_once(_BlockOperations.take)

    def cache_split(
        split_name: str, training: _FoldTrainingState
    ) -> closing[_CachedBlocks]:
        blocks = user_blocks.mapPartitions(
            partial(dispatch, split_name, training.fold, training.prior)
        )
        return closing(
            _CachedBlocks(
                spark, blocks, f"{folder}/fold{training.fold}-{split_name}", task_cnt
            )
        )

    def train_fold(training: _FoldTrainingState) -> None:
        with cache_split("learners", training) as train_blocks, cache_split(
            "held_out", training
        ) as validation_blocks:
            training.run(_DistributedRows(train_blocks, validation_blocks, dispatch))

    try:
        user_blocks = _checkpoint_blocks(
            as_blocks(rows.repartition(task_cnt), _iter_user_blocks),
            f"{folder}/users",
            task_cnt,
        )
        map_concurrently(spark, train_fold, fold_states)
    finally:
        remove_run_path(spark, folder)


def _boost_in_single_task(rows: DataFrame, training: _FoldTrainingState) -> None:
    """Train a fold on a small dataset in one task, where the local sums are the totals and need no merging."""

    def run_passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training.run(
            _LocalRows(training.fold, training.prior, *_iter_user_blocks(batches))
        )
        yield pa.record_batch(
            {
                "fitted": [
                    pickle.dumps((list(map(vars, training.trees)), training.wrong_cnts))
                ]
            }
        )

    ((pickled_result,),) = (
        rows.coalesce(1).mapInArrow(run_passes, "fitted binary").collect()
    )
    trees, training.wrong_cnts = pickle.loads(pickled_result)
    training.trees = [Tree(**fields) for fields in trees]


def _to_raw_thresholds(tree: Tree, edges: list[np.ndarray]) -> Tree:
    """Return the tree with bin indices replaced by their upper edges, so that scoring needs no binning."""
    thresholds = [
        edges[feature][int(last_bin)] if np.isfinite(last_bin) else np.inf
        for feature, last_bin in zip(tree.feature, tree.threshold)
    ]
    return replace(tree, threshold=np.array(thresholds))


def fit_boosted_folds(
    df: DataFrame,
    features: Sequence[str],
    fold_cnt: int,
    settings: BoostingSettings,
    task_cnt: int | None = None,
    edges: list[np.ndarray] | None = None,
) -> FoldModels:
    """Fit one model per fold on the remaining folds, with early stopping on the held-out fold's error.

    `df` must contain `fold`, `age_group` and the non-null `features`. It is scanned several times, so it should be
    materialized. The folds share `task_cnt` tasks; the count is derived from the row and core counts by default and
    does not affect the models. Pass `edges` to reuse bin edges already computed by `fit_bin_edges`.
    """
    class_cnts = df.groupBy("fold", "age_group").count().collect()
    if not class_cnts:
        raise ValueError("There are no labelled users to learn from")
    groups = sorted({row.age_group for row in class_cnts})
    validation_cnts = np.zeros((fold_cnt, len(groups)), np.int64)
    for fold, group, row_cnt in class_cnts:
        validation_cnts[fold, groups.index(group)] = row_cnt
    smoothed_train_cnts = validation_cnts.sum(axis=0) - validation_cnts + 1
    priors = np.log(
        smoothed_train_cnts / smoothed_train_cnts.sum(axis=1, keepdims=True)
    ).astype(np.float32)

    row_cnt = int(validation_cnts.sum())
    core_cnt = df.sparkSession.sparkContext.defaultParallelism
    task_cnt = task_cnt or max(
        min(core_cnt, math.ceil(row_cnt / MIN_ROWS_PER_TASK)),
        row_cnt // MAX_ROWS_PER_TASK,
    )
    edges = edges or fit_bin_edges(df, features, settings.max_bins)
    bin_cnts = np.array(list(map(len, edges)))
    fold_states = [
        _FoldTrainingState(fold, prior, bin_cnts, settings)
        for fold, prior in enumerate(priors)
    ]
    binned_df = _build_binned_table(df, features, edges, groups)
    if task_cnt == 1 and row_cnt <= MIN_ROWS_PER_TASK:
        map_concurrently(
            df.sparkSession, partial(_boost_in_single_task, binned_df), fold_states
        )
    else:
        _boost_distributed(
            binned_df,
            fold_states,
            math.ceil(max(task_cnt / fold_cnt, row_cnt / MAX_ROWS_PER_TASK)),
        )

    models = [
        FoldModel(
            prior,
            [
                _to_raw_thresholds(tree, edges)
                for tree in state.trees[: state.best_round]
            ],
            int(group_sizes.sum()),
            state.wrong_cnts,
        )
        for prior, state, group_sizes in zip(priors, fold_states, validation_cnts)
    ]
    return FoldModels(tuple(features), tuple(groups), models)
