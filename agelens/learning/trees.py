"""A decision tree with one score per class (age group) in each node, and the gradient histograms used to train it."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import numpy as np

# Gradients and Hessians are quantized to multiples of 1 / FIXED_POINT_SCALE. This makes their sums exact, so
# training is deterministic regardless of partitioning or task retries.
FIXED_POINT_SCALE = 2**12

# Row limit that keeps a histogram's gradient sums from overflowing int32.
MAX_HISTOGRAM_ROWS = 2**18

# Sized so that a batch fits in the CPU cache.
ROWS_PER_BATCH = 2**13

# A batch's gradient sum fits in this many bits, so a double holds two such sums exactly, and a complex number four.
# Most gradients are far below the maximum, so sums accumulated over many batches usually fit as well.
_SUM_BITS = (2 * ROWS_PER_BATCH * FIXED_POINT_SCALE).bit_length()

# Up to this many leaves, evaluating every split on a whole column is faster than traversing the tree per row.
_MAX_LEAVES_BY_COLUMN = 128


class Split(NamedTuple):
    gain: float
    feature: int = 0
    last_left_bin: int = 0
    left_is_smaller: bool = True


@dataclass
class Tree:
    """A decision tree stored as parallel node arrays, with the root at index 0.

    A row is routed to child `left`, or to `left + 1` if its `feature` exceeds `threshold`. A leaf has an
    infinite threshold and its `left` points to itself, so further traversal is a no-op.
    """

    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.intp))
    threshold: np.ndarray = field(default_factory=lambda: np.full(1, np.inf))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.intp))
    gain: np.ndarray = field(default_factory=lambda: np.zeros(1))
    scores: np.ndarray | None = None
    depth: int = 0

    @property
    def leaf_cnt(self) -> int:
        return (len(self.left) + 1) // 2

    def split(
        self, node: int, feature: int, threshold: float, gain: float
    ) -> tuple[int, int]:
        """Split a leaf and return the indices of its two children."""
        children = len(self.left), len(self.left) + 1
        self.feature = np.append(self.feature, [0, 0])
        self.threshold = np.append(self.threshold, [np.inf, np.inf])
        self.left = np.append(self.left, children)
        self.gain = np.append(self.gain, [0.0, 0.0])
        self.feature[node], self.threshold[node] = feature, threshold
        self.left[node], self.gain[node] = children[0], gain
        return children

    def descend(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's node index at every level, starting at the root."""
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        nodes = np.zeros(len(rows), np.intp)
        yield nodes
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                values[row_offsets + self.feature[nodes]] > self.threshold[nodes]
            )
            yield nodes

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        if not rows.flags.f_contiguous or self.leaf_cnt > _MAX_LEAVES_BY_COLUMN:
            *_, leaves = self.descend(rows)
            return leaves
        nodes = np.zeros(len(rows), np.uint8)
        for node, (left, threshold) in enumerate(
            zip(self.left.tolist(), self.threshold.tolist())
        ):
            if left != node:
                cutoff = math.floor(threshold) if rows.dtype.kind in "iu" else threshold
                goes_right = rows[:, self.feature[node]] > cutoff
                nodes += (nodes == node).view(np.uint8) * (
                    goes_right.view(np.uint8) + (left - node)
                )
        return nodes.astype(np.intp)

    def credits(self, feature_cnt: int) -> np.ndarray:
        """Return decision-path feature contributions to the mean-centred scores, shaped (nodes, classes, features)."""
        centred_scores = self.scores - self.scores.mean(
            axis=1, keepdims=True, dtype=np.float64
        )
        contribs = np.zeros((*centred_scores.shape, feature_cnt))
        for node, left in enumerate(self.left.tolist()):
            if left != node:
                contribs[left : left + 2] = contribs[node]
                contribs[left : left + 2, :, self.feature[node]] += (
                    centred_scores[left : left + 2] - centred_scores[node]
                )
        return contribs


def add_scores(
    margins: np.ndarray, rows: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    """Return `margins`, shaped (rows, classes), plus each row's leaf scores from every tree."""
    for tree in trees:
        margins = margins + tree.scores.take(tree.leaves_of(rows), axis=0)
    return margins


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins shaped (rows, classes) to probabilities shaped (classes, rows)."""
    logits = np.ascontiguousarray(margins.T, np.float64)
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _iter_probability_batches(
    margins: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(margins), ROWS_PER_BATCH):
        batch = slice(start, start + ROWS_PER_BATCH)
        yield batch, softmax(margins[batch])


def loss_gradients(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the log loss gradients, shaped (classes, rows), in units of 1 / FIXED_POINT_SCALE."""
    gradients = np.empty(margins.T.shape, np.int16)
    for batch, probs in _iter_probability_batches(margins):
        one_hot = np.arange(len(probs), dtype=labels.dtype)[:, None] == labels[batch]
        gradients[:, batch] = np.rint((probs - one_hot) * FIXED_POINT_SCALE)
    return gradients


def loss_hessians(margins: np.ndarray) -> np.ndarray:
    """Compute the log loss Hessian diagonals, shaped (classes, rows), in units of 1 / FIXED_POINT_SCALE."""
    hessians = np.empty(margins.T.shape, np.int16)
    for batch, probs in _iter_probability_batches(margins):
        hessians[:, batch] = np.ceil(probs * (1 - probs) * FIXED_POINT_SCALE)
    return hessians


def sums_per_cell(
    cells: np.ndarray, weights: Iterable[np.ndarray], cell_cnt: int
) -> np.ndarray:
    """Return the per-cell row counts, followed by the per-cell sums of each array in `weights`."""
    return np.array(
        [np.bincount(cells, weight, cell_cnt) for weight in chain([None], weights)],
        np.int64,
    )


def _pack_gradients(gradients: np.ndarray) -> np.ndarray:
    """Pack a count channel of ones and the per-class `gradients` into complex numbers, four channels per number."""
    channels = [1, *gradients, 0]
    packed = np.zeros((len(gradients) // 4 + 1, gradients.shape[1], 2))
    for pair_idx, (low, high) in enumerate(zip(channels[::2], channels[1::2])):
        np.add(high * 2.0**_SUM_BITS, low, out=packed[pair_idx // 2, :, pair_idx % 2])
    return packed.view(complex)[:, :, 0]


def _add_unpacked(histograms: np.ndarray, packed_sums: np.ndarray) -> None:
    """Unpack sums of `_pack_gradients` output, concatenated by slot, and add them to `histograms` in place."""
    slot_cnt, channel_cnt, bin_cnt = histograms.shape
    pairs = packed_sums.view(float).reshape(-1, slot_cnt, bin_cnt, 2)
    for channel in range(0, channel_cnt, 2):
        packed_pair = pairs[channel // 4, :, :, channel // 2 % 2]
        high = np.rint(packed_pair * 2.0**-_SUM_BITS)
        histograms[:, channel] += (packed_pair - high * 2.0**_SUM_BITS).astype(np.int32)
        if channel + 1 < channel_cnt:
            histograms[:, channel + 1] += high.astype(np.int32)


class BinLayout:
    """The concatenated bins of the features sampled for a tree.

    A node's histogram is shaped (channels, bins). Channel 0 holds row counts, and the rest per-class gradient sums.
    """

    def __init__(self, features: np.ndarray, bin_cnts: np.ndarray):
        self.features = features
        self.bin_cnts = bin_cnts
        self._starts = bin_cnts.cumsum() - bin_cnts

    def histograms(
        self, bins: np.ndarray, gradients: np.ndarray, slots: np.ndarray, slot_cnt: int
    ) -> np.ndarray:
        """Build one histogram per slot from at most `MAX_HISTOGRAM_ROWS` rows in total, skipping negative slots."""
        channel_cnt = len(gradients) + 1
        bin_cnt = self.bin_cnts.sum()
        active_rows = np.flatnonzero(slots >= 0)
        sums = np.zeros((slot_cnt, channel_cnt, bin_cnt), np.int32)
        packed_sums = np.zeros(
            (math.ceil(channel_cnt / 4), slot_cnt * bin_cnt), complex
        )
        sum_bound = 0
        columns = [
            (bins[:, feature], list(packed_sums[:, pos:]))
            for feature, pos in zip(self.features, self._starts)
        ]
        for start in range(0, len(active_rows), ROWS_PER_BATCH):
            rows = active_rows[start : start + ROWS_PER_BATCH]
            row_slice = (
                slice(rows[0], rows[-1] + 1) if rows[-1] - rows[0] < len(rows) else None
            )
            batch_gradients = (
                gradients[:, row_slice]
                if row_slice
                else gradients.take(rows, axis=1, mode="wrap")
            )
            batch_bound = max(
                len(rows),
                int(np.abs(batch_gradients).sum(axis=1, dtype=np.int32).max()),
            )
            if (sum_bound := sum_bound + batch_bound) >= 2 ** (_SUM_BITS - 1):
                _add_unpacked(sums, packed_sums)
                packed_sums[:], sum_bound = 0, batch_bound

            packed = list(_pack_gradients(batch_gradients))
            cells = np.empty(len(rows), np.intp)
            offsets = (slots[rows] * bin_cnt).astype(
                np.min_scalar_type(slot_cnt * bin_cnt)
            )
            for column, feature_sums in columns:
                cells[:] = offsets + (
                    column[row_slice] if row_slice else column.take(rows, mode="wrap")
                )
                for totals, values in zip(feature_sums, packed):
                    np.add.at(totals, cells, values)
        _add_unpacked(sums, packed_sums)
        return sums

    def left_sums(self, histogram: np.ndarray) -> np.ndarray:
        """Return the histogram's inclusive cumulative sums over the bins of each feature."""
        increments = histogram.copy()
        increments[:, self._starts[1:]] -= histogram[:, : self.bin_cnts[0]].sum(
            axis=1, keepdims=True
        )
        return increments.cumsum(axis=1)

    def best_split(self, left_sums: np.ndarray, min_leaf_rows: int, l2: float) -> Split:
        """Find the split that most reduces the gradients' squared error. Gain is 0 if none meets `min_leaf_rows`."""

        def score(sums: np.ndarray) -> np.ndarray:
            return np.einsum("gb,gb->b", sums[1:], sums[1:]) / (sums[0] + l2)

        total = left_sums[:, -1:].astype(float)
        (valid_bins,) = np.nonzero(
            (left_sums[0] >= min_leaf_rows) & (left_sums[0] <= total[0] - min_leaf_rows)
        )
        if not len(valid_bins):
            return Split(0.0)
        left = left_sums.take(valid_bins, axis=1).astype(float)
        gains = (
            score(left) + score(total - left) - score(total)
        ) / FIXED_POINT_SCALE**2
        best_idx = gains.argmax()
        feature_idx = np.searchsorted(self._starts, valid_bins[best_idx], "right") - 1
        last_left_bin = valid_bins[best_idx] - self._starts[feature_idx]
        return Split(
            gains[best_idx],
            self.features[feature_idx],
            last_left_bin,
            2 * left[0, best_idx] <= total[0, 0],
        )
