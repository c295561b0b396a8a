"""Suffix array construction within a single task, by grouping rather than recursion or renaming (GSACA, Baier 2016).

Phase one sorts suffixes into groups with the same longest Lyndon prefix. It starts by grouping on the first byte
and processes the groups in descending order. A suffix's previous-smaller pointer identifies the suffix whose prefix
it extends, which moves to a new group at the top of its old one. Phase two sorts within each group, in ascending
group order: a suffix is its Lyndon prefix followed by a smaller suffix whose rank is already known.

Consecutive groups with no adjacent members are independent, so they are processed in one vectorized step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from agelens.llm.text_batches import find_runs

# One sentinel at each end of the text. They occupy the two lowest slots.
_SENTINELS = 2


class _LyndonGroups:
    """Suffix groups, each identified by its first slot. `order` lists positions by group and `slot` is its inverse."""

    def __init__(self, text: np.ndarray):
        symbols = np.concatenate(
            [[0], text.astype(np.int16) + _SENTINELS, [1]], dtype=np.int16
        )
        positions = np.arange(len(symbols), dtype=np.int32)
        self.order = np.argsort(symbols, kind="stable").astype(np.int32)
        self.slot, self.group, self.group_end = (
            np.zeros_like(positions) for _ in range(3)
        )
        self.slot[self.order] = positions
        self._open_groups(self.order, positions, symbols[self.order])
        # Doubly linked list of the nearest unprocessed positions, which are therefore never in a higher group.
        self.previous = positions - 1
        self.following = positions + 1

    def _open_groups(
        self, members: np.ndarray, slots: np.ndarray, prefixes: np.ndarray
    ) -> None:
        starts, sizes = find_runs(prefixes)
        self.group[members] = slots[starts].repeat(sizes)
        self.group_end[slots[starts]] = slots[starts] + sizes

    def _independent_from(self, stop: int, lookback: int) -> int:
        """Return the first slot of the independent groups just below `stop`, scanning about `lookback` slots."""
        lowest_group = self.group[self.order[max(stop - lookback, _SENTINELS - 1)]]
        if self.group_end[lowest_group] == stop:
            return int(lowest_group)
        members = self.order[self.group_end[lowest_group] : stop]
        groups = self.group[members]
        prev_groups = self.group[self.previous[members]]
        return int(
            self.group_end[
                np.minimum(groups, prev_groups)[groups != prev_groups].max(
                    initial=lowest_group
                )
            ]
        )

    def _promote(self, parents: np.ndarray, extensions: np.ndarray) -> None:
        """Move `parents` to the top of their groups, creating a new group for each distinct prefix extension."""
        prefixes = self.group[parents].astype(np.int64) << 32 | extensions
        sort_order = prefixes.argsort()
        parents = parents[sort_order]
        prefixes = prefixes[sort_order]
        starts, sizes = find_runs(prefixes >> 32)
        self.group_end[prefixes[starts] >> 32] -= sizes.astype(np.int32)
        split_slots = self.group_end[prefixes >> 32]
        new_slots = split_slots + np.arange(len(parents)) - starts.repeat(sizes)

        old_slots = self.slot[parents]
        self.order[old_slots] = -1
        existing = self.order[new_slots]
        displaced = existing[existing >= 0]
        free_slots = np.sort(old_slots[old_slots < split_slots])
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[new_slots], self.slot[parents] = parents, new_slots
        self._open_groups(parents, new_slots, prefixes)

    def descend(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's first slot, its suffixes, and the rank and end position of each one's repeated prefix."""
        stop, lookback = len(self.order), 1
        while stop > _SENTINELS:
            start = self._independent_from(stop, lookback)
            members = np.sort(self.order[start:stop])
            # Adjacent members of a group repeat the same Lyndon word, and suffixes with more repeats sort higher.
            run_starts = np.flatnonzero(
                np.concatenate([[True], self.previous[members[1:]] != members[:-1]])
            )
            run_ends = np.concatenate([run_starts[1:], [len(members)]]) - 1
            run_lengths = run_ends - run_starts + 1
            prefix_ranks = (
                self.group[members]
                + run_ends.repeat(run_lengths)
                - np.arange(len(members))
            )

            parents = self.previous[members[run_starts]]
            prefix_ends = self.following[members[run_ends]]
            self.following[parents], self.previous[prefix_ends] = prefix_ends, parents
            self._promote(parents, prefix_ranks[run_starts])
            yield start, members, prefix_ranks.astype(np.int32), prefix_ends.repeat(
                run_lengths
            )
            stop, lookback = start, 2 * len(members) + 64


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    ranks = np.zeros(len(text) + _SENTINELS, np.int32)
    order = np.zeros_like(ranks)
    for start, members, prefix_ranks, prefix_ends in reversed(
        list(_LyndonGroups(text).descend())
    ):
        sorted_members = members[
            (prefix_ranks.astype(np.int64) << 32 | ranks[prefix_ends]).argsort()
        ]
        order[start : start + len(members)] = sorted_members
        ranks[sorted_members] = np.arange(start, start + len(members))
    return order[_SENTINELS:] - 1
