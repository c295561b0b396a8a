"""Utilities for processing Arrow text arrays within tasks, in batches that fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Batches are capped by both text count and size. A text over the byte limit gets its own batch.
MAX_BATCH_TEXTS = 1024
MAX_BATCH_BYTES = 2**19

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _iter_batches(texts: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_limit_idx = np.searchsorted(
            end_offsets,
            (end_offsets[start - 1] if start else 0) + MAX_BATCH_BYTES,
            "right",
        )
        stop = int(np.clip(byte_limit_idx, start + 1, start + MAX_BATCH_TEXTS))
        yield texts[start:stop]
        start = stop


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to batches of full texts as an Arrow UDF, treating null as an empty string."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in _iter_batches(texts)])

    return arrow_udf(apply_in_batches, result_type)(
        make_valid_utf8(coalesce(text, lit("")))
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts, lengths = find_runs(sorted_values)
    return sorted_values[starts], lengths


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded words or lines, in order: token i is `vocabulary[codes[i]]`, from text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    text_cnt: int

    @classmethod
    def _from_lists(cls, token_lists: pa.Array) -> Tokens:
        tokens = token_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        text_indices = (
            pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            len(token_lists),
        )

    @classmethod
    def words(cls, texts: pa.Array) -> Tokens:
        return cls._from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> Tokens:
        """Split texts into lines, skipping empty ones."""
        return cls._from_lists(pc.split_pattern(texts, "\n"))

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.owners, minlength=self.text_cnt)

    def mean_of(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Average `vocab_values` (one per vocabulary entry) over each text's tokens. Texts with no tokens get 0."""
        sums = np.bincount(
            self.owners, np.asarray(vocab_values, np.float64)[self.codes], self.text_cnt
        )
        return sums / np.maximum(self.counts(), 1)
