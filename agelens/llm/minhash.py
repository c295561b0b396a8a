"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

A signature has one long per band, with the band index in the high bits and one byte per MinHash value in the low
bits. Each long therefore serves as both an LSH bucket key and a group of MinHash values to compare.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from agelens.functions.arrow import to_lists
from agelens.llm.text_batches import HASH_MULTIPLIER, Tokens, hash_strings, map_texts

BANDS_PER_CHECK = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a similarity threshold and the parameters that control recall.

    With the defaults, the probability that a pair shares no bucket is 5e-6 exactly at the threshold and 6e-9 at a
    similarity of 0.85. A lower threshold needs fewer `values_per_band` or more `bands`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    values_per_band: int = 6
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 1 <= self.values_per_band <= 6
            and 1 <= self.bands < 2**15
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1], and a band holds 1 to 6 values: {self}"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all lowercased shingles, flattened in text order, and the count per text.

        An empty text, or one with fewer than `shingle_words` words, yields a single shingle.
        """
        words = Tokens.words(pc.utf8_lower(texts))
        width = self.shingle_words
        word_cnts = words.counts()
        padding = np.maximum(width - word_cnts, 0)
        padded = np.zeros(len(words.codes) + padding.sum(), np.uint64)
        positions = (
            np.arange(len(words.codes)) + (padding.cumsum() - padding)[words.owners]
        )
        padded[positions] = hash_strings(words.vocabulary)[words.codes]

        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            hashes = hashes * HASH_MULTIPLIER + padded[offset : offset + len(hashes)]
        counts = word_cnts + padding - width + 1
        return (
            hashes[
                np.arange(counts.sum())
                + np.repeat(np.arange(len(counts)) * (width - 1), counts)
            ],
            counts,
        )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct column with the text's `shingle_cnt` (including duplicates) and MinHash `signature`."""
        shape = (self.bands, self.values_per_band)
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        ) | np.uint32(1)

        def sketch_texts(texts: pa.Array) -> pa.Array:
            shingles, counts = self.shingles(texts)
            odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            starts = counts.cumsum() - counts
            minima = np.array(
                [
                    np.minimum.reduceat(odd_hashes * factor, starts)
                    for factor in multipliers.ravel()
                ]
            )
            values = (
                ((minima.T * HASH_MULTIPLIER) >> np.uint64(56))
                .astype(np.int64)
                .reshape(len(texts), *shape)
            )
            bands = (values << 8 * np.arange(self.values_per_band)).sum(
                axis=2
            ) | np.arange(self.bands) << 48
            return pa.StructArray.from_arrays(
                [pa.array(counts), to_lists(bands)], ["shingle_cnt", "signature"]
            )

        return map_texts(
            text, sketch_texts, "struct<shingle_cnt: long, signature: array<long>>"
        )

    def _least_matches(self, value_cnt: int) -> int:
        """Return the minimum match count for which the posterior P(similarity >= threshold) is at least `tolerance`.

        Under a uniform prior the similarity follows Beta(m + 1, n - m + 1) after m matches in n values. Its
        mass above t equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        if self.threshold == 1:
            return value_cnt
        trials = value_cnt + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        pmf = (
            math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
            for m in range(value_cnt)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The band slice compared in each pruning round, and the cumulative match count required to pass it."""
        starts = range(0, self.bands, BANDS_PER_CHECK)
        slices = [
            slice(start, min(start + BANDS_PER_CHECK, self.bands)) for start in starts
        ]
        return [
            (band_slice, self._least_matches(band_slice.stop * self.values_per_band))
            for band_slice in slices
        ]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of `signatures` row indices that may reach the threshold (Satuluri and Parthasarathy 2012).

        Each round compares a few bands and drops the pairs that have become unlikely to reach the threshold.
        Byte collisions only make the test more lenient.
        """
        values = (
            signatures.astype("<i8")
            .view(np.uint8)
            .reshape(-1, self.bands, 8)[:, :, : self.values_per_band]
        )
        matches = np.zeros(len(left), np.int64)
        for band_slice, min_matches in self.looks:
            if not len(left):
                break
            band_values = values[:, band_slice].reshape(len(values), -1)
            matches += (band_values[left] == band_values[right]).sum(axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right
