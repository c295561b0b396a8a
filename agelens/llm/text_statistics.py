"""Language-agnostic text statistics that distinguish prose from lists, noise and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from agelens.functions.arrow import to_lists
from agelens.llm.text_batches import Tokens, hash_strings, map_texts, unique_with_counts

# Byte classes, each measured as a fraction of the text's length.
_SENTENCE_MARKS = ".,;:'\"()-"
_BYTE_KINDS = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "punctuation_share": _SENTENCE_MARKS.encode(),
    "exclamation_share": b"!?",
    "symbol_share": bytes(
        ord(char) for char in string.punctuation if char not in f"{_SENTENCE_MARKS}!?"
    ),
    "non_ascii_share": bytes(range(128, 256)),
}

STATISTICS = (
    "byte_cnt",
    *_BYTE_KINDS,
    "word_cnt",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "capitals_word_share",
    "repeated_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "line_cnt",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def _repetition_ratios(
    text_indices: np.ndarray, codes: np.ndarray, text_cnt: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate 32-bit codes and the relative frequency of its most common code."""
    pairs, counts = unique_with_counts(text_indices << 32 | codes)
    totals = np.maximum(np.bincount(text_indices, minlength=text_cnt), 1)
    max_counts = np.zeros(text_cnt, np.int64)
    np.maximum.at(max_counts, pairs >> 32, counts)
    return np.bincount(pairs >> 32, counts - 1, text_cnt) / totals, max_counts / totals


def _compute_byte_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    sizes = histograms.sum(axis=1)
    shares = {
        name: histograms[:, list(byte_class)].sum(axis=1) / np.maximum(sizes, 1)
        for name, byte_class in _BYTE_KINDS.items()
    }
    return shares | {"byte_cnt": sizes}


def _compute_word_stats(words: Tokens) -> dict[str, np.ndarray]:
    text_indices = words.owners
    codes = words.codes
    counts = words.counts()
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_doubled = (text_indices[1:] == text_indices[:-1]) & (codes[1:] == codes[:-1])
    hashes = hash_strings(words.vocabulary)[codes]
    is_trigram = text_indices[2:] == text_indices[:-2]
    trigrams = (hashes[:-2] ^ hashes[1:-1] >> 11 ^ hashes[2:] >> 22).astype(np.uint32)
    repeated_word_share, top_word_share = _repetition_ratios(
        text_indices, codes, words.text_cnt
    )
    return {
        "word_cnt": counts,
        "mean_word_length": words.mean_of(lengths),
        "short_word_share": words.mean_of(lengths <= 3),
        "long_word_share": words.mean_of(lengths > 20),
        "letterless_word_share": words.mean_of(
            pc.match_substring_regex(words.vocabulary, r"^\PL*$")
        ),
        "capitals_word_share": words.mean_of(pc.utf8_is_upper(words.vocabulary)),
        "repeated_word_share": repeated_word_share,
        "top_word_share": top_word_share,
        "doubled_word_share": np.bincount(text_indices[1:], is_doubled, words.text_cnt)
        / np.maximum(counts, 1),
        "repeated_trigram_share": _repetition_ratios(
            text_indices[2:][is_trigram], trigrams[is_trigram], words.text_cnt
        )[0],
    }


def _compute_line_stats(lines: Tokens, word_cnts: np.ndarray) -> dict[str, np.ndarray]:
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.vocabulary), -1)
    return {
        "line_cnt": lines.counts(),
        "words_per_line": word_cnts / np.maximum(lines.counts(), 1),
        "repeated_line_share": _repetition_ratios(
            lines.owners, lines.codes, lines.text_cnt
        )[0],
        "finished_line_share": lines.mean_of(
            pc.match_substring_regex(last_chars, '[.!?"”。]')
        ),
    }


def _compute_statistics(texts: pa.Array) -> pa.Array:
    stats = _compute_byte_stats(texts) | _compute_word_stats(Tokens.words(texts))
    stats |= _compute_line_stats(Tokens.lines(texts), stats["word_cnt"])
    return to_lists(
        np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)
    )


def text_statistics(text: Column | str) -> Column:
    """Return the `STATISTICS` of the full text as an array column. All values are zero for null or empty text."""
    return map_texts(text, _compute_statistics, "array<float>")
