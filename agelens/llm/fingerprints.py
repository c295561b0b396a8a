"""Homomorphic multiset hashes of documents (Bellare and Micciancio 1997; Lewi et al. 2019).

Each paragraph (non-empty line) is hashed to a wide vector, and a document's fingerprint is the sum of these
vectors modulo 2^32. Documents with the same multiset of paragraphs therefore have equal fingerprints, regardless
of order. Inserting or deleting paragraphs adds or subtracts their fingerprint without rehashing the rest of the
text, and the sum over a table identifies its paragraphs however they are distributed across documents and files.

The first lanes are uniformly random and determine equality. In the rest, each paragraph adds plus or minus the
square root of its length, giving a random projection of the multiset that is used to estimate document similarity.
The width protects against accidental collisions, not adversarial ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from agelens.functions.arrow import to_lists
from agelens.llm.text_batches import Tokens, map_texts, find_runs

EQUALITY_LANES = 32
SIMILARITY_LANES = 128
LANES = EQUALITY_LANES + SIMILARITY_LANES

PARAGRAPHS_PER_BATCH = 4096


def _paragraph_vectors(paragraphs: list[bytes]) -> np.ndarray:
    byte_cnt = 4 * EQUALITY_LANES + SIMILARITY_LANES // 8
    digests = b"".join(
        hashlib.shake_128(paragraph).digest(byte_cnt) for paragraph in paragraphs
    )
    uniform, sign_bits = np.hsplit(
        np.frombuffer(digests, np.uint8).reshape(-1, byte_cnt), [4 * EQUALITY_LANES]
    )
    weights = np.sqrt(list(map(len, paragraphs))).round().astype(np.int32)[:, None]
    return np.hstack(
        [
            uniform.view("<i4"),
            np.where(np.unpackbits(sign_bits, axis=1), weights, -weights),
        ]
    )


def _sum_paragraph_vectors(texts: pa.Array) -> pa.Array:
    lines = Tokens.lines(texts)
    sums = np.zeros((len(texts), LANES), np.int32)
    paragraphs = lines.vocabulary.cast(pa.large_binary())
    for start in range(0, len(lines.codes), PARAGRAPHS_PER_BATCH):
        batch = slice(start, start + PARAGRAPHS_PER_BATCH)
        vectors = _paragraph_vectors(paragraphs.take(lines.codes[batch]).to_pylist())
        doc_indices = lines.owners[batch]
        run_starts, _ = find_runs(doc_indices)
        sums[doc_indices[run_starts]] += np.add.reduceat(
            vectors, run_starts, dtype=np.int32
        )
    return to_lists(sums)


def _wrap_to_int32(lane: Column) -> Column:
    """Reduce a long modulo 2^32 and return it as a signed int."""
    return shiftright(shiftleft(lane, 32), 32).cast("int")


def fingerprint(text: Column | str) -> Column:
    """Hash a text of any length to an array of `LANES` ints. Null or empty text yields all zeros."""
    return map_texts(text, _sum_paragraph_vectors, "array<int>")


def add_fingerprints(base: Column, inserted: Column) -> Column:
    """Return the fingerprint `base` after inserting, at any position, paragraphs with the fingerprint `inserted`."""
    return zip_with(
        base, inserted, lambda lane, delta: _wrap_to_int32(lane.cast("long") + delta)
    )


def subtract_fingerprints(base: Column, deleted: Column) -> Column:
    """Return the fingerprint `base` after deleting paragraphs with the fingerprint `deleted`."""
    return zip_with(
        base, deleted, lambda lane, delta: _wrap_to_int32(lane.cast("long") - delta)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction (0 to 1) of two documents' bytes in shared paragraphs, with an error of about 0.09.

    Returns exactly 1 for equal fingerprints, including those of two empty texts, and 0 if only one text is empty.
    """

    def sum_lanes(combine) -> Column:
        lanes = [
            F.slice(side, EQUALITY_LANES + 1, SIMILARITY_LANES).cast("array<double>")
            for side in (left, right)
        ]
        return aggregate(
            zip_with(*lanes, combine), lit(0.0), lambda acc, lane: acc + lane
        )

    similarity = try_divide(
        2 * sum_lanes(lambda x, y: x * y), sum_lanes(lambda x, y: x * x + y * y)
    )
    return when(left == right, 1.0).otherwise(greatest(similarity, lit(0.0)))


def to_hex(lanes: Column) -> Column:
    """Encode the lanes as a lowercase hex string with eight digits per lane."""
    digits = transform(
        lanes, lambda lane: lpad(F.hex(lane.bitwiseAND(lit(2**32 - 1))), 8, "0")
    )
    return lower(array_join(digits, ""))


def table_fingerprints(docs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the `fingerprint` of all paragraphs per group, or for the whole table if `group_cols` is empty.

    Duplicate rows are all counted, and an empty table yields no rows. Lanes are summed with partial aggregation,
    so groups can be arbitrarily large.
    """
    lanes = docs.select(
        struct(*group_cols).alias("group"),
        posexplode(fingerprint("text")).alias("lane", "value"),
    )
    lane_sum = pmod(F.sum(col("value").cast("decimal(20)")), lit(2**32)).cast("long")
    sums = lanes.groupBy("group", "lane").agg(_wrap_to_int32(lane_sum).alias("value"))
    sorted_lanes = sort_array(collect_list(struct("lane", "value")))
    return (
        sums.groupBy("group")
        .agg(sorted_lanes["value"].alias("fingerprint"))
        .select("group.*", "fingerprint")
    )
