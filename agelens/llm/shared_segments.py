"""Prefilter a corpus to the segments that may share a byte window with another document.

A window's anchor is its minimizer: the fixed-length substring with the lowest hash (Roberts et al. 2004).
Identical windows have identical anchors, and about fourteen consecutive windows share one; the bytes they span
form a segment. A segment whose anchor occurs in no other document therefore has no cross-document duplicates,
and the rest can be partitioned by anchor for comparison. Finding the shared anchors shuffles a four-byte tag per
anchor. Hash collisions can only cause false positives.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from agelens.functions.numbers import sum_or_zero
from agelens.llm.text_batches import HASH_MULTIPLIER, find_runs, unique_with_counts
from agelens.operators.joins import HotKeys, shuffle_partition_cnt
from agelens.workspace import materialize

MIN_WIDTH = 8
MAX_SEGMENT_WINDOWS = 27

# Target text size of each block of documents, and the number of blocks' worth of anchors per bucket.
BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_BUCKET = 4

# Scan each text in batches of this many windows, so that a position fits in the low bits of a hash.
_WINDOWS_PER_BATCH = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)

_KEY_COLUMNS = ["doc_id", "text_hash"]
_TAG_LISTS_DDL = "block long, bucket long, tags array<int>"


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * HASH_MULTIPLIER
    return hashes ^ hashes >> 32


def _segment_batch(
    text: bytes, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    candidate_cnt = min(MAX_SEGMENT_WINDOWS, width - MIN_WIDTH + 1)
    anchor_bytes = width - candidate_cnt + 1
    words64 = np.ndarray(len(text) - 7, "<u8", text, strides=1).copy()
    hashes = np.zeros(len(text) - anchor_bytes + 1, np.uint64)
    for offset in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
        hashes = _mix_hashes(hashes ^ words64[offset : offset + len(hashes)])

    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while (shift := min(span, candidate_cnt - span)) > 0:
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        span = span + shift
    starts, window_cnts = find_runs(minimizers)
    return (
        starts,
        starts + window_cnts + width - 1,
        _mix_hashes(hashes[minimizers[starts] & _POSITION_MASK]).view(np.int64),
    )


def segment_text(text: bytes, width: int) -> np.ndarray:
    """Return segment start offsets, end offsets and anchors as three rows. Each window belongs to one segment."""
    batches = []
    for offset in range(0, len(text) - width + 1, _WINDOWS_PER_BATCH):
        starts, stops, anchors = _segment_batch(
            text[offset : offset + _WINDOWS_PER_BATCH + width - 1], width
        )
        batches.append([starts + offset, stops + offset, anchors])
    return np.hstack(batches)


def _anchor_addresses(anchors: np.ndarray, bucket_cnt: int) -> np.ndarray:
    """Encode each anchor with its bucket in the high 32 bits and its tag in the low 32 bits."""
    return (anchors >> 32) % bucket_cnt << 32 | anchors & (2**32 - 1)


def _flatten_tags(tag_lists: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the tag lists into parent row indices and unsigned tags."""
    tags = tag_lists["tags"].combine_chunks()
    return pc.list_parent_indices(tags).to_numpy(), tags.flatten().to_numpy().view(
        np.uint32
    )


def _group_tags_by_owner(
    owners: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct owners and the list of tags for each. `owners` must be sorted."""
    starts, _ = find_runs(owners)
    offsets = np.append(starts, len(tags)).astype(np.int32)
    return owners[starts], pa.ListArray.from_arrays(offsets, tags.astype(np.int32))


def _keep_shared_tags(bucket: pa.Table) -> pa.Table:
    rows, tags = _flatten_tags(bucket)
    values, counts = unique_with_counts(tags)
    is_shared = pc.is_in(tags, pa.array(values[counts > 1])).to_numpy(
        zero_copy_only=False
    )
    rows, shared_tags = _group_tags_by_owner(rows[is_shared], tags[is_shared])
    return (
        bucket.select(["block", "bucket"]).take(rows).append_column("tags", shared_tags)
    )


def _split_originals_and_duplicates(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the lowest-id row for each distinct text in a block, and the keys of duplicates with higher ids."""
    first_row_by_text = {}
    duplicate_rows = []
    doc_ids = block["doc_id"].to_numpy()
    for row in doc_ids.argsort().tolist():
        if (
            doc_ids[first_row_by_text.setdefault(block["bytes"][row].as_py(), row)]
            < doc_ids[row]
        ):
            duplicate_rows.append(row)
    return block.take(list(first_row_by_text.values())), block.select(
        _KEY_COLUMNS
    ).take(pa.array(duplicate_rows, pa.int64()))


def _assign_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return `texts` with a `block` column, and the block count. Duplicates are co-located unless salted for skew."""
    sizes = materialize(
        texts.select("text_hash", length("bytes").alias("size")), "text-sizes"
    )
    block_cnt = max(
        math.ceil(sizes.agg(sum_or_zero("size")).first()[0] / BLOCK_BYTES),
        shuffle_partition_cnt(texts),
    )
    salt = pmod(
        F.hash("doc_id"),
        HotKeys(sizes, "text_hash", "size").piece_cnt(col("text_hash")),
    )
    return (
        texts.withColumn("block", pmod(xxhash64("text_hash", salt), lit(block_cnt))),
        block_cnt,
    )


def find_shared_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the segments (`start`, `anchor`, `piece`) of `texts` whose anchors also occur in another text.

    `texts` needs `doc_id` and `text_hash`, which are passed through, and `bytes`, at least `width` bytes long.
    A text detected as a duplicate of one with a lower id is not segmented and gets one row with null segment columns.
    """
    blocks, block_cnt = _assign_blocks(texts)
    bucket_cnt = max(block_cnt // BLOCKS_PER_BUCKET, shuffle_partition_cnt(texts))

    def list_anchors(block: pa.Table) -> pa.Table:
        """List a block's anchor tags by bucket, each at most twice so that frequent anchors cannot skew a bucket."""
        originals, _ = _split_originals_and_duplicates(block)
        anchors = [
            unique_with_counts(segment_text(text.as_py(), width)[2])[0]
            for text in originals["bytes"]
        ]
        addresses, counts = unique_with_counts(
            _anchor_addresses(np.concatenate(anchors), bucket_cnt)
        )
        addresses = addresses.repeat(np.minimum(counts, 2))
        buckets, tags = _group_tags_by_owner(addresses >> 32, addresses)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(buckets)),
                "bucket": buckets,
                "tags": tags,
            }
        )

    def extract_segments(block: pa.Table, shared_tags: pa.Table) -> pa.Table:
        originals, duplicates = _split_originals_and_duplicates(block)
        block_texts = originals["bytes"].to_pylist()
        segments = [segment_text(text, width) for text in block_texts]
        text_indices = np.arange(len(segments)).repeat(
            [text_segments.shape[1] for text_segments in segments]
        )
        segments, (rows, tags) = np.hstack(segments), _flatten_tags(shared_tags)
        shared_addresses = pa.array(shared_tags["bucket"].to_numpy()[rows] << 32 | tags)
        is_shared = pc.is_in(
            _anchor_addresses(segments[2], bucket_cnt), shared_addresses
        ).to_numpy(zero_copy_only=False)
        text_indices, (starts, stops, anchors) = (
            text_indices[is_shared],
            segments[:, is_shared],
        )
        bounds = zip(text_indices.tolist(), starts.tolist(), stops.tolist())
        segment_bytes = pa.array(
            [block_texts[text_idx][start:stop] for text_idx, start, stop in bounds],
            pa.binary(),
        )
        keys = {name: originals[name].take(text_indices) for name in _KEY_COLUMNS}
        shared_segments = pa.table(
            keys | {"start": starts, "anchor": anchors, "piece": segment_bytes}
        )
        return pa.concat_tables(
            [shared_segments, duplicates], promote_options="default"
        )

    tag_lists = blocks.groupBy("block").applyInArrow(list_anchors, _TAG_LISTS_DDL)
    shared_tags = tag_lists.groupBy("bucket").applyInArrow(
        _keep_shared_tags, _TAG_LISTS_DDL
    )
    cogrouped = blocks.groupBy("block").cogroup(shared_tags.groupBy("block"))
    return cogrouped.applyInArrow(
        extract_segments,
        "doc_id long, text_hash long, start long, anchor long, piece binary",
    )
