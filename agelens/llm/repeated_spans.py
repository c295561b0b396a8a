"""Exact substring deduplication (Lee et al. 2022): remove substrings that also occur in an earlier document.

A single suffix array would need the whole corpus on one machine. Only suffixes that start with the same byte window
have to be colocated, so the work is partitioned by the anchors from `find_shared_segments`:

1. Deduplicate identical texts and identical segments, recording the first document of each.
2. Send the distinct segments of an anchor to one task, batched with those of other anchors. Equal windows are
   adjacent in the task's suffix array, which identifies the first document of each. Anchors with a single distinct
   segment need no sorting. Anchors with too many are split into sub-buckets by window hash.
3. Join the duplicate-window bitmasks back to the segment occurrences and merge them into spans per document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    substring,
    transform,
    when,
    xxhash64,
)

from agelens.llm.documents import (
    join_attributes,
    digest,
    document_key,
    build_document_key,
    text_or_empty,
)
from agelens.llm.shared_segments import (
    MAX_SEGMENT_WINDOWS,
    MIN_WIDTH,
    find_shared_segments,
)
from agelens.llm.suffix_array import build_suffix_array
from agelens.operators.joins import (
    HotKeys,
    lookup,
    shuffle_partition_cnt,
    unique_column_name,
)
from agelens.workspace import materialize, eager_shuffle_cleanup

WIDTH = 50

# Target number of segments per suffix array (about 2 MB).
SEGMENTS_PER_SORT = 2**15

# Sentinel for a document that is an exact duplicate of an earlier one.
_WHOLE_TEXT = -1

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _mark_repeated_windows(segments: pa.Table, width: int) -> np.ndarray:
    """Return a bitmask per segment flagging the windows that also occur in a segment with a lower `first_id`."""
    text = np.frombuffer(b"".join(segments["piece"].to_pylist()), np.uint8)
    lengths = pc.binary_length(segments["piece"]).to_numpy()
    stops = lengths.cumsum(dtype=np.int32)
    byte_to_segment = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    suffixes = build_suffix_array(text)
    windows = suffixes[suffixes + width <= stops[byte_to_segment[suffixes]]]

    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    is_group_start = np.arange(len(windows)) == 0
    for offset in (*range(0, width - 8, 8), width - 8):
        chunks = uint64_view[windows + offset]
        is_group_start[1:] |= chunks[1:] != chunks[:-1]
    segment_idx = byte_to_segment[windows]
    doc_ids = segments["first_id"].to_numpy()[segment_idx]
    is_duplicate = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            is_group_start.cumsum() - 1
        ]
    )
    bits = 1 << windows - (stops - lengths)[segment_idx]
    return np.bincount(
        segment_idx[is_duplicate], bits[is_duplicate], len(lengths)
    ).astype(np.int32)


def _marks_from_suffix_arrays(
    segments: DataFrame, width: int, batch_size: int
) -> DataFrame:
    """Return the bitmasks (`marks`) of distinct segments (`digest`) that duplicate a window of another segment.

    A segment may appear in more than one row.
    """
    window_cnt = length("piece") - width + 1
    anchors = segments.groupBy("anchor").agg(
        count("*").alias("rivals"), F.sum(window_cnt).alias("windows")
    )
    anchors = materialize(anchors.where("rivals > 1"), "anchors")
    candidates = lookup(
        segments,
        anchors,
        "anchor",
        "inner",
        HotKeys(anchors, "anchor", "rivals"),
        spread_by=["piece"],
    )

    def hash_to_bucket(start: Column) -> Column:
        return pmod(
            xxhash64(substring("piece", start, width)),
            ceil(col("windows") / batch_size),
        )

    window_buckets = array_distinct(
        transform(sequence(lit(1), window_cnt), hash_to_bucket)
    )
    buckets = when(col("rivals") > batch_size, window_buckets).otherwise(array(lit(0)))
    (candidate_cnt,) = anchors.agg(F.sum("rivals")).first()
    batch_cnt = max(
        math.ceil((candidate_cnt or 0) / batch_size), shuffle_partition_cnt(segments)
    )
    # Small buckets are batched together, while each large bucket gets its own batch.
    bucket_key = xxhash64("anchor", "cell")
    batch_id = when(col("rivals") > batch_size / 8, bucket_key).otherwise(
        pmod(bucket_key, lit(batch_cnt))
    )
    batches = (
        candidates.withColumn("cell", explode(buckets))
        .select(batch_id.alias("lot"), "piece", "first_id")
        .groupBy("lot")
    )

    def mark_batch(batch: pa.Table) -> pa.Table:
        masks = _mark_repeated_windows(batch, width)
        return pa.table({"piece": batch["piece"], "marks": masks}).filter(masks != 0)

    return batches.applyInArrow(mark_batch, "piece binary, marks int").select(
        digest("piece").alias("digest"), "marks"
    )


def _marks_by_document(docs: DataFrame, width: int, batch_size: int) -> DataFrame:
    """Return a `marked` array for each document (`key`) with duplicate content.

    Each entry is either a segment's start offset packed with its window bitmask, or `_WHOLE_TEXT`.
    """
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    texts = (
        texts.select("key.doc_id", "key.text_hash", "bytes")
        .dropna()
        .where(length("bytes") >= width)
    )
    shared = materialize(find_shared_segments(texts, width), "segment-occurrences")
    occurrences = shared.where("piece IS NOT NULL")
    duplicate_docs = shared.where("start IS NULL")
    segments = occurrences.groupBy("anchor", "piece").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("uses")
    )
    segments = materialize(segments, "segments")

    repeated = segments.where("uses > 1").select(
        digest("piece").alias("digest"), "first_id", "uses"
    )
    matches = repeated.unionByName(
        _marks_from_suffix_arrays(segments, width, batch_size), allowMissingColumns=True
    )
    segment_masks = matches.groupBy("digest").agg(
        F.min("first_id").alias("first_id"),
        F.max("uses").alias("uses"),
        bit_or("marks").alias("marks"),
    )
    segment_masks = materialize(segment_masks, "segment-marks")

    full_mask = expr(f"shiftleft(1, length(piece) - {width - 1}) - 1").alias(
        "all_windows"
    )
    positions = occurrences.select(
        "doc_id", "text_hash", "start", digest("piece").alias("digest"), full_mask
    )
    hot_keys = HotKeys(segment_masks, "digest", "uses")
    joined = lookup(
        positions,
        segment_masks.drop("uses"),
        "digest",
        "inner",
        hot_keys,
        spread_by=["doc_id", "start"],
    )
    mask = when(col("doc_id") > col("first_id"), col("all_windows")).otherwise(
        col("marks")
    )
    entries = joined.where(mask != 0).select(
        "doc_id", "text_hash", (shiftleft("start", 32) + mask).alias("entry")
    )
    entries = entries.union(
        duplicate_docs.select("doc_id", "text_hash", lit(_WHOLE_TEXT))
    )
    marked_docs = entries.groupBy("doc_id", "text_hash").agg(
        collect_set("entry").alias("marked")
    )
    return marked_docs.select(
        build_document_key(col("doc_id"), col("text_hash")).alias("key"), "marked"
    )


def _merge_spans(marks: np.ndarray, byte_cnt: int, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent marked windows into maximal byte spans."""
    if _WHOLE_TEXT in marks:
        return [(0, byte_cnt)]
    marks = np.sort(marks)[:, None]
    offsets = np.arange(MAX_SEGMENT_WINDOWS)
    windows = ((marks >> 32) + offsets)[marks >> offsets & 1 == 1]
    gaps = np.flatnonzero(np.diff(windows) > width)
    return list(
        zip(
            windows[np.append(0, gaps + 1)].tolist(),
            (windows[np.append(gaps, -1)] + width).tolist(),
        )
    )


def _strip_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))


def remove_repeated_spans(
    docs: DataFrame, width: int = WIDTH, batch_size: int = SEGMENTS_PER_SORT
) -> DataFrame:
    """Add each document's `removed` UTF-8 byte spans (`start`, exclusive `stop`) and its remaining bytes (`kept`).

    A byte is removed if it lies in a `width`-byte substring that also occurs in a document with a smaller id.
    Substrings are matched against the original input and never cross document boundaries. Repeats within one id are
    kept, so duplicate rows get the same result. Rows with a null id are excluded from matching, and null text is
    treated as empty. `kept` is binary because a span may end inside a multibyte character.
    """
    if width < MIN_WIDTH:
        raise ValueError(f"Repeats must have at least {MIN_WIDTH} bytes, not {width}")

    def strip_batch(texts: pa.Array, batch_marks: pa.Array) -> pa.Array:
        spans = [
            (
                _merge_spans(doc_marks.values.to_numpy(), byte_cnt, width)
                if doc_marks.is_valid
                else []
            )
            for doc_marks, byte_cnt in zip(
                batch_marks, pc.binary_length(texts).to_pylist()
            )
        ]
        stripped = pa.array(
            (
                _strip_spans(text.as_py(), doc_spans)
                for text, doc_spans in zip(texts, spans)
            ),
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [pa.array(spans, _SPANS), stripped], ["removed", "kept"]
        )

    repeats_col = unique_column_name("repeats", docs)
    with eager_shuffle_cleanup(docs.sparkSession):
        marks = materialize(
            _marks_by_document(docs, width, batch_size).toDF("key", repeats_col),
            "document-marks",
        )
    strip_udf = arrow_udf(
        strip_batch, "removed array<struct<start: long, stop: long>>, kept binary"
    )
    return (
        join_attributes(docs, marks)
        .withColumn(repeats_col, strip_udf(text_or_empty().cast("binary"), repeats_col))
        .withColumns(
            {"removed": col(repeats_col)["removed"], "kept": col(repeats_col)["kept"]}
        )
        .drop(repeats_col)
    )
