"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian pruning.

1. Deduplicate identical texts, keeping a count of each.
2. Bucket texts by the bands of their MinHash signatures (LSH). Large buckets are pruned as described in
   `crowded_buckets`. The remainder is split into chunks, and each pair of chunks is a tile processed by one task.
3. Within each tile, compare signatures incrementally and prune pairs that are unlikely to reach the threshold.
   A pair is assigned to its first matching band, so it is evaluated only once.
4. Only then shuffle the texts, and verify the remaining candidate pairs on their full shingle sets.
5. Emit a link count per text and a spanning forest from each block of verified pairs, rather than the pairs
   themselves. The connected components of these forests are the similarity classes.

The cost is quadratic only for texts that are similar to many others but not close to their pivot, and that work
consists of bitwise operations distributed across all executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from agelens.functions.arrow import to_matrix
from agelens.llm.components import connected_components
from agelens.llm.crowded_buckets import cluster_by_pivot, flag_dominant_cluster_members
from agelens.llm.documents import join_attributes, digest, document_key, text_or_empty
from agelens.llm.minhash import MinHash
from agelens.llm.text_batches import unique_with_counts
from agelens.operators.joins import HotKeys, lookup, unique_column_name
from agelens.operators.small_tables import create_small_table
from agelens.workspace import materialize, materialize_narrow, eager_shuffle_cleanup

CHUNK_TEXTS = 512

# A block compares two groups of texts, each with start offsets that span at most this many shingles.
BLOCK_SHINGLES = 2**18

# Intersect bitsets in batches of this many 64-bit words.
WORDS_PER_BATCH = 2**20


def _sketch_distinct_texts(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one `node` per distinct text, with its lowest document `key`, row count (`copies`) and sketch."""
    sketches = docs.select(
        digest(text_or_empty()), document_key(), minhash.sketch("text")
    ).toDF("digest", "key", "sketch")
    texts = sketches.groupBy("digest").agg(
        F.min("key").alias("key"),
        count("*").alias("copies"),
        first("sketch").alias("sketch"),
    )
    node = monotonically_increasing_id().alias("node")
    return materialize(
        texts.select(node, "digest", "key", "copies", "sketch.*"), "sketches"
    )


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto `nodes` by `key`. Duplicate rows in `docs` produce duplicate output rows."""
    return nodes.join(
        docs.select(
            document_key().alias("key"), make_valid_utf8(text_or_empty()).alias("text")
        ),
        "key",
    )


def _build_bucket_members(
    docs: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    chunk_texts: int,
    pivot_threshold: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all multi-text buckets (see `flag_dominant_cluster_members`) and the pivot clusters."""
    entries = texts.select("node", explode("signature").alias("bucket"))
    buckets = materialize(
        entries.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    members = lookup(
        entries,
        buckets,
        "bucket",
        "inner",
        HotKeys(buckets, "bucket", "count"),
        spread_by=["node"],
    )
    is_large = col("count") > chunk_texts
    default_cols = {"settled_cnt": lit(0), "is_settled": lit(False)}
    if not (large_member_cnt := buckets.where(is_large).agg(F.sum("count")).first()[0]):
        return members.withColumns(default_cols), create_small_table(
            docs.sparkSession, [], "node long, family long"
        )

    members = materialize(members, "bucket-members")
    large_members = members.where(is_large)
    small_members = members.where(~is_large).withColumns(default_cols)
    keys = materialize_narrow(
        texts.select("node", "key").join(large_members, "node", "left_semi"),
        "crowd-keys",
        large_member_cnt,
    )
    clusters, unclustered = cluster_by_pivot(
        large_members, _with_texts(keys, docs).distinct(), minhash, pivot_threshold
    )
    return (
        small_members.unionByName(
            flag_dominant_cluster_members(large_members, clusters, unclustered)
        ),
        clusters,
    )


def _tiles(
    members: DataFrame, texts: DataFrame, families: DataFrame, chunk_texts: int
) -> DataFrame:
    """Collect the `members` of each pair of chunks in a bucket.

    Dominant-cluster members go in the last chunks, which are never paired with each other.
    """
    regular_chunks, dominant_chunks = (
        ceil(col(name) / chunk_texts) for name in ("count", "settled_cnt")
    )
    chunk_cnt = regular_chunks + dominant_chunks
    node_hash = xxhash64("node")
    chunk = when(
        col("is_settled"), regular_chunks + pmod(node_hash, dominant_chunks)
    ).otherwise(pmod(node_hash, regular_chunks))
    paired_chunks = sequence(
        lit(0), when(col("is_settled"), regular_chunks).otherwise(chunk_cnt) - 1
    )
    replicated = (
        members.where("count > 0")
        .join(texts.select("node", "shingle_cnt", "signature"), "node")
        .join(families, "node", "left")
        .select("*", chunk.alias("chunk"), explode(paired_chunks).alias("facing"))
    )
    tile = least("chunk", "facing") * chunk_cnt + greatest("chunk", "facing")
    cluster_id = coalesce("family", -1 - col("node")).alias("kin")
    return replicated.groupBy(
        "bucket",
        tile.alias("tile"),
        (col("chunk") == col("facing")).alias("is_diagonal"),
    ).agg(
        sort_array(
            collect_list(
                struct("chunk", "node", cluster_id, "shingle_cnt", "signature")
            )
        ).alias("members")
    )


def _generate_candidate_pairs(
    chunks: np.ndarray, is_diagonal: bool, exclusion_keys: Iterable[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return a tile's candidate pairs, excluding those that share a pivot cluster or an earlier band."""
    indices = np.arange(len(chunks))
    left, right = np.nonzero(
        indices[:, None] < indices if is_diagonal else chunks[:, None] < chunks
    )
    for keys in exclusion_keys:
        is_new = keys[left] != keys[right]
        left, right = left[is_new], right[is_new]
        if not len(left):
            break
    return left, right


def _iter_pair_blocks(
    left: np.ndarray, right: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split pairs into blocks of bounded text size, yielding member indices and a bit-packed adjacency matrix."""
    adjacency = np.zeros((len(sizes), len(sizes)), bool)
    adjacency[left, right] = True
    paired_sizes = sizes * (adjacency.any(axis=0) | adjacency.any(axis=1))
    group_ids = (paired_sizes.cumsum() - paired_sizes) // BLOCK_SHINGLES
    for low, high in combinations_with_replacement(sorted(set(group_ids.tolist())), 2):
        pairs = adjacency & (group_ids == low)[:, None] & (group_ids == high)
        if len(members := np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))):
            yield members, np.packbits(pairs[np.ix_(members, members)], axis=1)


def _filter_candidate_pairs(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Prune candidate pairs and return one row per text and verification block, with `partners` as a hex bitmask."""

    def prune_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, rows = batch["members"].flatten(), []
            chunks, nodes, cluster_ids, sizes = (
                field.to_numpy() for field in members.flatten()[:4]
            )
            signatures = to_matrix(members.field("signature"))
            start = 0
            tile_keys = (
                batch[name].to_pylist() for name in ("bucket", "tile", "is_diagonal")
            )
            for bucket, tile, is_diagonal, size in zip(
                *tile_keys, batch["members"].value_lengths().to_pylist()
            ):
                span = slice(start, start + size)
                start = start + size
                candidates = _generate_candidate_pairs(
                    chunks[span],
                    is_diagonal,
                    chain([cluster_ids[span]], signatures[span].T[: bucket >> 48]),
                )
                left, right = minhash.prune(signatures[span], *candidates)
                for block, (indices, adjacency) in enumerate(
                    _iter_pair_blocks(left, right, sizes[span]) if len(left) else ()
                ):
                    for slot, node in enumerate(nodes[span][indices].tolist()):
                        rows.append(
                            (
                                bucket,
                                tile,
                                block,
                                slot,
                                node,
                                adjacency[slot].tobytes().hex(),
                            )
                        )
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)),
                    ["bucket", "tile", "block", "slot", "node", "partners"],
                )

    return tiles.mapInArrow(
        prune_tiles,
        "bucket long, tile long, block long, slot long, node long, partners string",
    )


def _jaccard_similarities(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's Jaccard similarity using bitsets over the shingles shared by at least two texts."""
    shingle_sets = [
        unique_with_counts(text_shingles)[0]
        for text_shingles in np.split(shingles, sizes.cumsum()[:-1])
    ]
    values, text_cnts = unique_with_counts(np.concatenate(shingle_sets))
    shared_shingles = values[text_cnts > 1]
    bitsets = np.zeros((len(shingle_sets), len(shared_shingles) // 64 + 1), np.uint64)
    for bitset, shingle_set in zip(bitsets, shingle_sets):
        is_present = np.zeros(64 * len(bitset), bool)
        indices = np.searchsorted(shared_shingles, shingle_set)
        is_present[
            indices[np.searchsorted(shared_shingles, shingle_set, "right") > indices]
        ] = True
        bitset[:] = np.packbits(is_present).view(np.uint64)

    batch_size = max(WORDS_PER_BATCH // bitsets.shape[1], 1)
    intersection_sizes = np.zeros(len(left), np.int64)
    for pairs in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        intersection_sizes[pairs] = np.bitwise_count(
            bitsets[left[pairs]] & bitsets[right[pairs]]
        ).sum(axis=1)
    set_sizes = np.array(list(map(len, shingle_sets)))
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return, for each of `size` nodes, the lowest index in its connected component."""
    roots = np.arange(size)
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _verify_block(members: pa.StructArray, minhash: MinHash) -> np.ndarray:
    """Verify a block's pairs and return the node, root node and link count of each linked text as three rows."""
    nodes = members.field("node").to_numpy()
    doc_cnts = members.field("copies").to_numpy()
    adjacency = np.frombuffer(
        bytes.fromhex("".join(members.field("partners").to_pylist())), np.uint8
    )
    left, right = np.nonzero(np.unpackbits(adjacency).reshape(len(nodes), -1))
    is_linked = (
        _jaccard_similarities(*minhash.shingles(members.field("text")), left, right)
        >= minhash.threshold
    )
    left, right = left[is_linked], right[is_linked]
    link_cnts = np.bincount(left, doc_cnts[right], len(nodes)) + np.bincount(
        right, doc_cnts[left], len(nodes)
    )
    return np.array(
        [
            nodes,
            nodes[_find_component_roots(len(nodes), left, right)],
            link_cnts.astype(np.int64),
        ]
    )[:, link_cnts > 0]


def _verify_links(
    docs: DataFrame, texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify candidates and return a linked-document count and a spanning forest edge per linked text and block."""
    candidate_texts = _with_texts(
        candidates.join(texts.select("node", "key", "copies"), "node"), docs
    )
    # Use collect_set because duplicate input rows join the same text more than once.
    members = sort_array(
        collect_set(struct("slot", "node", "copies", "partners", "text"))
    )
    blocks = candidate_texts.groupBy("bucket", "tile", "block").agg(
        members.alias("members")
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verified = np.hstack(
                [_verify_block(block.values, minhash) for block in batch["members"]]
            )
            yield pa.record_batch(list(verified), ["node", "other", "links"])

    return blocks.select("members").mapInArrow(
        verify_batches, "node long, other long, links long"
    )


def _build_cluster_links(texts: DataFrame, families: DataFrame) -> DataFrame:
    """Return the links within each pivot cluster, with edges to the pivot, in the schema of `_verify_links`."""
    members = families.join(texts.select("node", "copies"), "node")
    totals = members.groupBy("family").agg(F.sum("copies").alias("total"))
    with_totals = lookup(
        members, totals, "family", hot=HotKeys(families, "family"), spread_by=["node"]
    )
    return with_totals.select(
        "node",
        col("family").alias("other"),
        (col("total") - col("copies")).alias("links"),
    )


def _compute_similarity_classes(
    docs: DataFrame, minhash: MinHash, chunk_texts: int, pivot_threshold: float
) -> DataFrame:
    """Return each text's `digest`, `copies`, `n_links`, lowest document `key` and class representative key (`leader`).

    Classes are correct for any `pivot_threshold` at or above the similarity threshold. Correct link counts require
    it to be at least halfway between that threshold and 1.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = _sketch_distinct_texts(docs, minhash)
        members, clusters = _build_bucket_members(
            docs, texts, minhash, chunk_texts, pivot_threshold
        )
        candidates = _filter_candidate_pairs(
            _tiles(members, texts, clusters, chunk_texts), minhash
        )
        verified = _verify_links(docs, texts, candidates, minhash)
        links = materialize(
            verified.union(_build_cluster_links(texts, clusters)), "links"
        )
    linked = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = linked.join(connected_components(links), "node").join(
        texts.select("node", "key"), "node"
    )
    linked = materialize_narrow(linked, "linked-texts", link_cnt := links.count())

    representatives = materialize_narrow(
        linked.groupBy("component").agg(F.min("key").alias("leader")),
        "leaders",
        link_cnt,
    )
    assignments = lookup(
        linked, representatives, "component", spread_by=["node"]
    ).select("node", "links", "leader")
    return texts.join(assignments, "node", "left").select(
        "digest",
        "copies",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        "key",
        coalesce("leader", "key").alias("leader"),
    )


def with_similarity_classes(
    docs: DataFrame, minhash: MinHash = MinHash(), chunk_texts: int = CHUNK_TEXTS
) -> DataFrame:
    """Add `class_id` and `n_links`, the number of other rows that meet the similarity threshold, to each row.

    A class is a connected component of linked rows. Its id is its lowest `doc_id`, or null if all ids are null.
    Duplicate rows are linked like any other identical texts. Matching ignores case and the type of whitespace.
    Texts shorter than `shingle_words` words are linked if they have the same words, so null, empty and blank texts
    form one class.
    """
    classes = materialize(
        _compute_similarity_classes(
            docs, minhash, chunk_texts, (1 + minhash.threshold) / 2
        ),
        "classes",
    )
    attributes = classes.select(
        col("digest").alias("key"), col("leader.doc_id").alias("class_id"), "n_links"
    )
    return join_attributes(
        docs, attributes, digest(text_or_empty()), HotKeys(classes, "digest", "copies")
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), chunk_texts: int = CHUNK_TEXTS
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the lowest id in each class (see `with_similarity_classes`).

    Null ids sort last, and ties on id are broken by a hash of the row.
    """
    key_col = unique_column_name("key", docs)
    rank_col = unique_column_name("place", docs)
    classes = _compute_similarity_classes(docs, minhash, chunk_texts, minhash.threshold)
    representatives = classes.where("key = leader").select(col("key").alias(key_col))
    other_columns = to_json(struct("*").dropFields("text"))
    return (
        docs.withColumns({key_col: document_key(), rank_col: xxhash64(other_columns)})
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .where(col(rank_col) == 1)
        .join(representatives, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
