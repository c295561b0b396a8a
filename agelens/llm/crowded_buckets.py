"""Linear-time pruning of oversized buckets in a similarity join, with no loss of connectivity.

Oversized buckets have two causes, and each has an exact pruning rule:

- The texts are near-duplicates of one original. Each is compared with a central text, its pivot. Jaccard distance
  obeys the triangle inequality, so all texts within half the maximum distance of a pivot match each other. They
  form a cluster (`family`) and need no pairwise comparison.
- The texts only share boilerplate. A text cannot reach the similarity threshold with any other text in an oversized
  bucket if too many of its shingles occur in none of them. Such isolated nodes are removed from these buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    size,
    struct,
)

from agelens.llm.minhash import MinHash
from agelens.llm.text_batches import map_texts
from agelens.operators.joins import HotKeys, lookup
from agelens.workspace import materialize, materialize_narrow


def _shingle_set(text_col: str, minhash: MinHash) -> Column:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, sizes = minhash.shingles(texts)
        return pa.ListArray.from_arrays(
            np.append(0, sizes.cumsum()).astype(np.int32), shingles.view(np.int64)
        )

    return array_distinct(map_texts(text_col, compute_shingles, "array<long>"))


def _select_pivots(entries: DataFrame, entry_cnt: int) -> DataFrame:
    """Select each node's `pivot`: of the nodes sharing a bucket with it, the one with the largest total bucket size."""
    ranks = entries.groupBy("node").agg(struct(F.sum("count"), "node").alias("rank"))
    max_ranks = (
        entries.join(ranks, "node").groupBy("bucket").agg(F.max("rank").alias("rank"))
    )
    joined = lookup(
        entries,
        materialize_narrow(max_ranks, "bucket-heads", entry_cnt),
        "bucket",
        spread_by=["node"],
    )
    return materialize_narrow(
        joined.groupBy("node").agg(F.max("rank")["node"].alias("pivot")),
        "pivots",
        entry_cnt,
    )


def cluster_by_pivot(
    entries: DataFrame, texts: DataFrame, minhash: MinHash, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the cluster (`family`) of each `node` that reaches `min_similarity` with its pivot, and isolated nodes.

    `entries` lists the nodes of each oversized `bucket` with the bucket's `count`. `texts` has each node's `text`.
    """
    shingle_sets = materialize(
        texts.select("node", _shingle_set("text", minhash).alias("shingles")),
        "crowd-shingles",
    )
    pivots = _select_pivots(entries, entries.count())
    pivot_sets = shingle_sets.toDF("pivot", "pivot_shingles").join(
        pivots.select("pivot").distinct(), "pivot"
    )
    pivot_sets = materialize(pivot_sets, "pivot-shingles")
    hot_keys = HotKeys(pivots, "pivot")
    pairs = lookup(
        shingle_sets.join(pivots, "node"),
        pivot_sets,
        "pivot",
        "inner",
        hot_keys,
        spread_by=["node"],
    )
    union_size = size(array_union("shingles", "pivot_shingles"))
    is_similar = (
        size("shingles") + size("pivot_shingles") - union_size
    ) / union_size >= min_similarity
    clusters = pairs.where(is_similar).select("node", col("pivot").alias("family"))

    by_shingle = shingle_sets.select(
        "node", size("shingles").alias("size"), explode("shingles")
    ).groupBy("col")
    doc_freqs = by_shingle.agg(
        count("*").alias("holder_cnt"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unique_cnts = doc_freqs.where("holder_cnt = 1").groupBy("node", "size").count()
    isolated = unique_cnts.where(
        (col("size") - col("count")) / col("size") < minhash.threshold
    ).select("node")
    return materialize(clusters, "families"), isolated


def flag_dominant_cluster_members(
    entries: DataFrame, clusters: DataFrame, isolated: DataFrame
) -> DataFrame:
    """Drop isolated nodes from `entries` and flag the members of each bucket's largest cluster as `is_settled`.

    In the result, `settled_cnt` is the bucket's number of flagged members and `count` the number of remaining ones.
    """
    members = materialize(
        entries.drop("count")
        .join(isolated, "node", "left_anti")
        .join(clusters, "node", "left"),
        "crowd",
    )
    sizes = members.groupBy("bucket", "family").agg(
        count("*").alias("members"), count("family").alias("related")
    )
    bucket_stats = sizes.groupBy("bucket").agg(
        max_by("family", "related").alias("largest"),
        F.max("related").alias("settled_cnt"),
        (F.sum("members") - F.max("related")).alias("count"),
    )
    enriched = lookup(
        members,
        materialize(bucket_stats, "crowded-buckets"),
        "bucket",
        spread_by=["node"],
    )
    in_largest_cluster = coalesce(col("family") == col("largest"), lit(False))
    return enriched.select(
        "bucket", "node", "count", "settled_cnt", in_largest_cluster.alias("is_settled")
    )
