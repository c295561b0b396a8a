"""Exact two-pass nearest-neighbour search over labelled users, by Jaccard similarity of their installed apps.

Nearly all users share some popular app, so a join on apps would be close to a cross join. Instead:

1. Users are sorted by MinHash signature, which groups similar app lists, as in an LSH forest (Bawa, Condie and
   Ganesan 2005). Each of several such orderings is split into blocks, and a query user is compared with the labelled
   users in their blocks. The k-th highest similarity found is a lower bound for all their true top-k neighbours.
2. Both cohorts are split into tiles by app list length, and each tile is materialized once, as a single row. Tasks
   read every pair of tiles and compare all users that the length filter (Bayardo, Ma and Srikant 2007) cannot
   prune. A task emits only the top-k pairs that meet the lower bound. Disk usage is therefore linear in the number
   of users and task memory is constant, while compute approaches the product of the two cohort sizes.

Blocks and tiles are assigned by row number, so popular apps and identical lists cannot skew their sizes.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    least,
    lit,
    size,
    transform,
    when,
)

from agelens.functions.app_lists import distinct_apps
from agelens.operators.installs import filter_nonempty_app_lists
from agelens.operators.matrix import TEST, TRAIN, union_cohorts, filter_cohort
from agelens.operators.numbering import with_row_number
from agelens.workspace import materialize

NEIGHBOUR_CNT = 10

# More orderings or larger blocks give tighter lower bounds at a proportional cost. Neither changes the result.
ORDERING_CNT = 8
BLOCK_USERS = 1024
HASHES_PER_ORDERING = 6

# A block's app lists are converted to indicator matrices in chunks of this many apps.
APPS_PER_CHUNK = 2048

BLOCKS_PER_TILE = 8
QUERY_USERS_PER_CHUNK = 128

# If more than this fraction of two tiles' user pairs share an app, a matrix product is faster than an inverted index.
COMMON_PAIR_SHARE = 0.002

_MATCH_COLUMN_TYPES = {
    "uid": "long",
    "neighbour_uid": "long",
    "age_group": "int",
    "shared_cnt": "int",
    "jaccard": "double",
}
_MATCHES_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in _MATCH_COLUMN_TYPES.items()
)


def _assign_blocks(users: DataFrame, order_cnt: int, block_users: int) -> DataFrame:
    """Assign users to (`ordering`, `block`, `piece`) groups of at most `block_users` users per cohort."""

    def min_hash(seed: int) -> Column:
        return array_min(
            transform("apps", lambda app: F.hash("ordering", lit(seed), app))
        )

    signatures = users.withColumn(
        "ordering", explode(lit(list(range(order_cnt))))
    ).select(
        "ordering",
        "cohort",
        "uid",
        array(*map(min_hash, range(HASHES_PER_ORDERING))).alias("signature"),
    )
    sort_keys = ["ordering", "signature", F.hash("ordering", "uid"), "uid", "cohort"]
    numbered = with_row_number(
        materialize(signatures, "signatures"), sort_keys, "place", start=0
    ).drop("signature")
    numbered = with_row_number(
        numbered, ["place"], "own_place", start=0, within="cohort"
    )

    labelled_cnt = max(filter_cohort(users, TRAIN).count(), 1)
    block_cnt = math.ceil(labelled_cnt / block_users)
    cohort_index = col("own_place")
    labelled_before = when(col("cohort") == TRAIN, cohort_index).otherwise(
        col("place") - cohort_index
    )
    rank = least(
        labelled_before - col("ordering").cast("long") * labelled_cnt,
        lit(labelled_cnt - 1),
    )
    numbered = numbered.withColumn("block", floor(rank * block_cnt / labelled_cnt))

    queries = filter_cohort(numbered, TEST).withColumn(
        "piece", floor(cohort_index / block_users)
    )
    group_keys = queries.select("ordering", "block", "piece").distinct()
    members = queries.unionByName(
        filter_cohort(numbered, TRAIN).join(group_keys, ["ordering", "block"])
    )
    return members.drop("place", "own_place")


def _count_shared_apps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Count the shared apps for every pair of lists from `left` and `right`. Runs on executors."""
    left_apps = pc.list_flatten(left).unique()
    common_apps = left_apps.filter(pc.is_in(left_apps, pc.list_flatten(right)))

    def build_indicator_matrix(
        app_lists: pa.ChunkedArray, app_chunk: pa.Array
    ) -> np.ndarray:
        matrix = np.zeros((len(app_lists), len(app_chunk) + 1), np.float32)
        columns = pc.index_in(pc.list_flatten(app_lists), app_chunk).fill_null(-1)
        matrix[pc.list_parent_indices(app_lists).to_numpy(), columns.to_numpy()] = 1
        return matrix[:, :-1]

    shared_cnts = np.zeros((len(left), len(right)), np.int32)
    for chunk in (
        common_apps[start : start + APPS_PER_CHUNK]
        for start in range(0, len(common_apps), APPS_PER_CHUNK)
    ):
        shared_cnts += (
            build_indicator_matrix(left, chunk) @ build_indicator_matrix(right, chunk).T
        ).astype(np.int32)
    return shared_cnts


def _rank_neighbours(matches: DataFrame, neighbour_cnt: int) -> DataFrame:
    similarity_window = Window.partitionBy("uid").orderBy(
        desc("jaccard"), "neighbour_uid"
    )
    return (
        matches.withColumn("neighbour_rank", dense_rank().over(similarity_window))
        .where(col("neighbour_rank") <= neighbour_cnt)
        .select(
            "uid",
            "neighbour_rank",
            "neighbour_uid",
            "age_group",
            "shared_cnt",
            "jaccard",
        )
        .distinct()
    )


def _find_neighbours_in_blocks(members: DataFrame, neighbour_cnt: int) -> DataFrame:
    """Return each query user's top-k neighbours among the labelled users in their blocks."""

    def compare_block(block: pa.Table) -> pa.Table:
        queries, labelled = (
            block.filter(pc.equal(block["cohort"], name)).sort_by("uid")
            for name in (TEST, TRAIN)
        )
        shared_cnts = _count_shared_apps(queries["apps"], labelled["apps"])
        shared_cnts[
            queries["uid"].to_numpy()[:, None] == labelled["uid"].to_numpy()
        ] = 0
        sizes = (
            pc.list_value_length(side["apps"]).to_numpy()
            for side in (queries, labelled)
        )
        jaccard = shared_cnts / (np.add.outer(*sizes) - shared_cnts)
        top_k = np.argsort(-jaccard, axis=1, kind="stable")[:, :neighbour_cnt]
        rows, ranks = np.nonzero(np.take_along_axis(jaccard, top_k, axis=1))
        pairs = rows, top_k[rows, ranks]
        neighbours = labelled.select(["uid", "age_group"]).take(pairs[1]).columns
        return pa.table(
            [
                queries["uid"].take(rows),
                *neighbours,
                shared_cnts[pairs],
                jaccard[pairs],
            ],
            list(_MATCH_COLUMN_TYPES),
        )

    return _rank_neighbours(
        members.groupBy("ordering", "block", "piece").applyInArrow(
            compare_block, _MATCHES_DDL
        ),
        neighbour_cnt,
    )


def _tiles(users: DataFrame, tile_size: int, output_col: str) -> DataFrame:
    """Group users into tiles by app list length and materialize each tile as a pickled batch in `output_col`."""

    def serialize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.drop_columns("tile").sort_by("uid")
        columns = {
            column: tile[column].combine_chunks() for column in tile.column_names
        }
        encoded_apps = pa.ListArray.from_arrays(
            columns["apps"].offsets, columns["apps"].values.dictionary_encode()
        )
        return pa.table(
            {
                output_col: [
                    pickle.dumps(pa.record_batch(columns | {"apps": encoded_apps}))
                ]
            }
        )

    numbered = with_row_number(users, [size("apps"), "uid"], "tile", start=0)
    tiled = numbered.withColumn("tile", floor(col("tile") / tile_size))
    return materialize(
        tiled.groupBy("tile").applyInArrow(serialize_tile, f"{output_col} binary"),
        "tiles",
    )


def _count_shared_apps_in_chunks(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the offset of each chunk of `left` and its pairwise shared app counts with `right`. Runs on executors."""
    left_flat = left.flatten()
    right_flat = right.flatten()
    missing_code = len(right_flat.dictionary)
    left_apps = (
        pc.index_in(left_flat.dictionary, right_flat.dictionary)
        .fill_null(missing_code)
        .take(left_flat.indices)
        .to_numpy()
    )
    right_apps = right_flat.indices.to_numpy()
    left_rows = left.value_parent_indices().to_numpy()
    right_rows = right.value_parent_indices().to_numpy()
    posting_cnts = np.bincount(right_apps, minlength=missing_code + 1)
    pair_cnts = posting_cnts * np.bincount(left_apps, minlength=missing_code + 1)
    frequent_apps = np.argsort(-pair_cnts)[:APPS_PER_CHUNK]
    frequent_apps = frequent_apps[
        pair_cnts[frequent_apps] > COMMON_PAIR_SHARE * len(left) * len(right)
    ]

    app_to_column = np.full(missing_code + 1, -1)
    app_to_column[frequent_apps] = np.arange(len(frequent_apps))
    left_matrix, right_matrix = (
        np.zeros((len(side), len(frequent_apps) + 1), np.float32)
        for side in (left, right)
    )
    left_matrix[left_rows, app_to_column[left_apps]] = right_matrix[
        right_rows, app_to_column[right_apps]
    ] = 1
    right_matrix = np.ascontiguousarray(right_matrix[:, :-1].T)

    postings = right_rows[np.argsort(right_apps)]
    posting_ends = posting_cnts.cumsum()
    posting_cnts[frequent_apps] = 0
    for offset in range(0, len(left), QUERY_USERS_PER_CHUNK):
        shared_cnts = (
            left_matrix[offset : offset + QUERY_USERS_PER_CHUNK, :-1] @ right_matrix
        )
        chunk = slice(
            *np.searchsorted(left_rows, [offset, offset + QUERY_USERS_PER_CHUNK])
        )
        lengths = posting_cnts[left_apps[chunk]]
        matched_rows = postings[
            np.arange(lengths.sum())
            + np.repeat(posting_ends[left_apps[chunk]] - lengths.cumsum(), lengths)
        ]
        np.add.at(
            shared_cnts.ravel(),
            np.repeat((left_rows[chunk] - offset) * len(right), lengths) + matched_rows,
            np.float32(1),
        )
        yield offset, shared_cnts


def _compare_tiles(
    queries: pa.RecordBatch, labelled: pa.RecordBatch, neighbour_cnt: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query user's top-k labelled users with a similarity of at least `bound`. Runs on executors."""
    query_sizes, labelled_sizes = (
        side["apps"].value_lengths().to_numpy() for side in (queries, labelled)
    )
    nearest_sizes = query_sizes.clip(labelled_sizes.min(), labelled_sizes.max())
    length_mask = (
        np.minimum(query_sizes, nearest_sizes) / np.maximum(query_sizes, nearest_sizes)
        >= queries["bound"].to_numpy()
    )
    if not length_mask.any():
        return
    queries, query_sizes = queries.filter(length_mask), query_sizes[length_mask]
    query_uids = queries["uid"].to_numpy()
    labelled_uids = labelled["uid"].to_numpy()
    bounds = queries["bound"].to_numpy()
    # Minimum overlap for the shortest labelled list to meet the bound, with a tolerance for floating-point error.
    min_overlap = (
        np.ceil(bounds * (query_sizes + labelled_sizes.min()) / (1 + bounds) - 1e-6)
        .clip(1)
        .astype(np.float32)
    )

    for offset, shared_cnts in _count_shared_apps_in_chunks(
        queries["apps"], labelled["apps"]
    ):
        candidate_indices = np.flatnonzero(
            shared_cnts >= min_overlap[offset : offset + len(shared_cnts), None]
        )
        query_rows, labelled_rows = np.divmod(
            candidate_indices + offset * len(labelled), len(labelled)
        )
        overlaps = shared_cnts.take(candidate_indices).astype(np.int32)
        jaccard = overlaps / (
            query_sizes[query_rows] + labelled_sizes[labelled_rows] - overlaps
        )
        selected = np.flatnonzero(
            (jaccard >= bounds[query_rows])
            & (query_uids[query_rows] != labelled_uids[labelled_rows])
        )
        selected = selected[np.lexsort((-jaccard[selected], query_rows[selected]))]
        selected = selected[
            np.arange(len(selected))
            - np.searchsorted(query_rows[selected], query_rows[selected])
            < neighbour_cnt
        ]
        neighbours = (
            labelled.select(["uid", "age_group"]).take(labelled_rows[selected]).columns
        )
        yield pa.record_batch(
            [
                query_uids[query_rows[selected]],
                *neighbours,
                overlaps[selected],
                jaccard[selected],
            ],
            list(_MATCH_COLUMN_TYPES),
        )


def _find_exact_neighbours(
    queries: DataFrame, labelled: DataFrame, neighbour_cnt: int, tile_size: int
) -> DataFrame:
    """Return each query user's top-k neighbours among all labelled users with a similarity of at least `bound`."""

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["seekers"], batch["labelled"]):
                if matches := list(
                    _compare_tiles(
                        *(pickle.loads(tile.as_py()) for tile in pair), neighbour_cnt
                    )
                ):
                    yield pa.concat_batches(matches)

    queries = _tiles(queries.select("uid", "bound", "apps"), tile_size, "seekers")
    labelled = _tiles(
        labelled.select("uid", "age_group", "apps"), tile_size, "labelled"
    )
    # Each task buffers one query tile and streams one partition of labelled tiles (one partition per core).
    query_tiles = queries.repartition(max(queries.count(), 1)).hint(
        "shuffle_replicate_nl"
    )
    tile_pairs = labelled.repartition(
        labelled.sparkSession.sparkContext.defaultParallelism
    ).crossJoin(query_tiles)
    return _rank_neighbours(
        tile_pairs.mapInArrow(compare_tile_pairs, _MATCHES_DDL), neighbour_cnt
    )


def find_nearest_labelled_users(
    labelled: DataFrame,
    unlabelled: DataFrame,
    installed: DataFrame,
    neighbour_cnt: int = NEIGHBOUR_CNT,
    order_cnt: int = ORDERING_CNT,
    block_users: int = BLOCK_USERS,
) -> DataFrame:
    """Return up to `neighbour_cnt` labelled users per unlabelled user, ranked by Jaccard similarity of their apps.

    The result matches a brute-force comparison of all pairs. Neighbours must share at least one app, and
    self-matches are excluded. Ties are broken by the lowest user id.
    """
    app_lists = filter_nonempty_app_lists(installed).select(
        "uid", distinct_apps("appid").alias("apps")
    )
    users = materialize(
        union_cohorts(labelled, unlabelled).join(app_lists, "uid"), "app-lists"
    )
    members = _assign_blocks(users, order_cnt, block_users).join(
        users, ["cohort", "uid"]
    )
    candidates = _find_neighbours_in_blocks(members, neighbour_cnt)
    bounds = candidates.where(col("neighbour_rank") == neighbour_cnt).select(
        "uid", col("jaccard").alias("bound")
    )

    queries = materialize(
        filter_cohort(users, TEST).join(bounds, "uid", "left").fillna({"bound": 0.0}),
        "bounds",
    )
    return _find_exact_neighbours(
        queries,
        filter_cohort(users, TRAIN),
        neighbour_cnt,
        BLOCKS_PER_TILE * block_users,
    )
