"""App co-installs: each app's top partner apps by Jaccard similarity of their user sets."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from agelens.functions.app_lists import token_count
from agelens.functions.numbers import sum_or_zero
from agelens.operators.installs import explode_installs
from agelens.operators.joins import LongTailJoiner, lookup
from agelens.operators.numbering import with_row_number
from agelens.workspace import materialize

MIN_SHARED_USERS = 5
PARTNER_CNT = 10

# Number of popular apps in each task's dense co-occurrence matrix, and the number of pairs added per batch.
POPULAR_APP_CNT = 4096
PAIRS_PER_BATCH = 1_000_000

# A long-tail app's work is the total length of the app lists containing it. These limits bound the work per task.
WORK_PER_SLICE = 2_000_000
WORK_PER_BUCKET = 8_000_000

# App lists and pair counts pack each app into one integer: app_no * _APP_STRIDE + user_cnt.
_APP_STRIDE = 2**34

_PAIR_COUNT_COLUMNS = ["app", "partner", "shared_cnt"]
_PAIR_COUNT_DDL = ", ".join(f"{name} long" for name in _PAIR_COUNT_COLUMNS)


def _select_top_partners(tallies: np.ndarray, partner_cnt: int) -> np.ndarray:
    """Keep each app's top (app, partner, shared_cnt) columns of `tallies` by Jaccard similarity. Runs on executors."""
    apps, partners, shared = tallies
    order = np.lexsort(
        (
            partners,
            -shared / (apps % _APP_STRIDE + partners % _APP_STRIDE - shared),
            apps,
        )
    )
    return tallies[
        :,
        order[
            np.arange(len(order)) - np.searchsorted(apps[order], apps[order])
            < partner_cnt
        ],
    ]


def _build_pair_counts(
    app: int, partners: np.ndarray, shared: np.ndarray, min_shared: int
) -> np.ndarray:
    mask = (shared >= min_shared) & (partners != app)
    return np.stack([np.full(mask.sum(), app), partners[mask], shared[mask]])


def _count_co_installs(bucket: pa.Table, min_shared: int) -> Iterator[np.ndarray]:
    """Yield an (app, partner, shared_cnt) array for each app in the bucket. Runs on executors."""
    app_lists = bucket["apps"].combine_chunks()
    bucket_apps = bucket["own_apps"].combine_chunks()
    apps = bucket_apps.flatten().to_numpy()
    row_indices = bucket_apps.value_parent_indices().to_numpy()
    order = np.argsort(apps)
    unique_apps, offsets = np.unique(apps[order], return_index=True)
    for app, rows in zip(unique_apps, np.split(row_indices[order], offsets[1:])):
        yield _build_pair_counts(
            app,
            *np.unique(app_lists.take(rows).flatten().to_numpy(), return_counts=True),
            min_shared,
        )


def _count_popular_pairs(
    app_lists: DataFrame, popular: np.ndarray, partner_cnt: int, min_shared: int
) -> DataFrame:
    """Return each popular app's top popular partners. Pairs are counted map-side, so only counts are shuffled."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(popular), len(popular)), np.int32)
        for batch in batches:
            app_indices = pc.index_in(batch["apps"].flatten(), pa.array(popular))
            lengths = np.bincount(
                batch["apps"]
                .value_parent_indices()
                .filter(app_indices.is_valid())
                .to_numpy()
            )
            app_indices = app_indices.drop_null().to_numpy()
            offsets = lengths.cumsum() - lengths
            for length in np.unique(lengths[lengths > 1]):
                same_length_lists = app_indices[
                    offsets[lengths == length, None] + np.arange(length)
                ]
                left, right = np.triu_indices(length, 1)
                for chunk in np.array_split(
                    same_length_lists,
                    1 + len(same_length_lists) * len(left) // PAIRS_PER_BATCH,
                ):
                    flat_indices = chunk.take(left, axis=1) * len(popular) + chunk.take(
                        right, axis=1
                    )
                    np.add.at(counts.ravel(), flat_indices.ravel(), np.int32(1))
        serialized_rows = {}
        for index, shared in enumerate(counts + counts.T):
            if max_shared := shared.max():
                serialized_rows[index] = pickle.dumps(
                    shared.astype(np.min_scalar_type(max_shared))
                )
        if serialized_rows:
            yield pa.record_batch(
                {
                    "place": list(serialized_rows),
                    "shared": list(serialized_rows.values()),
                }
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(len(popular), np.int64))
        for batch in batches:
            for index, shared in zip(batch["place"].to_pylist(), batch["shared"]):
                totals[index] += pickle.loads(shared.as_py())
        pair_counts = (
            _build_pair_counts(popular[index], popular, shared, max(min_shared, 1))
            for index, shared in totals.items()
        )
        if top_pairs := [
            _select_top_partners(counts, partner_cnt) for counts in pair_counts
        ]:
            yield pa.record_batch(list(np.hstack(top_pairs)), names=_PAIR_COUNT_COLUMNS)

    partial_counts = app_lists.select("apps").mapInArrow(
        count_pairs, "place long, shared binary"
    )
    return partial_counts.repartition("place").mapInArrow(merge_counts, _PAIR_COUNT_DDL)


def _count_long_tail_pairs(
    app_lists: DataFrame,
    popular: np.ndarray,
    bucket_cnt: int,
    partner_cnt: int,
    min_shared: int,
) -> DataFrame:
    """Count the pairs that include a long-tail app and could rank among either app's top partners.

    Long-tail apps are hashed into buckets, and each app list is shuffled to its apps' buckets as one integer array.
    A task counts partners one app at a time and keeps the top ones. Expensive apps are salted by user into
    slices across buckets; only their partial counts are emitted without pruning.
    """

    def count_bucket_pairs(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        is_unsalted = key[0].as_py() >= 0
        forward_pairs = []
        reverse_pairs = []
        prune = (
            partial(_select_top_partners, partner_cnt=partner_cnt)
            if is_unsalted
            else np.asarray
        )
        min_popular_user_cnt = (popular % _APP_STRIDE).min(initial=_APP_STRIDE)
        for counts in _count_co_installs(rows, min_shared if is_unsalted else 1):
            forward_pairs.append(prune(counts))
            reverse_pairs.append(
                counts[:, counts[1] % _APP_STRIDE >= min_popular_user_cnt][[1, 0, 2]]
            )
        return pa.table(
            list(np.hstack([*forward_pairs, prune(np.hstack(reverse_pairs))])),
            names=_PAIR_COUNT_COLUMNS,
        )

    bucket_apps = F.filter("rare", lambda entry: entry["bucket"] == col("bucket"))[
        "app"
    ]
    return (
        app_lists.withColumn("bucket", explode(array_distinct("rare.bucket")))
        .select("bucket", "apps", bucket_apps.alias("own_apps"))
        .repartition(bucket_cnt, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_bucket_pairs, _PAIR_COUNT_DDL)
        .groupBy("app", "partner")
        .agg(F.sum("shared_cnt").alias("shared_cnt"))
        .where(col("shared_cnt") >= min_shared)
    )


def _count_shared_users(
    installed: DataFrame,
    apps: DataFrame,
    partner_cnt: int,
    min_shared: int,
    work_per_slice: int,
) -> DataFrame:
    """Return (app_no, partner_no, shared_cnt) for each app's top partners with at least `min_shared` shared users.

    Avoids generating a row per user and app pair. Most pairs are between popular apps and need no list replication.
    """
    packed_app = (col("app_no") * _APP_STRIDE + col("user_cnt")).alias("app")
    top_apps = (
        apps.select(packed_app, "user_cnt")
        .orderBy(desc("user_cnt"))
        .take(POPULAR_APP_CNT + 1)
    )
    max_tail_user_cnt = top_apps[-1].user_cnt if len(top_apps) > POPULAR_APP_CNT else 0
    popular = np.array(
        [row.app for row in top_apps if row.user_cnt > max_tail_user_cnt], np.int64
    )
    is_long_tail = col("user_cnt") <= max_tail_user_cnt

    total_work = apps.where(is_long_tail).agg(sum_or_zero("work")).first()[0]
    parallelism = apps.sparkSession.sparkContext.defaultParallelism
    bucket_cnt = max(parallelism, total_work // WORK_PER_BUCKET)
    slice_cnt = ceil(col("work") / work_per_slice)
    bucket = pmod(xxhash64("app_no", pmod(xxhash64("uid"), slice_cnt)), bucket_cnt)
    # Salted apps use separate buckets with negative IDs.
    bucket = when(slice_cnt > 1, -1 - bucket).otherwise(bucket)
    tail_apps = collect_list(
        when(is_long_tail, struct(packed_app, bucket.alias("bucket")))
    ).alias("rare")
    installs = LongTailJoiner(explode_installs(installed), "appid").lookup(
        apps, "inner"
    )
    app_lists = materialize(
        installs.groupBy("uid").agg(collect_list(packed_app).alias("apps"), tail_apps),
        "numbered-lists",
    )

    pair_counts = _count_popular_pairs(
        app_lists, popular, partner_cnt, min_shared
    ).union(
        _count_long_tail_pairs(app_lists, popular, bucket_cnt, partner_cnt, min_shared)
    )
    union_cnt = (
        col("app") % _APP_STRIDE + col("partner") % _APP_STRIDE - col("shared_cnt")
    )
    rank_window = Window.partitionBy("app").orderBy(
        (col("shared_cnt") / union_cnt).desc(), "partner"
    )
    return (
        pair_counts.withColumn("partner_rank", row_number().over(rank_window))
        .where(col("partner_rank") <= partner_cnt)
        .selectExpr(
            f"app DIV {_APP_STRIDE} AS app_no",
            f"partner DIV {_APP_STRIDE} AS partner_no",
            "shared_cnt",
        )
    )


def find_top_co_installed_apps(
    installed: DataFrame,
    partner_cnt: int = PARTNER_CNT,
    min_shared: int = MIN_SHARED_USERS,
    work_per_slice: int = WORK_PER_SLICE,
) -> DataFrame:
    """Return each app's top partners by exact Jaccard similarity of their user sets, without sampling."""
    eligible_apps = (
        explode_installs(installed.withColumn("length", token_count("appid")))
        .groupBy("appid")
        .agg(count("*").alias("user_cnt"), F.sum("length").alias("work"))
        .where(col("user_cnt") >= min_shared)
    )
    apps = with_row_number(eligible_apps, ["appid"], "app_no")
    partners = apps.select(
        col("app_no").alias("partner_no"),
        col("appid").alias("partner_appid"),
        col("user_cnt").alias("partner_user_cnt"),
    )
    pairs = materialize(
        _count_shared_users(installed, apps, partner_cnt, min_shared, work_per_slice),
        "co-installs",
    )
    union_cnt = col("user_cnt") + col("partner_user_cnt") - col("shared_cnt")
    rank_window = Window.partitionBy("appid").orderBy(desc("jaccard"), "partner_appid")
    return (
        lookup(lookup(pairs, apps, "app_no"), partners, "partner_no")
        .withColumn("jaccard", col("shared_cnt") / union_cnt)
        .withColumn("partner_rank", row_number().over(rank_window))
        .where(col("partner_rank") <= partner_cnt)
        .select("appid", "partner_rank", "partner_appid", "shared_cnt", "jaccard")
    )
