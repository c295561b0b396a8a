"""Frequent itemset mining for app bundles: sets of apps that are commonly installed together.

Uses Apriori (Agrawal and Srikant, 1994), with one table per itemset size. Two frequent itemsets that differ only in
their last app form a candidate, which is pruned unless all its other subsets are also frequent. User bitmaps are
partitioned into slices and candidates into chunks; each task counts support for one chunk in one slice. No task
needs all candidates, or all users of a frequent app as it would in FP-growth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from agelens.functions.app_lists import SEPARATOR, distinct_apps
from agelens.functions.arrow import to_matrix
from agelens.functions.constants import typed_literal
from agelens.functions.numbers import expand_measure_exprs
from agelens.operators.installs import filter_nonempty_app_lists, explode_installs
from agelens.operators.small_tables import create_small_table
from agelens.workspace import ScratchTable, materialize

MIN_USERS = 10
MIN_SUPPORT = Fraction(5, 100)

CANDIDATES_PER_TASK = 50_000
USERS_PER_SLICE = 500_000

# Bitmaps are intersected in batches of this many 64-bit words.
_WORDS_PER_BATCH = 2**18

_UNLABELLED = -1
_SUM_COLUMNS = ("user_cnt", "labelled_cnt", "group_sum")
_EMPTY_COUNTS = pa.schema(
    {"members": pa.list_(pa.int32())} | dict.fromkeys(_SUM_COLUMNS, pa.int64())
).empty_table()
_BUNDLE_DDL = (
    "bundle string, app_cnt int, user_cnt long, support double, mean_age_group double"
)


def _build_user_bitmaps(
    installed: DataFrame, labelled: DataFrame, apps: Sequence[str]
) -> DataFrame:
    """Pack users into blocks by age group. `bits` holds one bitmap per app, in `apps` order, with a bit per user."""

    def pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            app_lists, age_groups = (
                batch["apps"],
                batch["age_group"].fill_null(_UNLABELLED).to_numpy(),
            )
            app_indices = pc.index_in(
                app_lists.flatten(), pa.array(apps, app_lists.type.value_type)
            ).fill_null(-1)
            has_app = np.zeros((len(apps) + 1, len(batch)), bool)
            has_app[
                app_indices.to_numpy(), app_lists.value_parent_indices().to_numpy()
            ] = True
            distinct_groups = np.unique(age_groups)
            bits = [
                np.packbits(has_app[:-1, age_groups == group], axis=1)
                for group in distinct_groups
            ]
            padded_bits = [
                np.pad(block, [(0, 0), (0, -block.shape[1] % 8)]).tobytes()
                for block in bits
            ]
            yield pa.record_batch({"age_group": distinct_groups, "bits": padded_bits})

    users = installed.join(labelled, "uid", "left").select(
        "age_group", distinct_apps("appid").alias("apps")
    )
    return users.mapInArrow(pack_bitmaps, "age_group int, bits binary")


def _count_support(candidates: pa.Table, bitmaps: pa.Table, app_cnt: int) -> pa.Table:
    """Compute each candidate's user count, labelled user count and age group sum in one slice. Runs on executors."""
    members = to_matrix(candidates["members"].combine_chunks())
    sums = np.zeros((3, len(candidates)), np.int64)
    for group, block in zip(bitmaps["age_group"].to_pylist(), bitmaps["bits"]):
        has_app = np.frombuffer(block.as_py(), np.uint64).reshape(app_cnt, -1)
        weights = np.array(
            [[1], [0], [0]] if group == _UNLABELLED else [[1], [1], [group]]
        )
        batch_size = math.ceil(_WORDS_PER_BATCH / has_app.shape[1] / members.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(members), batch_size)
        ):
            has_bundle = np.bitwise_and.reduce(has_app[members[batch].T])
            sums[:, batch] += weights * np.bitwise_count(has_bundle).sum(
                axis=1, dtype=np.int64
            )
    return pa.table([candidates["members"], *sums], names=["members", *_SUM_COLUMNS])


def _counted(
    candidates: DataFrame,
    chunk_cnt: int,
    bitmaps: DataFrame,
    slice_cnt: int,
    app_cnt: int,
) -> DataFrame:
    def count_chunk(chunk: pa.Table, user_bitmaps: pa.Table) -> pa.Table:
        return (
            _count_support(chunk, user_bitmaps, app_cnt)
            if len(chunk)
            else _EMPTY_COUNTS
        )

    chunks = candidates.select(
        "*",
        pmod(xxhash64("members"), chunk_cnt).alias("chunk"),
        _explode_range("slice", slice_cnt),
    )
    slices = bitmaps.select("*", _explode_range("chunk", chunk_cnt))
    cogrouped = chunks.groupBy("chunk", "slice").cogroup(
        slices.groupBy("chunk", "slice")
    )
    partial_counts = cogrouped.applyInArrow(
        count_chunk, from_arrow_schema(_EMPTY_COUNTS.schema)
    )
    return partial_counts.groupBy("members").agg(
        *expand_measure_exprs(_SUM_COLUMNS, "sum({0}) AS {0}")
    )


def _explode_range(name: str, count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1))).alias(name)


def _generate_candidates(frequent: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of `size` + 1 apps for which every subset of `size` apps is in `frequent`."""
    prefixes = frequent.select(
        F.slice("members", 1, size - 1).alias("prefix"),
        element_at("members", size).alias("last"),
    )
    pairs = prefixes.join(prefixes.withColumnRenamed("last", "next"), "prefix").where(
        "last < next"
    )
    candidates = pairs.select(
        concat("prefix", array("last", "next")).alias("members"), "prefix"
    )
    if size == 1:
        return candidates.select("members")
    subsets = candidates.withColumn(
        "subset", explode(transform("prefix", lambda app: array_remove("members", app)))
    )
    frequent_subsets = subsets.join(
        frequent.select(col("members").alias("subset")), "subset"
    )
    return (
        frequent_subsets.groupBy("members")
        .count()
        .where(col("count") == size - 1)
        .select("members")
    )


def find_frequent_bundles(
    installed: DataFrame,
    labelled: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_users: int = MIN_USERS,
    candidates_per_task: int = CANDIDATES_PER_TASK,
    users_per_slice: int = USERS_PER_SLICE,
) -> DataFrame:
    """Find all sets of two or more apps that meet `min_support` and `min_users`, with their users' mean age group."""
    spark = installed.sparkSession
    user_cnt = filter_nonempty_app_lists(installed).count()
    min_cnt = max(min_users, math.ceil(min_support * user_cnt))
    slice_cnt = math.ceil(user_cnt / users_per_slice)
    # Safe to collect: at most (mean app list length / min_support) apps are frequent, regardless of user count.
    frequent_apps = (
        explode_installs(installed)
        .groupBy("appid")
        .count()
        .where(col("count") >= min_cnt)
    )
    apps = sorted(row.appid for row in frequent_apps.collect())
    if len(apps) < 2:
        return create_small_table(spark, [], _BUNDLE_DDL)

    slice_id = pmod(xxhash64(monotonically_increasing_id()), slice_cnt)
    levels = [
        spark.range(len(apps)).select(array(col("id").cast("int")).alias("members"))
    ]
    with ScratchTable(
        _build_user_bitmaps(installed, labelled, apps).withColumn("slice", slice_id),
        "user-bits",
    ) as bitmaps:
        while True:
            with ScratchTable(
                _generate_candidates(levels[-1], len(levels)), "candidates"
            ) as candidates:
                if not (
                    chunk_cnt := math.ceil(candidates.count() / candidates_per_task)
                ):
                    break
                support_counts = _counted(
                    candidates, chunk_cnt, bitmaps, slice_cnt, len(apps)
                )
                levels.append(
                    materialize(
                        support_counts.where(col("user_cnt") >= min_cnt), "bundles"
                    )
                )

    app_ids = transform(
        "members", lambda app_index: typed_literal(apps, "array<string>")[app_index]
    )
    return reduce(DataFrame.union, levels[1:]).select(
        array_join(app_ids, SEPARATOR).alias("bundle"),
        F.size("members").alias("app_cnt"),
        "user_cnt",
        (col("user_cnt") / user_cnt).alias("support"),
        try_divide("group_sum", "labelled_cnt").alias("mean_age_group"),
    )
