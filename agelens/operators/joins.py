"""Joins that choose a strategy based on table size and handle skewed join keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from agelens.functions.numbers import expand_measure_exprs
from agelens.workspace import materialize

# A key is hot if its row count exceeds both this fraction of an average shuffle partition and MIN_HOT_ROWS.
HOT_PARTITION_SHARE = 0.5
MIN_HOT_ROWS = 16

# Salts per multiple of the hot-key threshold. Several are needed because a few large groups would hash unevenly.
SALTS_PER_SHARE = 8

# Maximum lookup table bytes per shuffle partition for a shuffle hash join, which avoids sorting the other side.
MAX_HASHED_BYTES = 8 * 2**20

# This many keys with a few dozen numeric columns each fit within the default broadcast threshold.
POPULAR_KEY_CNT = 20_000

# The Bloom filter is a table of indexed 64-bit words. Each key sets this many bits in a single word.
BLOOM_BITS_PER_KEY = 3
_BLOOM_WORD_BYTES = 16


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def materialize_unless_small(df: DataFrame, purpose: str) -> DataFrame:
    """Return `df` unchanged if it fits the broadcast threshold, otherwise a materialized copy.

    Spark estimates a filtered or aggregated table at roughly the size of its input. Materializing it gives
    an accurate size, which often avoids shuffling the other side of a join.
    """
    return df if fits_broadcast(df) else materialize(df, purpose)


def _most_frequent_keys(df: DataFrame, key: str, key_cnt: int) -> DataFrame:
    """Return the `key_cnt` most frequent keys. They only affect a row's join strategy, never the join result."""
    return df.groupBy(key).count().orderBy(desc("count")).limit(key_cnt).select(key)


def shuffle_partition_cnt(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix `name` with one or more underscores so that it does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


class HotKeys:
    """Skewed join key values that would overload a task. They are computed lazily and cached.

    `df` may be pre-aggregated, in which case `weight` names the column holding the original row counts.
    """

    def __init__(self, df: DataFrame, key: str, weight: str | None = None):
        self._rows = df
        self._key = key
        self._weight = weight

    @cached_property
    def _by_piece_cnt(self) -> dict[int, list]:
        """Hot keys grouped by salt count, a power of two. The partition count bounds the number of keys and salts."""
        max_hot_keys = math.ceil(
            shuffle_partition_cnt(self._rows) / HOT_PARTITION_SHARE
        )
        counts = (
            self._rows.groupBy(self._key)
            .agg(F.sum(self._weight or lit(1)))
            .toDF("value", "row_cnt")
        )
        threshold = counts.agg(
            greatest(F.sum("row_cnt") / max_hot_keys, lit(MIN_HOT_ROWS))
        ).scalar()
        hot_keys = counts.select(
            "value", (col("row_cnt") / threshold).alias("shares")
        ).where("shares > 1")
        keys_by_salt_cnt = defaultdict(list)
        for value, skew_ratio in hot_keys.collect():
            keys_by_salt_cnt[
                SALTS_PER_SHARE * 2 ** round(math.log2(skew_ratio))
            ].append(value)
        return keys_by_salt_cnt

    @property
    def values(self) -> list:
        return [value for values in self._by_piece_cnt.values() for value in values]

    def piece_cnt(self, key: Column) -> Column:
        cases = [
            when(key.isin(values) | (key.isNull() & lit(None in values)), salt_cnt)
            for salt_cnt, values in self._by_piece_cnt.items()
        ]
        return coalesce(*cases, lit(1))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left or inner equi-join `df` with `lookup_df`, which should have few rows per key.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise hot keys, including null, are
    salted, and only their lookup rows are replicated across the salts. Pass `hot` to detect these keys
    from a source that is cheaper to compute than `df`.

    The salt is derived from a hash of the `spread_by` columns, which allows predicate pushdown.
    Without them it is derived from the partition ID, which blocks pushdown but also spreads duplicate rows.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or an inner join, not {how!r}")
    if fits_broadcast(lookup_df):
        # Hint explicitly: in an inner join Spark might broadcast `df`, whose size estimate ignores exploded lists.
        return df.join(broadcast(lookup_df), key, how)

    use_hash_join = _estimated_bytes(
        lookup_df
    ) <= MAX_HASHED_BYTES * shuffle_partition_cnt(df)
    strategy = "shuffle_hash" if use_hash_join else "merge"
    hot = hot or HotKeys(df, key)
    if not hot.values:
        return df.join(lookup_df.hint(strategy), key, how)

    salt = unique_column_name("salt", df, lookup_df)
    salt_cnt = hot.piece_cnt(col(key))
    salted = df.withColumn(
        salt, pmod(F.hash(*spread_by) if spread_by else spark_partition_id(), salt_cnt)
    )
    replicated = lookup_df.withColumn(salt, explode(sequence(lit(0), salt_cnt - 1)))
    return salted.join(replicated.hint(strategy), [key, salt], how).drop(salt)


def lookup_once(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run `lookup`, evaluating `df` only once. Use for expensive inputs such as an aggregate of the usage log."""
    return lookup(
        df if fits_broadcast(lookup_df) else materialize(df, "lookup-rows"),
        lookup_df,
        key,
        how,
    )


class LongTailJoiner:
    """Partial broadcast join for keys with a long-tail distribution, such as app IDs in install data.

    The full lookup table grows too large to broadcast, but its popular subset does not. Most rows therefore use
    a broadcast join, and only long-tail keys, which cannot be hot, are shuffled. This scans `df` twice.
    Key frequencies are computed once; pass `counted_in` to compute them from a cheaper source.
    """

    def __init__(self, df: DataFrame, key: str, counted_in: DataFrame | None = None):
        self._rows, self._key = df, key
        self._counted_in = df if counted_in is None else counted_in
        self._hot = HotKeys(self._counted_in, key)

    @cached_property
    def _popular(self) -> DataFrame:
        keys = _most_frequent_keys(self._counted_in, self._key, POPULAR_KEY_CNT)
        return materialize(keys.toDF("_popular"), "popular-keys")

    def lookup(self, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Return the same rows as the `lookup` function, falling back to it if the popular subset is too large."""
        df, key = self._rows, self._key
        if not fits_broadcast(lookup_df) and fits_broadcast(self._popular):
            popular_keys = broadcast(self._popular)
            is_popular = col(key).eqNullSafe(col("_popular"))
            popular_lookup = materialize(
                lookup_df.join(popular_keys, is_popular, "left_semi"), "popular-rows"
            )
            if fits_broadcast(popular_lookup):
                broadcast_joined = lookup(
                    df.join(popular_keys, is_popular, "left_semi"),
                    popular_lookup,
                    key,
                    how,
                )
                return broadcast_joined.union(
                    df.join(popular_keys, is_popular, "left_anti").join(
                        lookup_df, key, how
                    )
                )
        return lookup(df, lookup_df, key, how, self._hot)


def _bloom_prefilter(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], word_cnt: int
) -> DataFrame:
    """Filter `existing` with a Bloom filter of `word_cnt` words built on the incoming keys. May keep false positives."""
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 6 * BLOOM_BITS_PER_KEY) % word_cnt
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_BITS_PER_KEY)
    )
    bitmask = lit(0)
    for position in bit_positions:
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), position)
        )
    bloom_filter = incoming.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return existing.join(broadcast(bloom_filter), might_contain, "left_semi")


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows with no null-safe match on `keys` in `existing`. Keys must be unique on both sides.

    An anti join can only broadcast the existing side. For a small incoming batch, its key hashes are broadcast to
    prefilter `existing`, so only candidate matches are shuffled. Larger batches use a Bloom filter sized to the
    broadcast threshold instead.
    """
    if fits_broadcast(incoming) and not fits_broadcast(existing):
        hashes = incoming.select(xxhash64(*keys).alias("_hash"))
        existing = existing.join(
            broadcast(hashes), xxhash64(*keys) == col("_hash"), "left_semi"
        )
    elif (
        not fits_broadcast(existing)
        and (word_cnt := _broadcast_threshold(existing) // _BLOOM_WORD_BYTES) > 0
    ):
        existing = _bloom_prefilter(existing, incoming, keys, word_cnt)
    keys_match = [col(key).eqNullSafe(col(f"_stored_{key}")) for key in keys]
    return incoming.join(
        existing.select(*expand_measure_exprs(keys, "{0} AS _stored_{0}")),
        keys_match,
        "left_anti",
    )
