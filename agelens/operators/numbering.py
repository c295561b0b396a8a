"""Consecutive global row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from agelens.functions.constants import typed_literal
from agelens.workspace import materialize

# monotonically_increasing_id() stores the row number in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    within: str | None = None,
) -> DataFrame:
    """Add `output_col` with the row number ordered by `sort_keys`, which must not produce ties.

    Numbering restarts for each value of `within`, a non-null, low-cardinality column that may be arbitrarily
    skewed. The DataFrame is range-partitioned, sorted and materialized once. Only per-partition statistics are
    collected to the driver, where they are used to compute each partition's offset.
    """
    group = col(within).cast("string") if within else lit("")
    sorted_df = df.orderBy(*([within] if within else []), *sort_keys)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id()), output_col
    )
    partition = shiftright("_place", _ROW_BITS).cast("int")
    partition_stats = (
        indexed_df.groupBy(partition, group).agg(F.min("_place"), count("*")).collect()
    )

    offsets, group_starts, cumulative_cnt = {}, {}, 0
    for partition_id, group_name, min_row_id, row_cnt in sorted(
        partition_stats, key=lambda row: row[2]
    ):
        offsets.setdefault(partition_id, cumulative_cnt - min_row_id)
        group_starts.setdefault(group_name, cumulative_cnt)
        cumulative_cnt += row_cnt

    offset = typed_literal(
        [offsets.get(i) for i in range(max(offsets, default=0) + 1)], "array<long>"
    )[partition]
    row_number = (
        col("_place")
        + offset
        - typed_literal(group_starts, "map<string, long>")[group]
        + start
    )
    return indexed_df.withColumn(output_col, row_number).drop("_place")
