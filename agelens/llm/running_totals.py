"""Running totals within arbitrarily large groups, in pseudo-random order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from agelens.operators.joins import shuffle_partition_cnt, unique_column_name

# Each group is split into at least this many hash ranges per shuffle partition. This does not affect the result.
RANGES_PER_PARTITION = 4


def _exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(value_col)


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    within: str,
    draw: str,
    tie_breaks: Sequence[str] = (),
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over preceding rows with the same `within` key, which must be non-null.

    Rows are ordered by `draw`, a 64-bit hash, and then by `tie_breaks`. The hash's leading bits split each group
    into equal ranges. One window sums the rows in a range and another sums the group's range totals, so no window
    partition has to hold an entire group. If given, `counted_in` must be a narrower projection of `df` and is used
    to compute the range totals.
    """
    range_col = unique_column_name("range", df)
    range_id = shiftright(
        draw, 64 - (RANGES_PER_PARTITION * shuffle_partition_cnt(df)).bit_length()
    )
    totals_input = df if counted_in is None else counted_in
    totals = totals_input.groupBy(within, range_id.alias(range_col)).agg(
        F.sum(value_col).alias(output_col)
    )
    offsets = totals.withColumn(
        output_col,
        _exclusive_running_sum(
            output_col, Window.partitionBy(within).orderBy(range_col)
        ),
    )
    sum_in_range = _exclusive_running_sum(
        value_col, Window.partitionBy(within, range_col).orderBy(draw, *tie_breaks)
    )
    joined = df.withColumn(range_col, range_id).join(offsets, [within, range_col])
    return joined.withColumn(output_col, col(output_col) + sum_in_range).drop(range_col)
