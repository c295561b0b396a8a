"""Age-group labels and column expressions that select a label from scores or votes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, expr

from agelens.functions.numbers import build_array

# Range of valid labels. Per-group arrays have one element per label, even if it is absent from the data.
AGE_GROUPS = range(7)


def array_per_group(sql_template: str) -> Column:
    """Build an array by evaluating `sql_template` with each age group substituted for `{0}`."""
    return build_array(sql_template, len(AGE_GROUPS))


def count_per_group(label_col: str = "age_group") -> Column:
    """Aggregate rows into an array of counts indexed by age group."""
    return array_per_group(f"count_if({label_col} = {{0}})")


def sum_over_groups(counts_col: str) -> Column:
    """Sum the elements of an array indexed by age group."""
    return expr(" + ".join(f"{counts_col}[{group}]" for group in AGE_GROUPS))


def likeliest_group(scores: Column | str) -> Column:
    """Return the zero-based argmax of `scores`, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def majority_vote(votes_col: str) -> Column:
    """Return the most frequent age group in each array of votes, breaking ties by lowest group."""
    return likeliest_group(
        array_per_group(f"size({votes_col}) - size(array_remove({votes_col}, {{0}}))")
    )
