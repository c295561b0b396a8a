"""Cross-validation folds stratified by age group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when, xxhash64

from agelens.operators.numbering import with_row_number

FOLD_SEED = 1030


def shuffle_within_groups(labelled_df: DataFrame, seed: int = FOLD_SEED) -> DataFrame:
    """Add `turn`, a global row number ordered by age group and pseudorandomly within each group.

    Round-robin assignment to any number of folds then keeps each group's fold sizes within one of each other. The
    order depends only on the seed, ids and labels, not on row order or file layout.
    """
    return with_row_number(
        labelled_df, ["age_group", xxhash64(lit(seed), "uid"), "uid"], "turn", start=0
    )


def assign_round_robin(numbered_df: DataFrame, fold_cnt: Column | int) -> DataFrame:
    """Replace the row number `turn` with a zero-based `fold`, assigned round-robin."""
    return numbered_df.withColumn("fold", (col("turn") % fold_cnt).cast("int")).drop(
        "turn"
    )


def assign_folds(
    labelled_df: DataFrame, fold_cnt: int, seed: int = FOLD_SEED
) -> DataFrame:
    """Add a randomized, stratified `fold`. The result is materialized, so repeated reads are cheap."""
    return assign_round_robin(shuffle_within_groups(labelled_df, seed), fold_cnt)


def assign_folds_in_id_order(labelled_df: DataFrame, fold_cnt: int) -> DataFrame:
    """Assign `fold` round-robin within each age group in ascending id order, starting at fold 0."""
    return assign_round_robin(
        with_row_number(labelled_df, ["uid"], "turn", start=0, within="age_group"),
        fold_cnt,
    )


def split_by_fold(folds_df: DataFrame, fold_cnt: int) -> DataFrame:
    """Replicate each row once per fold, with `side` set to 'valid' in its own fold and 'train' in the others."""
    return (
        folds_df.withColumnRenamed("fold", "own_fold")
        .withColumn("fold", explode(lit(list(range(fold_cnt)))))
        .withColumn(
            "side", when(col("fold") == col("own_fold"), "valid").otherwise("train")
        )
        .drop("own_fold")
    )
