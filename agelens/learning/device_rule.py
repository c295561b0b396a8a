"""Baseline for the trained models: predict the most frequent age group among users of the same phone model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, coalesce, col, lit, when

from agelens.functions.labels import likeliest_group, majority_vote, array_per_group
from agelens.functions.text import to_category_string
from agelens.learning.folds import assign_folds_in_id_order
from agelens.operators.joins import lookup, materialize_unless_small


def _out_of_fold_mode(fold: int) -> Column:
    """Aggregate the most frequent age group outside `fold`: the lowest on ties, or null if there are no such rows."""
    counts = array_per_group(f"count_if(fold != {fold} AND age_group = {{0}})")
    return when(bool_or(col("fold") != fold), likeliest_group(counts))


class DeviceRules:
    """One rule per fold, fitted on the other folds. Unseen phone models fall back to those folds' majority class."""

    def __init__(
        self, labelled_df: DataFrame, devices_df: DataFrame, fold_cnt: int = 3
    ):
        self._devices = devices_df
        self._fold_cnt = fold_cnt
        self._folded = assign_folds_in_id_order(self._with_phone(labelled_df), fold_cnt)

    def _with_phone(self, users_df: DataFrame) -> DataFrame:
        phone = to_category_string("prodname").alias("phone")
        return users_df.join(self._devices, "uid", "left").select(
            *users_df.columns, phone
        )

    def _with_votes(self, users_df: DataFrame) -> DataFrame:
        folds = range(self._fold_cnt)
        fold_modes = array(*map(_out_of_fold_mode, folds))
        rules_df = materialize_unless_small(
            self._folded.groupBy("phone").agg(fold_modes.alias("rule")), "device-rules"
        )
        votes = [
            coalesce(col("rule")[fold], col("fallback")[fold], lit(0)) for fold in folds
        ]
        return (
            lookup(users_df, rules_df, "phone")
            .withColumn("fallback", self._folded.agg(fold_modes).scalar())
            .select(*users_df.columns, array(*votes).alias("votes"))
        )

    def predict_held_out(self) -> DataFrame:
        """Return the labelled users with their `fold` and out-of-fold `prediction`."""
        return self._with_votes(self._folded).withColumn(
            "prediction", col("votes")[col("fold")]
        )

    def vote(self, users_df: DataFrame) -> DataFrame:
        """Add `votes`, one per rule, and their majority vote as `label`."""
        return self._with_votes(self._with_phone(users_df)).withColumn(
            "label", majority_vote("votes")
        )
