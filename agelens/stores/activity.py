"""Stores for daily category totals and activity spells, updated when late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from agelens.functions.numbers import sum_or_zero
from agelens.operators.activity import merge_intervals, build_daily_intervals
from agelens.operators.catalogue import Catalogue
from agelens.operators.joins import find_new_rows
from agelens.stores.batch_table import (
    BatchTable,
    bucket_by_day,
    bucket_by_key,
    upsert_by,
)
from agelens.workspace import ScratchTable

# Sentinel age group for unlabelled and unknown users.
NO_AGE_GROUP = -1

_GROUP_KEYS = ("use_date", "category", "age_group")
_TOTALS = ("event_cnt", "user_cnt", "duration_sum", "times_sum")


class DailyCategoryStore:
    """Totals per day, category and age group. Counted user IDs are also stored to keep distinct counts exact."""

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        catalogue: Catalogue,
        labelled: DataFrame,
    ):
        self._catalogue = catalogue
        self._labelled = labelled
        key_ddl = "use_date date, category string, age_group int"
        agg_ddl = ", ".join(f"{name} long" for name in _TOTALS)
        by_day = bucket_by_day("use_date")
        self._counted = BatchTable(
            spark, f"{store_dir}/counted_users", f"{key_ddl}, uid long", by=by_day
        )
        self._totals = BatchTable(
            spark,
            f"{store_dir}/totals",
            f"{key_ddl}, {agg_ddl}",
            upsert_by(*_GROUP_KEYS),
            by_day,
        )

    def _per_user(self, usage: DataFrame) -> DataFrame:
        return (
            self._catalogue.once_per_category(usage.where(col("use_date").isNotNull()))
            .groupBy("use_date", "category", "uid")
            .agg(
                count("*").alias("event_cnt"),
                F.sum("duration").alias("duration_sum"),
                F.sum("times").alias("times_sum"),
            )
            .join(self._labelled, "uid", "left")
            .fillna(NO_AGE_GROUP, ["age_group"])
        )

    def merge(self, delivery: str, usage: DataFrame) -> None:
        """Upsert the totals for the days in the delivery. Idempotent per delivery name."""
        with ScratchTable(self._per_user(usage), "daily-usage") as incoming:
            affected_days = self._totals.cells_of(incoming)

            def find_new_users() -> DataFrame:
                users = incoming.where(col("uid").isNotNull())
                counted_users = self._counted.read(cells=affected_days)
                return find_new_rows(users, counted_users, [*_GROUP_KEYS, "uid"])

            def compute_updated_totals() -> DataFrame:
                new_users = self._counted.read_batch(delivery).withColumn(
                    "user_cnt", lit(1)
                )
                return (
                    self._totals.read(cells=affected_days)
                    .unionByName(incoming, allowMissingColumns=True)
                    .unionByName(new_users, allowMissingColumns=True)
                    .groupBy(*_GROUP_KEYS)
                    .agg(*[sum_or_zero(name).alias(name) for name in _TOTALS])
                )

            self._counted.add(delivery, find_new_users)
            self._totals.add(delivery, compute_updated_totals)

    def read(self) -> DataFrame:
        return self._totals.read()


class ActivitySpellStore:
    """Stores each user's activity spells (intervals of consecutive active days). No other state is needed."""

    def __init__(self, spark: SparkSession, store_dir: str):
        ddl = "uid long, start_date date, end_date date, day_cnt int, event_cnt long, duration_sum long"
        self._spells = BatchTable(
            spark, store_dir, ddl, upsert_by("uid"), bucket_by_key("uid")
        )

    def merge(self, delivery: str, usage: DataFrame) -> None:
        """Upsert the spells of the users in the delivery. New active days may extend or merge existing spells."""
        self._spells.add(delivery, lambda: self._changed_spells(usage))

    def _changed_spells(self, usage: DataFrame) -> DataFrame:
        users = usage.select("uid").distinct()
        existing_spells = self._spells.read(
            lambda df: df.join(users, "uid"), self._spells.cells_of(usage)
        )
        return merge_intervals(
            existing_spells.drop("day_cnt").unionByName(build_daily_intervals(usage))
        )

    def read(self) -> DataFrame:
        return self._spells.read()
