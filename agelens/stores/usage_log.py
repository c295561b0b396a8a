"""The deduplicated usage log, partitioned by day."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from agelens.functions.constants import typed_literal
from agelens.functions.numbers import sum_or_zero
from agelens.operators.joins import find_new_rows
from agelens.operators.small_tables import create_small_table
from agelens.sources.schemas import TEXT, USAGE, build_schema
from agelens.stores.batch_table import BatchTable
from agelens.workspace import exists

UNDATED = "undated"

# Approximate maximum number of rows that one task deduplicates and writes.
ROWS_PER_TASK = 1_000_000

_STORED_SCHEMA = StructType([*USAGE, *build_schema(delivery=TEXT, log_day=TEXT)])
_INCOMING_COUNTS_DDL = "log_day string, offered_cnt long"


def _log_day() -> Column:
    """Return the `log_day` partition value for a usage row."""
    return coalesce(col("use_date").cast("string"), lit(UNDATED)).alias("log_day")


def _deduplicate_by_day(df: DataFrame, max_rows_by_day: Mapping[str, int]) -> DataFrame:
    """Deduplicate and repartition in one shuffle, using as few tasks per day as `max_rows_by_day` requires.

    Days are assigned consecutive offset ranges, and the full range is split evenly across tasks. For days larger
    than `ROWS_PER_TASK`, a row's hash determines its offset within the day's range.
    """
    total_rows = max(sum(max_rows_by_day.values()), 1)
    task_cnt = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / ROWS_PER_TASK),
    )
    day_offset, day_size = (
        typed_literal(dict(zip(max_rows_by_day, values)), "map<string, long>")[
            _log_day()
        ]
        for values in (
            accumulate(max_rows_by_day.values(), initial=0),
            max_rows_by_day.values(),
        )
    )
    row_offset = day_offset + when(
        day_size > ROWS_PER_TASK, pmod(xxhash64(*USAGE.names), day_size)
    ).otherwise(0)
    with_task_id = df.withColumn(
        "task", floor(row_offset / total_rows * task_cnt).cast("int")
    )
    return with_task_id.repartitionById(task_cnt, col("task")).distinct().drop("task")


class UsageLogStore:
    """Stores deduplicated usage rows, each tagged with the first delivery that contained it."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._spark, self._folder = spark, store_dir
        self._offers = BatchTable(
            spark, f"{store_dir}/_deliveries", _INCOMING_COUNTS_DDL
        )

    def _load(self, paths: list[str]) -> DataFrame:
        existing = [path for path in paths if exists(self._spark, path)]
        if not existing:
            return create_small_table(self._spark, [], _STORED_SCHEMA.toDDL())
        return (
            self._spark.read.schema(_STORED_SCHEMA)
            .option("basePath", self._folder)
            .parquet(*existing)
            .drop("load")
        )

    def read(self) -> DataFrame:
        return self._load([self._folder])

    def deliveries(self) -> list[str]:
        return self._offers.batches()

    def merge(self, delivery: str, usage: DataFrame) -> None:
        """Insert rows that are not already stored. Only the affected day partitions are listed and read.

        Existing files are never rewritten, so retrying an interrupted merge inserts only the missing rows.
        """
        self._offers.add(delivery, lambda: self._add_rows(delivery, usage))

    def _add_rows(self, delivery: str, usage: DataFrame) -> DataFrame:
        """Write the new rows and return the incoming row count per day, before deduplication."""
        incoming_cnts = dict(
            usage.groupBy("use_date").count().select(_log_day(), "count").collect()
        )
        new_rows = usage.select(*USAGE.names)
        if existing_days := [
            day
            for day in incoming_cnts
            if exists(self._spark, f"{self._folder}/log_day={day}")
        ]:
            existing_rows = self._load(
                [f"{self._folder}/log_day={day}" for day in existing_days]
            )
            is_late = _log_day().isin(existing_days)
            late_rows = find_new_rows(
                new_rows.where(is_late).distinct(), existing_rows, USAGE.names
            )
            new_rows = new_rows.where(~is_late).union(late_rows)
        # A plain append would also commit files that a killed job left in the shared staging directory.
        # Dynamic partition overwrite stages separately, and replaces nothing because each load is a new partition.
        (
            _deduplicate_by_day(new_rows, incoming_cnts)
            .select(
                "*",
                lit(delivery).alias("delivery"),
                _log_day(),
                lit(f"l{uuid.uuid4().hex}").alias("load"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("log_day", "load")
            .parquet(self._folder)
        )
        return create_small_table(
            self._spark, incoming_cnts.items(), _INCOMING_COUNTS_DDL
        )

    def describe_days(self, delivery: str) -> DataFrame:
        """Return daily counts of stored rows, rows added by `delivery` and all dropped duplicates, plus total duration."""
        return (
            self.read()
            .groupBy("log_day")
            .agg(
                count("*").alias("stored_cnt"),
                count_if(col("delivery") == delivery).alias("added_cnt"),
                sum_or_zero("duration").alias("duration_sum"),
            )
            .join(
                self._offers.read()
                .groupBy("log_day")
                .agg(F.sum("offered_cnt").alias("offered_cnt")),
                "log_day",
            )
            .selectExpr(
                "log_day",
                "stored_cnt",
                "added_cnt",
                "offered_cnt - stored_cnt AS dropped_cnt",
                "duration_sum",
            )
        )
