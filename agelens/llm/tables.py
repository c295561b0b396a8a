"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from agelens.llm.training import is_held_out
from agelens.sources.inputs import table_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table: `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark` or `pages`."""
    return spark.read.parquet(table_path(data_dir, table))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col` (aliased to `label`) from `labels`, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )
