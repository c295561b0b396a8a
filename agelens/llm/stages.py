"""Pipeline stages that turn a raw corpus into training shards. Each consumes the previous stage's full output."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from agelens.llm.decontamination import drop_contaminated
from agelens.llm.jobs import SHARD_CNT, SOURCE_WEIGHTS
from agelens.llm.mixing import (
    expand_to_whole_documents,
    assign_cyclic_weights,
    mix_sources,
)
from agelens.llm.sharding import with_shards
from agelens.llm.similarity_join import drop_near_duplicates
from agelens.llm.tables import read_table, read_training_labels
from agelens.llm.toxicity import drop_toxic, fit_toxicity_model
from agelens.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model fitted on the labels in `data_dir`. Keep all if there are no labels."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate class. Also deduplicates identical rows and texts with no words."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `data_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero, one or two times. Texts with no words are dropped."""
    packed = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("rest")
    )
    sampled = expand_to_whole_documents(
        mix_sources(packed, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )
    return sampled.select(
        *(
            col(name) if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row, including duplicate and null rows."""
    return with_shards(docs, SHARD_CNT)


def run_stages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    stages: Iterable[tuple[str, Stage]],
) -> DataFrame:
    """Run `stages` in order, materializing each result as Parquet on shared storage for the next stage to read."""
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
