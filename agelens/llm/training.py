"""Shared classifier utilities: training data sampling and the logistic function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from agelens.workspace import materialize

MAX_TRAINING_ROWS = 50_000


def logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1. The result is finite for a single class and 0 for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def is_held_out() -> Column:
    """Flag the third of document IDs that are held out for evaluation. False for null IDs."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def sample_training_rows(
    docs: DataFrame, labels: DataFrame, features: Column, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `label` and `features` for a reproducible random sample of up to `max_rows` labelled documents.

    `labels` has the columns `doc_id` and `label`. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.
    Rows are deduplicated by `doc_id`. The bounded set of sampled IDs is broadcast to avoid shuffling the text.
    """
    valid = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    valid = materialize(valid.join(docs.groupBy("doc_id").count(), "doc_id"), "labels")

    # Downsample first so the limit merges only about 2 * max_rows rows, regardless of the number of tasks.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sample = (
        valid.where(sample_key <= (2 * max_rows + 100) / max(valid.count(), 1))
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    rows = materialize(
        sampled_docs.select("doc_id", "label", features.alias("features"), "count"),
        "training-rows",
    )
    deduplicated = (
        rows.where("count > 1").groupBy("doc_id", "label").agg(F.min("features"))
    )
    return rows.where("count = 1").drop("count").union(deduplicated)
