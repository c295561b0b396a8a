"""Linear algebra for tall-and-skinny matrices, stored in an array column with one matrix row per DataFrame row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from agelens.functions.arrow import to_lists, to_matrix


def compute_gram_matrix(df: DataFrame, vector: Column, dim: int) -> np.ndarray:
    """Compute the Gram matrix `X.T @ X` by summing partial results from each partition."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((dim, dim))
        for batch in batches:
            rows = to_matrix(batch[0])
            partial_gram += rows.T @ rows
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "product": partial_gram.ravel()}
        )

    entries = (
        df.select(vector)
        .mapInArrow(compute_partial_gram, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    gram = np.zeros((dim, dim))
    for flat_index, dot_product in entries.collect():
        gram.flat[flat_index] = dot_product
    return gram


def multiply_by_matrix(vector: Column, matrix: np.ndarray) -> Column:
    """Multiply each row's vector by a small local matrix."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return to_lists(to_matrix(vectors) @ matrix)

    return multiply(vector)


def leading_eigenvectors(
    symmetric_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues in descending order and their unit eigenvectors as columns.

    Signs are normalized so that each vector's largest-magnitude entry (the first, on ties) is positive.
    """
    values, vectors = np.linalg.eigh(symmetric_matrix)
    values = values[::-1][:k]
    vectors = vectors[:, ::-1][:, :k]
    max_abs_rows = np.isclose(
        np.abs(vectors), np.abs(vectors).max(axis=0), rtol=1e-12, atol=0
    ).argmax(axis=0)
    return values, vectors * np.sign(vectors[max_abs_rows, np.arange(len(values))])
