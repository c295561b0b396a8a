"""Shared helpers for corpus operators: building document keys and joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from agelens.operators.joins import HotKeys, lookup, unique_column_name

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def digest(content: Column | str) -> Column:
    """Return a 128-bit content hash (truncated SHA-256) for identifying exact duplicates."""
    return unhex(sha2(content, 256).substr(1, 32))


def build_document_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a non-null struct key that sorts by id, with null ids last."""
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def document_key() -> Column:
    """Return a key that is equal for duplicate rows but distinguishes different texts with the same or a null id."""
    return build_document_key(col("doc_id").cast("long"), xxhash64(text_or_empty()))


def join_attributes(
    docs: DataFrame,
    attrs: DataFrame,
    key: Column | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join the columns of `attrs` onto `docs`, overwriting columns of the same name.

    `attrs` must be unique on its `key` column, which by default is matched against `document_key`. Unmatched
    documents get nulls. Pass `hot_keys` if the join key may be skewed.
    """
    key_col = unique_column_name("key", docs)
    attrs_col = unique_column_name("facts", docs)
    attr_names = [name for name in attrs.columns if name != "key"]
    keyed_docs = docs.withColumn(key_col, document_key() if key is None else key)
    packed_attrs = attrs.select(
        col("key").alias(key_col), struct(*attr_names).alias(attrs_col)
    )
    if hot_keys:
        joined = lookup(
            keyed_docs, packed_attrs, key_col, hot=hot_keys, spread_by=["doc_id"]
        )
    else:
        joined = keyed_docs.join(packed_attrs, key_col, "left")
    return joined.withColumns({name: col(attrs_col)[name] for name in attr_names}).drop(
        key_col, attrs_col
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep ("left_semi") or drop ("left_anti") the documents whose `document_key` is in the `key` column of `keys`."""
    key_col = unique_column_name("key", docs)
    return docs.join(
        keys.select(col("key").alias(key_col)), document_key() == col(key_col), how
    )
