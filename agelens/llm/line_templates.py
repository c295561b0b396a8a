"""Remove lines whose template recurs across documents, using only DataFrame functions.

Implements the fixed-depth parse tree of the Drain log parser (He et al. 2017) as aggregations, so the result is
independent of line order. Tokens containing a digit are masked up front. Each line is routed to a leaf by its token
count and leading tokens. Within a leaf, the template depends on each token's support, i.e. the number of documents
with that token at the same position:

- A line that mostly matches the majority of its leaf gets the leaf's main template.
- Any other line with mostly frequent tokens keeps its high-support tokens as constants; the rest become wildcards.
- A line too short for the usual number of constant tokens may have one wildcard if the rest are very frequent.
- A line with too few frequent tokens is its own template.

Only leaves with enough documents can contain a recurring template, so lines in other leaves are never tokenized.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from agelens.llm.documents import WORD_PATTERN, join_attributes, document_key
from agelens.operators.joins import HotKeys, lookup, unique_column_name
from agelens.workspace import materialize, eager_shuffle_cleanup

WILDCARD = "<*>"

# Minimum constant words in a short template. With fewer, it would match any numbered heading or table row.
MIN_FIXED_WORDS = 2


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for template mining.

    A template is recurring if it appears in at least `min_docs` documents. A `similarity` fraction of its tokens,
    and at least `min_constants`, must be constant.

    A line too short to allow a wildcard may still have one if its other tokens reach `min_short_support`. This is
    higher than `min_docs` because short sentences often share a prefix by chance.
    """

    min_docs: int = 5
    leading_tokens: int = 2
    similarity: float = 0.6
    min_constants: int = 4
    min_short_support: int = 20


def _split_lines() -> Column:
    return split("text", "\n")


def _normalize_whitespace(line: Column) -> Column:
    return trim(regexp_replace(line, r"\s+", " "))


def _mask_numeric_tokens(line: Column) -> Column:
    return regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*+", WILDCARD)


def _line_shape(line: Column) -> Column:
    """Normalize whitespace and mask tokens that contain a digit, unless all of them do (e.g. a numeric table row)."""
    return _normalize_whitespace(
        when(
            line.rlike(r"(?<!\S)[^\s\d]++(?!\S)"), _mask_numeric_tokens(line)
        ).otherwise(line)
    )


def _leaf_key(line: Column, leading_tokens: int) -> Column:
    prefix = regexp_extract(line, rf"^(?:\s*+\S++){{0,{leading_tokens}}}", 0)
    return xxhash64(
        regexp_count(line, lit(WORD_PATTERN)),
        _normalize_whitespace(_mask_numeric_tokens(prefix)),
    )


def _filter_by_doc_frequency(lines: DataFrame, column: str, min_docs: int) -> DataFrame:
    """Keep the lines whose `column` value occurs in at least `min_docs` documents, adding that count as `doc_cnt`."""
    counts = lines.groupBy(column).agg(
        count_distinct("key").alias("doc_cnt"), count("*").alias("line_cnt")
    )
    counts = materialize(counts.where(col("doc_cnt") >= min_docs), f"{column}-counts")
    hot_keys = HotKeys(counts, column, "line_cnt")
    return lookup(
        lines,
        counts.drop("line_cnt"),
        column,
        "inner",
        hot_keys,
        spread_by=["key", "line_no"],
    )


def _find_candidate_lines(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the document `key`, `line_no`, `leaf`, `shape` and `shape_id` of each line that may recur."""
    texts = docs.select(document_key().alias("key"), "text")
    lines = texts.select(
        "key", posexplode(_split_lines()).alias("line_no", "line")
    ).where(col("line").rlike(r"\S"))
    line_leaves = lines.select(
        "key", "line_no", _leaf_key(col("line"), settings.leading_tokens).alias("leaf")
    )
    candidates = _filter_by_doc_frequency(
        materialize(line_leaves, "leaves"), "leaf", settings.min_docs
    )
    candidates_by_doc = candidates.groupBy("key").agg(
        collect_set(struct("line_no", "leaf")).alias("wanted")
    )

    joined = texts.join(candidates_by_doc, "key").select(
        "key", "wanted", _split_lines().alias("lines")
    )
    joined = joined.select("key", "lines", inline("wanted"))
    shapes = joined.select(
        "key", "line_no", "leaf", _line_shape(get("lines", "line_no")).alias("shape")
    )
    return materialize(
        shapes.distinct().withColumn("shape_id", xxhash64("shape")), "busy-lines"
    )


def _generalize_shapes(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign a `template` to each `shape_id` that shares enough tokens with other shapes in its leaf."""
    shapes = lines.groupBy("leaf", "shape_id", "shape").agg(
        count_distinct("key").alias("doc_cnt")
    )
    shapes = materialize(shapes, "shapes")
    leaves = shapes.groupBy("leaf").agg(
        F.sum("doc_cnt").alias("leaf_support"), count("*").alias("shape_cnt")
    )
    leaves = materialize(leaves.where("shape_cnt > 1"), "varied-leaves")
    candidates = lookup(
        shapes,
        leaves,
        "leaf",
        "inner",
        HotKeys(leaves, "leaf", "shape_cnt"),
        spread_by=["shape_id"],
    )

    required_cnt = greatest(
        ceil(size("tokens") * settings.similarity), lit(settings.min_constants)
    ).cast("int")
    tokens = candidates.withColumn("tokens", split("shape", " ")).withColumn(
        "needed", required_cnt
    )
    tokens = tokens.select("*", posexplode("tokens")).withColumn(
        "cell", xxhash64("leaf", "pos", "col")
    )
    supports = tokens.groupBy("cell").agg(
        F.sum("doc_cnt").alias("support"), F.max("leaf_support").alias("whole")
    )
    supports = materialize(
        supports.where(col("support") >= settings.min_docs), "token-supports"
    )
    all_but_one = (size("tokens") - 1).alias("all_but_one")
    is_word = (col("col") != WILDCARD).alias("is_word")
    tokens = tokens.select("shape_id", "leaf", "needed", "cell", all_but_one, is_word)
    frequent = lookup(
        tokens,
        supports,
        "cell",
        "inner",
        HotKeys(supports, "cell", "support"),
        spread_by=["shape_id"],
    )

    ranked = frequent.groupBy("shape_id", "leaf", "needed", "all_but_one", "whole").agg(
        sort_array(collect_list(struct("support", "cell", "is_word")), asc=False).alias(
            "cells"
        )
    )
    common = F.filter(
        F.slice("cells", 1, "all_but_one"),
        lambda token: token["support"] >= settings.min_short_support,
    )
    has_words = (
        size(F.filter(common, lambda token: token["is_word"])) >= MIN_FIXED_WORDS
    )
    fixed_cnt = least(
        "needed",
        when(has_words & (size(common) == col("all_but_one")), col("all_but_one")),
    )
    # Estimate template support from the least frequent required constant. Variable tokens have far lower support.
    support = try_element_at("cells", fixed_cnt)["support"]
    ranked, support = ranked.withColumn("support", support), col("support")
    constants = F.filter("cells", lambda token: 2 * token["support"] > support)["cell"]
    template = when(2 * support > col("whole"), col("leaf")).otherwise(
        xxhash64(constants)
    )
    return ranked.where(support.isNotNull()).select(
        "shape_id", template.alias("template")
    )


def find_recurring_lines(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return each line (`key`, 0-based `line_no`, `shape`) whose `template` recurs, with the template's `doc_cnt`."""
    lines = _find_candidate_lines(docs, settings)
    templates = materialize(_generalize_shapes(lines, settings), "templates")
    assigned = lookup(lines, templates, "shape_id", spread_by=["key", "line_no"])
    assigned = assigned.select(
        "key", "line_no", "shape", coalesce("template", "shape_id").alias("template")
    )
    return _filter_by_doc_frequency(assigned, "template", settings.min_docs)


def describe_templates(lines: DataFrame) -> DataFrame:
    """Return the `doc_cnt` and `pattern` of each `template` in the output of `find_recurring_lines`.

    The pattern has a wildcard at every position where the template's lines differ.
    """
    tokens = lines.select("template", "doc_cnt", posexplode(split("shape", " ")))
    pattern_token = when(F.min("col") == F.max("col"), F.min("col")).otherwise(WILDCARD)
    positions = tokens.groupBy("template", "doc_cnt", "pos").agg(
        pattern_token.alias("token")
    )
    sorted_tokens = sort_array(collect_list(struct("pos", "token")))
    return positions.groupBy("template", "doc_cnt").agg(
        array_join(sorted_tokens["token"], " ").alias("pattern")
    )


def drop_recurring_lines(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove recurring lines from `text`, adding the original line count `n_lines` and the removed count `n_dropped`.

    A recurring line is removed from every document, so deduplicate whole documents first. Duplicate rows count as
    one document and do not make their lines recur. Blank lines are kept. Null text stays null and has zero lines.
    """
    dropped_col = unique_column_name("dropped", docs)
    with eager_shuffle_cleanup(docs.sparkSession):
        by_document = find_recurring_lines(docs, settings).groupBy("key")
        dropped = materialize(
            by_document.agg(collect_list("line_no").alias(dropped_col)), "dropped-lines"
        )
    dropped_indices = coalesce(dropped_col, array().cast("array<int>"))

    lines_col = unique_column_name("lines", docs)
    kept_lines = transform(
        array_except(sequence(lit(0), size(lines_col) - 1), dropped_indices),
        lambda i: get(lines_col, i),
    )
    return (
        join_attributes(docs, dropped)
        .withColumn(lines_col, _split_lines())
        .withColumn(
            "text",
            when(col(dropped_col).isNull(), col("text")).otherwise(
                array_join(kept_lines, "\n")
            ),
        )
        .withColumns(
            {
                "n_lines": coalesce(array_size(lines_col), lit(0)),
                "n_dropped": size(dropped_indices),
            }
        )
        .drop(dropped_col, lines_col)
    )
