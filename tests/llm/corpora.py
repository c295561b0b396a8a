"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from agelens.operators.small_tables import create_small_table

SYLLABLES = (
    "ba",
    "de",
    "ki",
    "lo",
    "mu",
    "na",
    "pe",
    "ri",
    "so",
    "tu",
    "vé",
    "wa",
    "zo",
    "gü",
)

# Names of the operators' internal columns, used to test for column name collisions.
CLASHING_NAMES = (
    "key _key __key _facts _salt _place _range _source _draw _start _quota_ends _repeat _repeats _rule _hits _lines "
    "_dropped digest node count label features hash start tokens line leaf item rest block bytes weight"
).split()


def random_text(rng: random.Random, word_cnt: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(word_cnt)
    )


def apply_random_edits(rng: random.Random, text: str, edit_cnt: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), edit_cnt):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return create_small_table(
        spark, rows_with_source, "doc_id long, text string, source string"
    ).repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and non-unique IDs."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    return [
        (1, duplicate_text, "web"),
        (1, duplicate_text, "web"),
        (1, random_text(rng, 30), "books"),
        (-(2**63), None, None),
        (2**63 - 1, "", "web"),
        (4, " \t\r\n\n", ""),
        (None, duplicate_text, None),
        (None, random_text(rng, 25), "web"),
        (None, None, None),
        (5, long_text, "books"),
        (6, f"{long_text} 語彙 🙂", "Ünï"),
        (7, "x" * 70_000, "web"),
        (8, "a\n" * 70_000, "web"),
        (9, "one\x00two", "web"),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return make_documents(spark, edge_case_rows()).withColumns(
        {name: lit(name) for name in CLASHING_NAMES}
    )


def assert_rows_pass_through(result_df: DataFrame, changed: Iterable[str] = ()) -> list:
    """Assert that `result_df` preserves the edge-case documents, ignoring `changed` columns, and return its rows."""
    unchanged_cols = [
        name
        for name in edge_case_documents(result_df.sparkSession).columns
        if name not in changed
    ]
    rows = result_df.collect()
    expected = (
        edge_case_documents(result_df.sparkSession).select(*unchanged_cols).collect()
    )
    assert Counter(
        tuple(row[name] for name in unchanged_cols) for row in rows
    ) == Counter(map(tuple, expected))
    return rows
