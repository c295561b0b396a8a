"""Tests for benchmark decontamination. The benchmark questions are synthetic."""

import random
import re

import pytest

from agelens.llm import jobs
from agelens.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    with_contamination,
)
from agelens.llm.tables import read_table
from agelens.operators.small_tables import create_small_table
from tests.llm.corpora import (
    assert_rows_pass_through,
    make_documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
)

QUESTION_TEMPLATE = "{0} walks {2} {4} to the große market and {1} walks {3} {5}. How much further than {6} does {7} walk?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", "Ann", "3", "1,250.5", "km", "km", "Tom", "Ann"
)
ARITHMETIC_ITEM = "12 + 7 - 30 + 4 + 118 - 6 + 2 = 107"


def make_benchmark(spark, *texts):
    return create_small_table(spark, enumerate(texts), "item_id long, text string")


def collect_leaks(spark, texts, *items) -> dict:
    rng = random.Random(0)
    docs = make_documents(
        spark,
        [
            (n, f"{random_text(rng, 30)} {text} {random_text(rng, 30)}")
            for n, text in enumerate(texts)
        ],
    )
    leaks = find_leaks(docs, make_benchmark(spark, *items))
    return {(row.doc_id, row.item_id): row.is_verbatim for row in leaks.collect()}


def test_detects_partial_copies_and_case_spacing_and_punctuation_variants(spark):
    copies = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower(),
        BENCHMARK_ITEM.replace(" ", " *\n "),
        BENCHMARK_ITEM[: BENCHMARK_ITEM.index("further")],
    ]
    assert collect_leaks(spark, copies, ARITHMETIC_ITEM, BENCHMARK_ITEM) == {
        (n, 1): True for n in range(5)
    }


def test_template_match_requires_consistent_slot_substitutions(spark):
    texts = [
        QUESTION_TEMPLATE.format(
            "Ravi", "Zoë", "17", "40", "miles", "miles", "Ravi", "Zoë"
        ),
        QUESTION_TEMPLATE.format(
            "Ravi", "Zoë", "17", "17", "miles", "miles", "Ravi", "Zoë"
        ),
        QUESTION_TEMPLATE.format(
            "Ravi", "Zoë", "17", "40", "miles", "miles", "Mia", "Zoë"
        ),
        QUESTION_TEMPLATE.format(
            "Ravi", "Ravi", "17", "40", "miles", "miles", "Ravi", "Ravi"
        ),
        QUESTION_TEMPLATE.format(
            "Ravi", "Zoë", "17", "40", "miles", "hours", "Ravi", "Zoë"
        ),
        QUESTION_TEMPLATE.format(
            "17", "40", "Ravi", "Zoë", "miles", "miles", "17", "40"
        ),
    ]
    assert collect_leaks(spark, texts, BENCHMARK_ITEM) == {(0, 0): False, (1, 0): False}


def test_slot_substitutions_may_differ_in_token_count(spark):
    template = (
        "{0} buys some ripe pears and gives {1} {2} of them, so what has {0} left?"
    )
    items = template.format("Tom", "Ann", "3"), template.format(
        "Tom", "Anna Maria Lopez", "3"
    )
    texts = [
        template.format("Ravi", "Mary Jane", "5"),
        template.format("Ravi", "Zoë", "5"),
        template.format("Ravi", "Zoë", "2 1/2"),
        "Exercise\n" + template.format("Jean-Paul", "Mary Jane", "5"),
        template.format("Mary Jane", "Mary Jane", "5"),
    ]
    assert collect_leaks(spark, texts, *items) == {
        (n, item_id): False for n in range(4) for item_id in range(2)
    }


def test_items_shorter_than_window_require_full_match(
    spark, as_if_large, assert_native
):
    items = "Who painted the Blue Barn?", "Spell große backwards.", "Define entropy."
    texts = [
        "who painted the blue barn",
        "Who painted the Blue",
        items[1].upper(),
        "\nDefine entropy!\n",
        items[2],
    ]
    assert collect_leaks(spark, texts, *items) == {
        (0, 0): True,
        (2, 1): True,
        (3, 2): True,
    }
    assert_native(
        find_leaks(
            make_documents(spark, enumerate(texts)), make_benchmark(spark, *items)
        )
    )


def test_ignores_short_or_non_contiguous_overlaps(spark):
    non_contiguous_text = "walks 3 km to the große, and far apart from that: How much further than Tom does"
    assert (
        collect_leaks(
            spark,
            [
                BENCHMARK_ITEM[: BENCHMARK_ITEM.index(" and")],
                non_contiguous_text,
                "How much?",
            ],
            BENCHMARK_ITEM,
            "How much?",
        )
        == {}
    )


def test_slot_only_item_requires_verbatim_match(spark):
    assert collect_leaks(
        spark, [ARITHMETIC_ITEM, " ".join(map(str, range(50)))], ARITHMETIC_ITEM
    ) == {(0, 0): True}


def test_detects_leak_in_most_documents_and_at_end_of_long_document(
    spark, as_if_large, assert_native
):
    rng = random.Random(1)
    rows = [
        (n, f"{random_text(rng, 40_000 if n == 1 else 9)} {BENCHMARK_ITEM * (n % 3)}")
        for n in range(300)
    ]
    clean_docs = drop_contaminated(
        make_documents(spark, rows), make_benchmark(spark, BENCHMARK_ITEM)
    )
    assert sorted(row.doc_id for row in clean_docs.collect()) == list(range(0, 300, 3))
    assert_native(clean_docs)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    leaked_text = edge_case_rows()[0][1]
    items = create_small_table(
        spark,
        [(None, leaked_text), (None, leaked_text), (1, None), (2, "")],
        "item_id long, text string",
    )
    for row in assert_rows_pass_through(
        with_contamination(edge_case_documents(spark), items)
    ):
        assert row[-3:] == ((True, 1, 40) if row.text == leaked_text else (False, 0, 0))


@pytest.mark.parametrize(
    "texts, items", [([], [BENCHMARK_ITEM]), ([BENCHMARK_ITEM], [])]
)
def test_empty_tables(spark, texts, items):
    assert collect_leaks(spark, texts, *items) == {}


def test_job_flags_exactly_the_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    item_ngrams = set().union(
        *(
            extract_ngrams(item.text)
            for item in read_table(spark, sample_dir, "benchmark").collect()
        )
    )
    docs = read_table(spark, sample_dir, "documents").collect()
    actual = dict(
        jobs.benchmark_contamination(spark, sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert actual == {
        doc.doc_id: bool(extract_ngrams(doc.text) & item_ngrams) for doc in docs
    } and any(actual.values())
