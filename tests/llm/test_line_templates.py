"""Tests for template-based line deduplication. The log lines and boilerplate are synthetic."""

import random
from collections import Counter

from agelens.llm import jobs
from agelens.llm.line_templates import (
    TemplateSettings,
    describe_templates,
    drop_recurring_lines,
    find_recurring_lines,
)
from agelens.llm.tables import read_table
from tests.llm.corpora import (
    assert_rows_pass_through,
    make_documents,
    edge_case_documents,
    random_text,
)


def collect_pattern_counts(spark, lines) -> dict[str, int]:
    templates_df = describe_templates(
        find_recurring_lines(make_documents(spark, enumerate(lines)))
    )
    return {row.pattern: row.doc_cnt for row in templates_df.collect()}


def test_drops_templates_but_keeps_prose_blank_lines_and_rare_duplicates(
    spark, as_if_large, assert_native
):
    rng, rows, expected = random.Random(0), [], {}
    for n in range(90):
        content = [
            random_text(rng, 12),
            "",
            f"It is {random_text(rng, 6)}",
            *["Seen in four documents only"] * 3 * (n < 4),
        ]
        boilerplate = [
            f"{n} comments since 2024-03-{n % 28}",
            f"This page was  written by {random_text(rng, 1)} for the club\r",
        ]
        rows.append(
            (
                n,
                "\n".join(
                    [
                        boilerplate[0],
                        *content[:2],
                        "Accept cookies",
                        *content[2:],
                        boilerplate[1],
                    ]
                ),
            )
        )
        expected[n] = ("\n".join(content), len(content) + 3, 3)
    clean_docs = drop_recurring_lines(make_documents(spark, rows))
    assert {
        row.doc_id: (row.text, row.n_lines, row.n_dropped)
        for row in clean_docs.collect()
    } == expected
    assert_native(clean_docs)


def test_finds_multiple_templates_among_prose_in_one_leaf(spark):
    rng = random.Random(1)
    lines = [f"The user {random_text(rng, 1)} has logged in today" for _ in range(20)]
    lines += [f"The user guide is kept by {random_text(rng, 1)}" for _ in range(6)]
    lines += [f"The user {random_text(rng, 5)}" for _ in range(40)]
    assert collect_pattern_counts(spark, lines) == {
        "The user <*> has logged in today": 20,
        "The user guide is kept by <*>": 6,
    }


def test_template_matches_rare_field_value_but_not_different_token_count(spark):
    lines = ["Backup job ended with status fine"] * 30 + [
        "Backup job ended with status failed"
    ]
    pattern_cnts = collect_pattern_counts(
        spark, [*lines, "Backup job ended with status not known"]
    )
    assert pattern_cnts == {"Backup job ended with status <*>": 31}


def test_frequent_short_lines_form_templates_but_prose_and_headings_do_not(spark):
    rng = random.Random(2)
    lines = [
        f"{prefix} {random_text(rng, 1)}"
        for prefix in ("Signed in as", "Posted by")
        for _ in range(30)
    ]
    lines += [f"Signed in {random_text(rng, 2)}" for _ in range(40)]
    lines += [f"It was {random_text(rng, 1)}" for _ in range(8)]
    lines += [f"Chapter {n} {random_text(rng, 1)}" for n in range(30)]
    assert collect_pattern_counts(spark, lines) == {
        "Signed in as <*>": 30,
        "Posted by <*>": 30,
    }


def test_numeric_lines_match_only_as_exact_duplicates(spark):
    assert collect_pattern_counts(
        spark, [f"{n} {n * n}" for n in range(30)] + ["404 500"] * 5
    ) == {"404 500": 5}


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = assert_rows_pass_through(
        drop_recurring_lines(edge_case_documents(spark), TemplateSettings(min_docs=3))
    )
    assert all(
        (row.n_lines, row.n_dropped)
        == (0 if row.text is None else row.text.count("\n") + 1, 0)
        for row in rows
    )
    deduped_df = drop_recurring_lines(
        edge_case_documents(spark), TemplateSettings(min_docs=2)
    )
    emptied_docs = [
        (row.doc_id, row.text)
        for row in assert_rows_pass_through(deduped_df, changed=["text"])
        if row.n_dropped
    ]
    assert Counter(emptied_docs) == {(1, ""): 2, (None, ""): 1}
    assert drop_recurring_lines(make_documents(spark, [])).collect() == []


def test_job_drops_lines_in_at_least_five_documents_and_keeps_almost_all_others(
    spark, sample_dir
):
    lines_by_doc = {
        doc.doc_id: doc.text.split("\n")
        for doc in read_table(spark, sample_dir, "documents").collect()
    }
    doc_cnts = Counter(line for lines in lines_by_doc.values() for line in set(lines))
    output_lines = {
        line
        for row in jobs.template_line_dedup(spark, sample_dir).collect()
        for line in row.text.splitlines()
    }
    rare_lines = {line for line, doc_cnt in doc_cnts.items() if doc_cnt < 5}
    assert output_lines <= rare_lines and len(output_lines) > 0.99 * len(rare_lines)
