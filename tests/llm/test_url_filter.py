"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import concat, lit

from agelens.llm import jobs
from agelens.llm.url_filter import Rule, Vocabulary, classify_urls
from agelens.operators.small_tables import create_small_table
from tests.llm.corpora import assert_rows_pass_through, edge_case_documents


def collect_url_verdicts(spark, urls, *args) -> dict:
    pages = create_small_table(spark, [(url,) for url in urls], "url string")
    return {row.url: row for row in classify_urls(pages, *args).collect()}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/porn": ("example.com", "/EN/porn", "com/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/x://b.com/": ("a.net", "/fr/x://b.com/", "net/fr/", "block"),
        "http://a.net/de/": ("a.net", "/de/", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://ÄB.com?next=/en/": ("Äb.com", "", None, "allow"),
        "://#/": ("", "", None, "allow"),
        "example.com/en/xxx": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert {
        url: row[1:5]
        for url, row in collect_url_verdicts(spark, expected, jobs.URL_RULES).items()
    } == expected


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.test/free-porn": "block",
        "http://a.test/%50%4Frn4u": "block",
        "http://casino777.test/poker": "block",
        "http://a.test/casino?bonus=1": "block",
        "http://a.test/casino/casino/casino": "allow",
        "http://a.test/adult-education/cheap": "allow",
        "http://essex.test/alphabet/sextant/xxxl": "allow",
    }
    assert {
        url: row.verdict for url, row in collect_url_verdicts(spark, expected).items()
    } == expected


def test_hit_counts_match_per_term_regex_search(spark):
    rng = random.Random(0)
    vocabulary = Vocabulary(["ab", "a-b"], {"b": 0.5, "ba": 1.0, "b-b": 2.0})
    for url, row in collect_url_verdicts(
        spark,
        {"".join(rng.choices("abB-1é", k=14)) for _ in range(500)},
        (),
        vocabulary,
    ).items():

        def count_occurrences(term: str) -> int:
            return len(re.findall(f"(?<![abé])(?={term}(?![abé]))", url.lower()))

        soft_weights = [
            weight
            for term, weight in vocabulary.soft.items()
            if count_occurrences(term)
        ]
        assert row[-3:] == (
            sum(map(count_occurrences, vocabulary.strict)),
            len(soft_weights),
            sum(soft_weights),
        )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    pages = edge_case_documents(spark).withColumns(
        {"url": concat(lit("ftp://"), "text"), "verdict": lit(1)}
    )
    assert {
        row.verdict
        for row in assert_rows_pass_through(classify_urls(pages, jobs.URL_RULES))
    } == {"allow"}
    assert collect_url_verdicts(spark, []) == {}
    assert (
        collect_url_verdicts(spark, ["porn"], (), Vocabulary((), {}))["porn"].verdict
        == "allow"
    )


def test_conflicting_rules_block_and_unknown_verdicts_raise(spark):
    assert (
        collect_url_verdicts(
            spark, ["x://a/"], [Rule("allow", "a"), Rule("block", "A")]
        )["x://a/"].verdict
        == "block"
    )
    with pytest.raises(ValueError, match="maybe"):
        collect_url_verdicts(spark, [], [Rule("maybe", "a")])


def test_job_classifies_all_pages_without_shuffling_or_reading_html(
    spark, sample_dir, capsys
):
    verdicts = jobs.url_verdicts(spark, sample_dir)
    verdicts.explain("formatted")
    assert not re.search("Exchange|html", capsys.readouterr().out)
    assert verdicts.count() == 250 and {row.verdict for row in verdicts.collect()} == {
        "allow",
        "block",
    }
