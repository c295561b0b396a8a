import random

from pyspark.sql.functions import col, concat_ws, lit, replace
from pytest import approx

from agelens.llm.fingerprints import (
    LANES,
    subtract_fingerprints,
    add_fingerprints,
    to_hex,
    fingerprint,
    estimate_similarity,
    table_fingerprints,
)
from agelens.operators.small_tables import create_small_table
from tests.llm.corpora import (
    assert_rows_pass_through,
    make_documents,
    edge_case_documents,
    random_text,
)

PARAGRAPHS = [random_text(random.Random(seed), 20) for seed in range(400)]


def collect_fingerprints(spark, texts) -> list[str]:
    fingerprints_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", to_hex(fingerprint("text"))
    )
    return [hex_digest for _, hex_digest in sorted(fingerprints_df.collect())]


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(["", *PARAGRAPHS[:3]], k=rng.randint(0, 5)))
        for _ in range(300)
    ]
    multisets = [tuple(sorted(filter(None, text.split("\n")))) for text in texts]
    fingerprints = collect_fingerprints(spark, texts)
    assert (
        len(set(fingerprints))
        == len(set(multisets))
        == len(set(zip(fingerprints, multisets)))
        < len(set(texts))
    )


def test_incremental_update_matches_full_recomputation(spark):
    edits = [
        ("\n".join(PARAGRAPHS[n : n + 9]), PARAGRAPHS[n], "\n".join(PARAGRAPHS[-n:]))
        for n in range(1, 30)
    ]
    edits_df = create_small_table(
        spark, edits, "old string, deleted string, inserted string"
    )
    new_text = concat_ws("\n", "inserted", replace("old", "deleted", lit("")))
    updated = add_fingerprints(
        subtract_fingerprints(fingerprint("old"), fingerprint("deleted")),
        fingerprint("inserted"),
    )
    assert all(
        actual == expected
        for actual, expected in edits_df.select(
            updated, fingerprint(new_text)
        ).collect()
    )


def test_fingerprint_is_sensitive_to_long_text_suffix_and_repeat_count(spark):
    long_text = "\n".join(map(str, range(20_000)))
    assert (
        len(
            set(
                collect_fingerprints(
                    spark,
                    [long_text, f"{long_text}!", "a\n" * 2**16, "a\n" * 2**17, ""],
                )
            )
        )
        == 5
    )


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    pairs = [
        (
            overlap,
            "\n".join(PARAGRAPHS[start : start + 10]),
            "\n".join(PARAGRAPHS[start + 10 - overlap :][:10]),
        )
        for overlap in (0, 3, 8, 10)
        for start in range(0, 380, 20)
    ]
    pairs_df = create_small_table(spark, pairs, "common int, one string, other string")
    similarity_df = pairs_df.withColumn(
        "alike", estimate_similarity(fingerprint("one"), fingerprint("other"))
    )
    means = dict(similarity_df.groupBy("common").avg("alike").collect())
    assert means == approx({0: 0, 3: 0.3, 8: 0.8, 10: 1}, abs=0.07) and means[10] == 1


def test_table_fingerprint_ignores_document_boundaries(spark):
    joined_rows = [(0, "\n".join(PARAGRAPHS), "joined"), (1, None, "joined")]
    split_rows = [(n, paragraph, "apart") for n, paragraph in enumerate(PARAGRAPHS)]
    subset_rows = [(n, paragraph, None) for n, paragraph in enumerate(PARAGRAPHS[1:])]
    by_source = dict(
        table_fingerprints(
            make_documents(spark, joined_rows + split_rows + subset_rows), ["source"]
        ).collect()
    )
    assert by_source["joined"] == by_source["apart"] != by_source[None]
    assert table_fingerprints(make_documents(spark, split_rows)).collect() == [
        (by_source["joined"],)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    fingerprints_df = edge_case_documents(spark).withColumn(
        "lanes", fingerprint("text")
    )
    for row in assert_rows_pass_through(
        fingerprints_df.withColumn(
            "alike", estimate_similarity(col("lanes"), fingerprint(lit("")))
        )
    ):
        assert (
            len(row.lanes) == LANES
            and any(row.lanes) == bool(row.text)
            and row.alike == (not row.text)
        )
    assert table_fingerprints(make_documents(spark, [])).collect() == []
