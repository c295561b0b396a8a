import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from agelens.llm import jobs, similarity_join
from agelens.llm.components import connected_components
from agelens.llm.minhash import MinHash
from agelens.llm.similarity_join import drop_near_duplicates, with_similarity_classes
from tests.comparison import assert_same_rows, run_reference_query
from tests.llm.corpora import (
    assert_rows_pass_through,
    make_documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
    apply_random_edits,
)


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_results(rows) -> Counter:
    shingle_sets = [shingle_set(row[1]) for row in rows]
    adjacency = [
        {n for n, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)}
        for a in shingle_sets
    ]
    results = Counter()
    for row, neighbours in zip(rows, adjacency):
        component = neighbours
        while (
            expanded := set().union(*(adjacency[n] for n in component))
        ) != component:
            component = expanded
        results[
            row[0],
            min({rows[n][0] for n in component} - {None}, default=None),
            len(neighbours) - 1,
        ] += 1
    return results


def count_results(rows) -> Counter:
    return Counter((row.doc_id, row.class_id, row.n_links) for row in rows)


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Return pairs above and below the threshold, a chain, a large cluster, duplicates and shared boilerplate."""
    rng, texts = random.Random(1), []
    for base in (random_text(rng, 100) for _ in range(20)):
        texts += [apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(4)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    cluster_base = random_text(rng, 90)
    boilerplate = random_text(rng, 30)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 2)) for _ in range(90)
    ] + [cluster_base.upper()] * 30
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 12))}" for _ in range(40)
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_classes_and_link_counts_match_brute_force(spark, families):
    assert count_results(
        with_similarity_classes(make_documents(spark, families)).collect()
    ) == brute_force_results(families)


def test_bucket_tiling_and_blocking_do_not_drop_or_duplicate_links(
    spark, families, as_if_large, monkeypatch
):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 700)
    result_df = with_similarity_classes(make_documents(spark, families), chunk_texts=16)
    assert count_results(result_df.collect()) == brute_force_results(families)


def test_drop_near_duplicates_matches_brute_force_classes(spark, families):
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, families), chunk_texts=16
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[1] for row in brute_force_results(families)}
    )


def test_near_duplicates_and_boilerplate_do_not_create_large_tiles(spark, monkeypatch):
    rng, members = random.Random(5), []
    original = random_text(rng, 200)
    boilerplate = random_text(rng, 60)
    texts = [apply_random_edits(rng, original, 1) for _ in range(600)] + [
        f"{boilerplate} {random_text(rng, 20)}" for _ in range(600)
    ]

    def record_members(df, *args, original_tiles=similarity_join._tiles):
        members.extend(df.collect())
        return original_tiles(df, *args)

    monkeypatch.setattr(similarity_join, "_tiles", record_members)
    actual = with_similarity_classes(
        make_documents(spark, enumerate(texts)), chunk_texts=32
    ).collect()
    assert sorted(count_results(actual)) == [
        (n, 0, 599) if n < 600 else (n, n, 0) for n in range(1_200)
    ]
    assert max(member["count"] for member in members) <= 32


def test_links_pairs_at_threshold_but_not_below(spark):
    first, second = (random_text(random.Random(seed), 104).split() for seed in (2, 3))
    rows = enumerate(
        " ".join(words) for words in (first, first[:84], second, second[:83])
    )
    actual = count_results(
        with_similarity_classes(make_documents(spark, rows)).collect()
    )
    assert sorted(actual) == [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)]


def test_each_stage_prunes_when_posterior_is_below_tolerance():
    minhash = MinHash(tolerance=1e-3)
    grid = (np.arange(100_000) + 0.5) / 100_000

    def posterior(matches: int, comparisons: int) -> float:
        density = grid**matches * (1 - grid) ** (comparisons - matches)
        return density[grid >= 0.8].sum() / density.sum()

    for span, min_matches in minhash.looks:
        assert (
            posterior(min_matches - 1, 6 * span.stop)
            < 1e-3
            <= posterior(min_matches, 6 * span.stop)
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs(spark):
    rng, minhash = random.Random(4), MinHash()
    texts = [
        words[:size]
        for words in (random_text(rng, 104).split() for _ in range(200))
        for size in (104, 84, 49)
    ]
    sketches = make_documents(spark, enumerate(map(" ".join, texts))).select(
        "doc_id", minhash.sketch("text")["signature"]
    )
    signatures = np.array([signature for _, signature in sorted(sketches.collect())])
    full_text_ids = np.arange(0, 600, 3)
    assert (
        signatures[full_text_ids] == signatures[full_text_ids + 1]
    ).mean() == approx(0.8**6, abs=0.02)
    assert len(minhash.prune(signatures, full_text_ids, full_text_ids + 1)[0]) == 200
    assert len(minhash.prune(signatures, full_text_ids, full_text_ids + 2)[0]) == 0


def test_connected_components_handles_long_chain_and_large_star(spark):
    edges = spark.range(1, 2_000).selectExpr(
        "id AS node", "if(id < 1000, id - 1, 1000) AS other"
    )
    members = {}
    for node, component in connected_components(edges).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(1_000)),
        list(range(1_000, 2_000)),
    ]


def test_handles_edge_case_rows(spark, as_if_large):
    rows = assert_rows_pass_through(with_similarity_classes(edge_case_documents(spark)))
    assert count_results(rows) == brute_force_results(edge_case_rows())


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    deduplicated_df = drop_near_duplicates(edge_case_documents(spark))
    assert deduplicated_df.columns == edge_case_documents(spark).columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 1, -(2**63), None, 5, 7, 8, 9]
    )


def test_handles_empty_input(spark):
    assert with_similarity_classes(make_documents(spark, [])).collect() == []


def test_job_matches_reference_query(spark, sample_dir):
    assert_same_rows(
        jobs.similarity_classes(spark, sample_dir),
        run_reference_query(sample_dir, "similarity_classes"),
    )
