import random
from collections import Counter

import pytest
from pytest import approx

from agelens.llm import jobs
from agelens.llm.mixing import (
    MixSettings,
    apportion,
    expand_to_whole_documents,
    assign_cyclic_weights,
    mix_sources,
)
from agelens.llm.running_totals import with_exclusive_running_total
from agelens.operators.small_tables import create_small_table
from tests.llm.corpora import (
    assert_rows_pass_through,
    make_documents,
    edge_case_documents,
)


def compute_capped_targets(sizes: dict, weights: dict) -> dict:
    """Compute weighted targets capped at twice each source's size, iteratively redistributing the excess."""
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_meets_upsampled_targets(rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        sizes, {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
    assert dict(sampled_sizes) == approx(targets, rel=0.005, abs=1)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a skewed corpus in which one source has most rows and others are too small for their weight."""
    rng = random.Random(0)
    sources = rng.choices(
        ["Zine", "ads", "books", "web", "éditions", None],
        [1, 8, 10, 60, 12, 2],
        k=1_500,
    )
    return make_documents(
        spark,
        [(n, "w " * rng.randint(0, 300), source) for n, source in enumerate(sources)],
    )


@pytest.mark.parametrize("votes", [[53, 24, 23], [5, 5, 5, 5], [1_000, *range(1, 25)]])
def test_quotas_match_sequential_sainte_lague_allocation(spark, votes):
    allocated, expected = [0] * len(votes), Counter()
    for block in range(61):
        next_source = max(
            range(len(votes)),
            key=lambda source: votes[source] / (2 * allocated[source] + 1),
        )
        allocated[next_source] += 1
        expected[next_source, sum(block >= 61 * shard // 4 for shard in (1, 2, 3))] += 1
    quotas = apportion(
        create_small_table(
            spark, enumerate(map(float, votes)), "key int, target double"
        ),
        61,
        4,
    ).collect()
    assert Counter({(row.key, row.shard): row.quota for row in quotas}) == expected


def test_sources_reach_capped_targets_without_python_udfs(corpus, assert_native):
    mixed_df = mix_sources(corpus, assign_cyclic_weights(corpus, (3, 1, 2)))
    rows = mixed_df.collect()
    assert_meets_upsampled_targets(rows)
    assert all(
        row.target == 2 * row.source_size for row in rows if row.source == "Zine"
    )
    assert_native(mixed_df)


def test_shards_get_balanced_full_blocks_and_sources_repeat_only_when_exhausted(
    spark, corpus
):
    weights = create_small_table(
        spark,
        {"web": 10, "books": 3, "ads": 0, "absent": 9}.items(),
        "source string, weight int",
    )
    rows = mix_sources(
        corpus, weights, MixSettings(volume=0.7, max_block_words=64, shard_cnt=5)
    ).collect()
    block_sizes = Counter()
    for row in rows:
        for span in row.spans:
            assert 0 <= span.first_word < span.first_word + span.words <= row.size
            block_sizes[span.shard, row.source, span.block] += span.words
    assert set(block_sizes.values()) == {64} and {
        source for _, source, _ in block_sizes
    } == {"web", "books"}
    blocks_per_shard = Counter(shard for shard, _, _ in block_sizes)
    assert (
        len(blocks_per_shard) == 5
        and max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1
    )
    assert all(row.taken <= row.size for row in rows if row.source == "web")
    assert all(row.taken >= row.size for row in rows if row.source == "books")


def test_mix_depends_on_seed_but_not_partitioning(corpus, configure):
    def collect_sampled_sizes(docs, seed: int) -> dict:
        mixed_df = mix_sources(
            docs, assign_cyclic_weights(docs, (3, 1, 2)), MixSettings(seed=seed)
        )
        return dict(mixed_df.select("doc_id", "taken").collect())

    baseline = collect_sampled_sizes(corpus, 0)
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_sampled_sizes(corpus.repartition(7), 0)
        == baseline
        != collect_sampled_sizes(corpus, 1)
    )


def test_whole_document_repeat_count_is_rounded_sampling_ratio(spark):
    rows = [(0, 10, 20), (1, 10, 15), (2, 10, 14), (3, 10, 4), (4, 0, 0)]
    mixed_df = create_small_table(spark, rows, "n int, size long, taken long")
    assert sorted(row.n for row in expand_to_whole_documents(mixed_df).collect()) == [
        0,
        0,
        1,
        1,
        2,
    ]


def test_running_totals_match_per_group_window_sum(spark):
    df = spark.range(2_000).selectExpr(
        "id", "id % 7 = 0 AS kind", "xxhash64(id % 900) AS draw"
    )
    totals = Counter()
    rows = with_exclusive_running_total(
        df, "before", "id", within="kind", draw="draw", tie_breaks=["id"]
    ).collect()
    for row in sorted(rows, key=lambda row: (row.draw, row.id)):
        assert row.before == totals[row.kind]
        totals[row.kind] += row.id


def test_handles_edge_case_rows_and_empty_input(spark, as_if_large):
    docs = edge_case_documents(spark)
    empty_docs = make_documents(spark, [])
    rows = assert_rows_pass_through(
        mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    )
    assert all(row.size == len((row.text or "").split()) for row in rows)
    assert_meets_upsampled_targets(rows)
    assert (
        mix_sources(empty_docs, assign_cyclic_weights(empty_docs, (3, 1, 2))).collect()
        == []
    )


def test_job_meets_source_targets(spark, sample_dir):
    assert_meets_upsampled_targets(jobs.source_mix(spark, sample_dir).collect())
