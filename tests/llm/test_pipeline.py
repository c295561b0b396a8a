"""End-to-end pipeline tests on a synthetic corpus with injected toxic text, near-duplicates and benchmark items."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from agelens.llm.stages import run_stages
from agelens.llm.tables import read_table
from agelens.operators.small_tables import create_small_table
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents,
    edge_case_documents,
    random_text,
    apply_random_edits,
)

CLEAN = range(200)
TOXIC = range(200, 250)
COPIES = range(250, 270)
LEAKS = range(270, 280)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("planted")
    benchmark_item, texts = random_text(rng, 20), [random_text(rng, 120) for _ in CLEAN]
    texts += [f"{random_text(rng, 60)} nitwit {random_text(rng, 60)}" for _ in TOXIC]
    texts += [apply_random_edits(rng, texts[n % 7], n % 2) for n in COPIES]
    texts += [f"{random_text(rng, 100)} {benchmark_item}" for _ in LEAKS]
    tables = {
        "documents": make_documents(
            spark, [(n, text, "ab"[n % 4 > 0]) for n, text in enumerate(texts)]
        ),
        "labels": create_small_table(
            spark, [(n, int(n in TOXIC)) for n in range(240)], "doc_id long, toxic int"
        ),
        "benchmark": create_small_table(
            spark, [(0, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_receives_previous_stage_output(spark, planted_dir, monkeypatch):
    stage_input_ids = []

    def spy_on(stage):
        def wrapper(spark, docs, data_dir):
            assert docs.columns == read_table(spark, data_dir, "documents").columns
            stage_input_ids.append(sorted(row.doc_id for row in docs.collect()))
            return stage(spark, docs, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    rows = corpus_pipeline.run(spark, planted_dir).collect()
    assert stage_input_ids[1:4] == [
        [*CLEAN, *COPIES, *LEAKS],
        [*CLEAN, *LEAKS],
        [*CLEAN],
    ]
    assert sorted(row.doc_id for row in rows) == stage_input_ids[4]
    assert Counter(row.source for row in rows) == {"a": 100, "b": 200}
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert len({(row.shard, row.slot) for row in rows}) == 300 and {
        row.shard for row in rows
    } == set(range(8))


def test_pipeline_preserves_columns_of_edge_case_rows(spark, planted_dir):
    docs = (
        edge_case_documents(spark)
        .withColumnRenamed("weight", "size")
        .withColumnRenamed("bytes", "taken")
    )
    sharded_df = run_stages(spark, docs, planted_dir, corpus_pipeline.STAGES)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert {row[3:-2] for row in sharded_df.collect()} == {tuple(CLASHING_NAMES)}


def test_empty_corpus_produces_no_shards(spark, planted_dir):
    assert (
        run_stages(
            spark, make_documents(spark, []), planted_dir, corpus_pipeline.STAGES
        ).collect()
        == []
    )
