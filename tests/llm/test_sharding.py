import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from agelens.llm import jobs, sharding
from agelens.llm.sharding import pack_bins, with_shards, write_shards
from agelens.llm.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_rows_pass_through,
    make_documents,
    edge_case_documents,
    random_text,
)


@pytest.fixture(scope="module")
def varied() -> list[tuple]:
    """Return a mix of byte-heavy, token-heavy and nearly empty documents, including duplicates."""
    rng = random.Random(0)
    text_factories = (
        lambda: "z" * rng.randint(200, 3_000),
        lambda: "a " * rng.randint(20, 400),
        lambda: "",
    )
    texts = [f"{n} {rng.choice(text_factories)()}" for n in range(4_000)]
    return list(enumerate(texts + rng.choices(texts[:100], k=600)))


def assert_contiguous_slots(rows):
    for shard, row_cnt in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(row_cnt)
        )


def shard_imbalance(rows, size_fn) -> float:
    loads = np.bincount(
        [row.shard for row in rows], [size_fn(row.text or "") for row in rows], 8
    )
    return np.abs(loads / loads.mean() - 1).max()


def test_pack_bins_maximizes_dot_product_with_residual_capacity():
    bins, residuals = pack_bins(
        np.array([[1.0, 1], [0, 3], [4, 0]]), np.array([[5.0, 3], [3, 4]])
    )
    assert bins.tolist() == [0, 1, 0] and residuals.tolist() == [[0, 2], [3, 1]]


def test_balances_bytes_tokens_and_rows_and_keeps_duplicates_adjacent(
    spark, varied, monkeypatch
):
    monkeypatch.setattr(sharding, "LOT_GROUPS_PER_SHARD", 100)
    rows = with_shards(make_documents(spark, varied), 8).collect()
    assert sorted(row[:2] for row in rows) == varied
    assert_contiguous_slots(rows)
    for size_fn in (
        lambda text: len(text) + 1,
        lambda text: len(text.split()),
        lambda text: 1,
    ):
        assert shard_imbalance(rows, size_fn) < 0.02
    texts = [row.text for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    assert (
        sum(previous != current for previous, current in zip(texts, texts[1:]))
        == len(set(texts)) - 1
    )
    assert len({(row.text, row.shard) for row in rows}) == len(set(texts))


def test_shard_assignment_is_independent_of_partitioning(spark, varied, configure):
    expected = with_shards(make_documents(spark, varied), 5).toArrow()
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        with_shards(make_documents(spark, reversed(varied)).repartition(11), 5),
        expected,
    )


def test_splits_only_groups_exceeding_shard_byte_size(spark, varied):
    hot_text = random_text(random.Random(1), 80)
    skewed_rows = [(10_000 + n, hot_text if n % 2 else None) for n in range(6_000)]
    rows = with_shards(make_documents(spark, varied + skewed_rows), 8).collect()
    assert_contiguous_slots(rows)
    assert shard_imbalance(rows, lambda text: len(text.encode()) + 1) < 0.1
    shard_cnts = Counter(text for text, _ in {(row.text, row.shard) for row in rows})
    assert [text for text, shard_cnt in shard_cnts.items() if shard_cnt > 1] == [
        hot_text
    ]


def test_supports_custom_grouping_column(spark):
    sharded_df = with_shards(
        make_documents(spark, [(n, f"text {n}", f"site{n % 40}") for n in range(400)]),
        4,
        col("source"),
    )
    assert sharded_df.select("source", "shard").distinct().count() == 40
    assert [row["count"] for row in sharded_df.groupBy("shard").count().collect()] == [
        100
    ] * 4


def test_write_shards_writes_rows_in_slot_order(spark, varied, as_if_large, tmp_path):
    write_shards(
        with_shards(make_documents(spark, varied[:500]), 2), str(tmp_path / "shards")
    )
    saved = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}").to_pydict()
        for shard in range(2)
    ]
    assert all(shard["slot"] == list(range(len(shard["slot"]))) for shard in saved)
    assert (
        sorted(row for shard in saved for row in zip(shard["doc_id"], shard["text"]))
        == varied[:500]
    )


def test_handles_edge_case_rows_and_empty_input(spark, as_if_large):
    rows = assert_rows_pass_through(
        with_shards(edge_case_documents(spark).withColumn("shard", lit("old")), 8)
    )
    assert_contiguous_slots(rows)
    assert len({row.shard for row in rows if not row.text}) == 1
    assert with_shards(make_documents(spark, []), 8).collect() == []


def test_job_reports_sizes_and_checksums_and_balances_shards(spark, sample_dir):
    rows = (
        jobs.shard_assignment(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    for row in rows:
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
        )
    assert (
        len(rows) == 1_000
        and shard_imbalance(rows, lambda text: len(text.encode()) + 1) < 0.01
    )
