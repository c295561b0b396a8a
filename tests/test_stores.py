"""Test that stored tables stay consistent when deliveries are split, replayed or interrupted."""

import shutil
from pathlib import Path

import pytest
from agelens.operators.fingerprints import compute_fingerprint
from agelens.operators.small_tables import create_small_table
from agelens.plans.ingestion import (
    app_audience_stats_merge,
    usage_log_merge,
    user_usage_features_merge,
)
from agelens.stores.batch_table import (
    BUCKETS_SETTING,
    BatchTable,
    bucket_by_key,
    upsert_by,
)
from agelens.stores.usage_log import UsageLogStore
from agelens.workspace import session_setting
from tests.tables import read_rows, spark_table, write_tables

DDL = "key int, value string"


def test_later_batches_upsert_keys_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("agelens.stores.batch_table.BATCHES_PER_SNAPSHOT", 2)
    table = BatchTable(spark, str(tmp_path), DDL, upsert_by("key"))
    expected = {}
    assert table.read().collect() == []
    for batch_name, keys in zip("vwxyz", [(1, 2, 3), (2,), (), (3, 4), (1, 4)]):
        batch_df = create_small_table(spark, [(key, batch_name) for key in keys], DDL)
        table.add(batch_name, lambda batch_df=batch_df: batch_df)
        expected |= dict.fromkeys(keys, batch_name)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
        "snapshots"
    }


def test_run_compacts_only_buckets_over_threshold_and_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("agelens.stores.batch_table.BATCHES_PER_SNAPSHOT", 4)
    table = BatchTable(
        spark, str(tmp_path), DDL, upsert_by("key"), bucket_by_key("key")
    )
    table.add(
        "earlier-run",
        lambda: create_small_table(spark, [(key, "old") for key in range(200)], DDL),
    )
    previous_run_files = set(tmp_path.rglob("*.parquet"))
    monkeypatch.setattr("agelens.stores.batch_table._own_folders", set())
    for i in range(40):
        table.add(f"n{i}", lambda i=i: create_small_table(spark, [(7, str(i))], DDL))
        assert len(set(tmp_path.rglob("*.parquet")) - previous_run_files) <= 6
    assert previous_run_files < set(tmp_path.rglob("*.parquet"))
    for path in table.superseded_paths():
        shutil.rmtree(path)
    assert sorted(table.read().collect()) == [
        (key, "39" if key == 7 else "old") for key in range(200)
    ]


@pytest.mark.parametrize("bucket_cnt", [1, 32])
def test_table_keeps_initial_bucket_count(spark, tmp_path, bucket_cnt):
    def open_table() -> BatchTable:
        return BatchTable(
            spark, str(tmp_path), DDL, upsert_by("key"), bucket_by_key("key")
        )

    update_df = create_small_table(spark, [(7, "new")], DDL)
    with session_setting(spark, BUCKETS_SETTING, str(bucket_cnt)):
        open_table().add(
            "all",
            lambda: create_small_table(
                spark, [(key, "old") for key in range(640)], DDL
            ),
        )
    open_table().add("change", lambda: update_df)
    assert (
        len({bucket_dir.name for bucket_dir in tmp_path.rglob("bucket=*")})
        == bucket_cnt
    )
    bucket_rows = open_table().read(cells=open_table().cells_of(update_df)).collect()
    assert [row.value for row in bucket_rows if row.key == 7] == ["new"]
    assert 0.4 < len(bucket_rows) * bucket_cnt / 640 < 2


@pytest.mark.parametrize("bucket_cnt", [0, 12, 2**15])
def test_rejects_bucket_count_that_does_not_divide_cell_count(
    spark, tmp_path, bucket_cnt
):
    table = BatchTable(spark, str(tmp_path), DDL, by=bucket_by_key("key"))
    with session_setting(spark, BUCKETS_SETTING, str(bucket_cnt)), pytest.raises(
        ValueError, match="power of two"
    ):
        table.add("first", lambda: create_small_table(spark, [(1, "a")], DDL))
    assert table.batches() == []


def test_separate_deliveries_with_identical_rows_are_not_deduplicated(spark, tmp_path):
    row = (1, "a", 5, 1, None)
    for delivery in ("first", "second"):
        data_dir = write_tables(
            tmp_path / delivery,
            app_info=[],
            user_app_usage=[row],
            usage_increment=[row],
        )
        merged_df = user_usage_features_merge(spark, data_dir, tmp_path / "results")
    assert merged_df.first().usage_cnt == 3


def test_batch_is_applied_once_and_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), DDL)
    table.add("monday", lambda: create_small_table(spark, [(1, "half written")], DDL))
    next(tmp_path.rglob("_SUCCESS")).unlink()
    table.add("monday", lambda: create_small_table(spark, [(1, "whole")], DDL))
    table.add("monday", lambda: create_small_table(spark, [(1, "replayed")], DDL))
    assert table.read().collect() == [(1, "whole")]


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        BatchTable(spark, str(tmp_path), DDL).add(
            "../elsewhere", lambda: create_small_table(spark, [], DDL)
        )


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    row_a = (1, "a", 5, None, None)
    row_b = (1, "a", None, 5, None)
    deliveries = [[row_a, row_b], [row_b, row_a], [row_a, row_a], [row_a], [row_b], []]
    fingerprints = [
        compute_fingerprint(spark_table(spark, "usage_increment", rows))
        for rows in deliveries
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 5


def test_merge_appends_to_affected_partitions_without_rewriting_files(
    spark, odd_dir, tmp_path
):
    def get_file_mtimes():
        return {
            (path, path.stat().st_mtime_ns)
            for path in tmp_path.glob("log_day=*/*/*.parquet")
        }

    store = UsageLogStore(spark, str(tmp_path))
    usage_rows = read_rows(odd_dir, "user_app_usage")
    store.merge("log", spark_table(spark, "user_app_usage", usage_rows))
    mtimes_before = get_file_mtimes()
    store.merge(
        "late",
        spark_table(
            spark, "user_app_usage", [*usage_rows[:30], (77, "late", 1, 1, None)]
        ),
    )
    assert mtimes_before < get_file_mtimes()
    assert {path.parents[1].name for path, _ in get_file_mtimes() - mtimes_before} == {
        "log_day=undated"
    }
