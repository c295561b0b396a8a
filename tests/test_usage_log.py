"""Test shuffle volume and deduplication of usage log merges on synthetic data."""

from agelens.stores.usage_log import UsageLogStore
from agelens.workspace import materialize
from tests.comparison import assert_same_rows


def make_usage_rows(spark, start: int, end: int):
    columns = (
        "xxhash64(id) AS uid",
        "string(id % 50) AS appid",
        "nullif(id, 7) AS duration",
        "id % 9 AS times",
    )
    date_expr = "date_from_unix_date(nullif(int(id % 4), 0)) AS use_date"
    return materialize(spark.range(start, end).selectExpr(*columns, date_expr), "usage")


def test_merge_into_new_partitions_shuffles_once(spark, tmp_path, shuffled_bytes):
    usage_df = make_usage_rows(spark, 0, 40_000)
    store = UsageLogStore(spark, str(tmp_path))
    single_shuffle_bytes = shuffled_bytes(
        lambda: materialize(usage_df.repartition("uid"), "shuffled")
    )
    assert (
        shuffled_bytes(lambda: store.merge("log", usage_df))
        < 1.5 * single_shuffle_bytes
    )


def test_merge_deduplicates_day_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("agelens.stores.usage_log.ROWS_PER_TASK", 150)
    usage_df = make_usage_rows(spark, 0, 1_000)
    store = UsageLogStore(spark, str(tmp_path))
    store.merge("log", usage_df.union(usage_df))
    assert_same_rows(store.read().select(usage_df.columns), usage_df)


def test_merge_above_broadcast_threshold_avoids_full_shuffle_of_stored_rows(
    spark, tmp_path, configure, shuffled_bytes
):
    usage_df = make_usage_rows(spark, 0, 40_000)
    late_df = make_usage_rows(spark, -1_000, 1_000)
    store = UsageLogStore(spark, str(tmp_path))
    initial_merge_bytes = shuffled_bytes(lambda: store.merge("log", usage_df))
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    assert (
        shuffled_bytes(lambda: store.merge("late", late_df)) < initial_merge_bytes / 3
    )
    assert_same_rows(
        store.read().select(usage_df.columns), make_usage_rows(spark, -1_000, 40_000)
    )
