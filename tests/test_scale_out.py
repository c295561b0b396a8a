"""Test the operators that keep large and skewed tables distributed, and the main jobs' physical plans."""

import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, spark_partition_id

from agelens.cli import JOBS
from agelens.operators.audience import audience_statistics
from agelens.operators.bundles import find_frequent_bundles
from agelens.operators.catalogue import Catalogue
from agelens.operators.co_installs import find_top_co_installed_apps
from agelens.operators.joins import HotKeys, LongTailJoiner, lookup, find_new_rows
from agelens.operators.numbering import with_row_number
from agelens.operators.small_tables import create_small_table
from agelens.operators.usage_features import build_usage_features
from agelens.sources.inputs import Inputs
from agelens.workspace import materialize
from tests.comparison import assert_same_rows, run_reference_query
from tests.tables import edge_case_tables, spark_table, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def few_keys_fit(configure, monkeypatch):
    """Lower the broadcast limits so that only the rows of ten frequent keys are broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    monkeypatch.setattr("agelens.operators.joins.POPULAR_KEY_CNT", 10)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(0, 24_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "hashed_bytes, strategy", [(2**20, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_salted_lookup_matches_plain_join(
    spark, as_if_large, monkeypatch, plan_of, skewed, how, hashed_bytes, strategy
):
    monkeypatch.setattr("agelens.operators.joins.MAX_HASHED_BYTES", hashed_bytes)
    lookup_df = spark.range(3_000).selectExpr(
        "nullif(id DIV 2, 0) AS key", "id AS value"
    )
    joined_df = lookup(skewed, lookup_df, "key", how)
    assert strategy in plan_of(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, as_if_large, configure, skewed
):
    configure("spark.sql.shuffle.partitions", 16)
    joined_df = lookup(
        skewed.repartition(16),
        spark.range(24_000).selectExpr("id AS key", "id AS value"),
        "key",
    )
    partition_sizes = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("size"), F.max("value"))
        .collect()
    )
    assert max(partition.size for partition in partition_sizes) < 24_000 / 6


@pytest.mark.parametrize("how", ["left", "inner"])
def test_long_tail_join_broadcasts_frequent_keys_and_shuffles_rare_keys(
    spark, few_keys_fit, plan_of, skewed, how
):
    lookup_df = materialize(
        spark.range(20_000).selectExpr("id DIV 2 AS key", "xxhash64(id) AS value"),
        "table",
    )
    joined_df = LongTailJoiner(skewed, "key").lookup(lookup_df, how)
    assert "Union" in plan_of(joined_df) and "_salt" not in plan_of(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "job",
    [
        "audience_feature_matrix",
        "event_app_stats",
        "user_audience_age_shares",
    ],
)
def test_jobs_match_reference_when_only_popular_apps_are_broadcast(
    spark, sample_dir, few_keys_fit, job
):
    assert_same_rows(JOBS[job](spark, sample_dir), run_reference_query(sample_dir, job))


def test_find_new_rows_prefilters_with_broadcast_and_handles_hash_collisions(
    spark, few_keys_fit, plan_of
):
    stored_df = materialize(
        spark.range(20_000).selectExpr("id AS left", "nullif(id, 5) AS right"), "stored"
    )
    incoming_df = create_small_table(
        spark, [(1, 1), (1, 2), (5, None), (None, 5)], "left long, right long"
    )
    new_df = find_new_rows(incoming_df, stored_df, ["left", "right"])
    assert "BroadcastHashJoin LeftSemi" in plan_of(new_df)
    assert set(new_df.collect()) == {(1, 2), (None, 5)}


def test_only_high_frequency_keys_are_hot(skewed):
    assert set(HotKeys(skewed, "key").values) == {7, None}
    assert set(
        HotKeys(skewed.groupBy("key").count(), "key", weight="count").values
    ) == {7, None}


def test_row_numbers_are_contiguous_across_partitions(spark, as_if_large):
    df = spark.range(0, 3_000, numPartitions=4).selectExpr(
        "id", "if(id % 10 = 0, 'rare', 'common') AS kind"
    )
    numbered_rows = with_row_number(df, [desc("id")], "position").collect()
    assert len(numbered_rows) == 3_000 and all(
        row.position == 3_000 - row.id for row in numbered_rows
    )
    group_counts = Counter()
    for row in sorted(
        with_row_number(df, ["id"], "position", start=0, within="kind").collect()
    ):
        assert row.position == group_counts[row.kind]
        group_counts[row.kind] += 1


@pytest.mark.parametrize("job", ["event_user_categories"])
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, odd_dir, as_if_large, job
):
    result_df = JOBS[job](spark, odd_dir)
    expected = result_df.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)


def test_bundles_of_universally_installed_apps_are_not_collected_to_driver(
    spark, monkeypatch
):
    def collect_with_size_check(df, collect=type(spark.range(0)).collect):
        assert len(rows := collect(df)) <= 14
        return rows

    monkeypatch.setattr(type(spark.range(0)), "collect", collect_with_size_check)
    installed_df = spark_table(
        spark,
        "user_app_actived",
        [(uid, "#".join("abcdefghijklmn")) for uid in range(30)],
    )
    bundles_df = find_frequent_bundles(
        installed_df, spark_table(spark, "age_train", [(0, 1), (1, 4)])
    )
    summary_df = bundles_df.groupBy("user_cnt", "mean_age_group").agg(
        count_distinct("bundle"), count("*")
    )
    assert summary_df.collect() == [(30, 2.5, 2**14 - 15, 2**14 - 15)]


def test_unsliced_app_materializes_only_top_co_installs(
    spark, sample_dir, written_tables
):
    find_top_co_installed_apps(Inputs(spark, sample_dir).installed)
    assert (
        written_tables[-1].groupBy("app_no").count().agg(F.max("count")).first()[0]
        == 10
    )


@pytest.mark.parametrize(
    "job",
    [
        "event_app_stats",
        "event_user_categories",
        "app_audience_profile",
        "segment_usage_totals",
    ],
)
def test_large_table_plans_scan_usage_log_at_most_twice(
    spark, odd_dir, as_if_large, monkeypatch, job
):
    usage_df = Inputs(spark, odd_dir).usage
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Inputs, "usage", usage_df.mapInArrow(count_rows, usage_df.schema)
    )
    assert_same_rows(JOBS[job](spark, odd_dir), run_reference_query(odd_dir, job))
    assert usage_df.count() <= rows_read.value <= 2 * usage_df.count()


def test_usage_measures_are_preaggregated_per_app_before_shuffle(
    spark, odd_dir, as_if_large, shuffled_bytes
):
    def measure_shuffle_bytes(value_expr: str) -> int:
        columns = (
            "id AS uid",
            "string(id % 20) AS appid",
            f"{value_expr} AS duration",
            f"{value_expr} % 97 AS times",
        )
        usage_df = spark.range(30_000).selectExpr(
            *columns, "date '2024-03-01' AS use_date"
        )
        return shuffled_bytes(
            lambda: audience_statistics(
                usage_df, Inputs(spark, odd_dir).devices
            ).collect()
        )

    assert measure_shuffle_bytes("bigint(hash(id))") < 1.2 * measure_shuffle_bytes("1L")


def test_date_filter_is_pushed_down_through_salted_join(
    spark, as_if_large, plan_of, tmp_path
):
    tables = edge_case_tables()
    tables["user_app_usage"] += [
        (1, "flood", n, 1, None) for n in range(len(tables["user_app_usage"]))
    ]
    enriched_df = JOBS["usage_events_enriched"](spark, write_tables(tmp_path, **tables))
    plan = plan_of(enriched_df.where("use_date = '2024-03-01'"))
    assert "_salt" in plan and re.search(
        r"PushedFilters: .*EqualTo\(use_date,2024-03-01\)", plan
    )


def test_bundle_min_support_is_inclusive(spark):
    installed_df = spark_table(
        spark,
        "user_app_actived",
        enumerate(["a#b"] * 7 + ["a#c"] * 6 + ["c"] * 87 + ["#"]),
    )
    bundles_df = find_frequent_bundles(
        installed_df, spark_table(spark, "age_train", []), Fraction(7, 100), min_users=1
    )
    assert bundles_df.collect() == [("a#b", 2, 7, 0.07, None)]


def test_usage_features_prune_columns_and_use_hash_aggregates(
    spark, sample_dir, plan_of
):
    inputs = Inputs(spark, sample_dir)
    plan = plan_of(build_usage_features(inputs.usage, Catalogue(inputs.app_info)))
    assert "ReadSchema: struct<uid:bigint,appid:string>" in plan
    assert (
        "ReadSchema: struct<uid:bigint,duration:bigint,times:bigint,use_date:date>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(uid)]" in plan and "BroadcastHashJoin" in plan
    assert not re.search("Python|Expand|SortAggregate|ObjectHashAggregate", plan)


@pytest.mark.parametrize(
    "job",
    [
        "usage_events_enriched",
        "event_app_stats",
        "user_profile_features",
        "user_category_usage",
        "user_rolling_usage",
        "user_audience_age_shares",
        "segment_usage_totals",
    ],
)
def test_large_table_plans_avoid_broadcasts_cross_joins_and_single_partitions(
    spark, odd_dir, as_if_large, plan_of, job
):
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|Python",
        plan_of(JOBS[job](spark, odd_dir)),
    )
