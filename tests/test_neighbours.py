"""Test the nearest-neighbour search over labelled users against a brute-force reference."""

import random
from collections import defaultdict

import pytest

from agelens.operators.neighbours import find_nearest_labelled_users
from agelens.plans.users import similar_labelled_users
from agelens.sources.inputs import Inputs
from tests.tables import read_rows, write_tables


def brute_force_neighbours(data_dir) -> dict[int, list[tuple]]:
    """Per test user with candidates: (neighbour_uid, age_group, shared_cnt, jaccard), the closest first."""
    apps = defaultdict(set)
    matches = defaultdict(list)
    apps.update(
        {
            uid: set((ids or "").split("#")) - {""}
            for uid, ids in read_rows(data_dir, "user_app_actived")
        }
    )
    labelled = read_rows(data_dir, "age_train")
    for (uid,) in read_rows(data_dir, "age_test"):
        for other_uid, age_group in labelled:
            if other_uid != uid and (overlap := len(apps[uid] & apps[other_uid])):
                matches[uid].append(
                    (
                        other_uid,
                        age_group,
                        overlap,
                        overlap / (len(apps[uid]) + len(apps[other_uid]) - overlap),
                    )
                )
    return {
        uid: sorted(neighbours, key=lambda match: (-match[3], match[0]))
        for uid, neighbours in matches.items()
    }


def collect_neighbours(neighbours_df) -> dict[int, list[tuple]]:
    matches = defaultdict(list)
    for uid, rank, *match in sorted(neighbours_df.collect()):
        matches[uid].append(tuple(match))
        assert rank == len(matches[uid])
    return matches


def search_neighbours(spark, data_dir, **settings) -> dict[int, list[tuple]]:
    inputs = Inputs(spark, data_dir)
    return collect_neighbours(
        find_nearest_labelled_users(
            inputs.labelled, inputs.unlabelled, inputs.installed, **settings
        )
    )


def test_single_block_returns_exact_top_ten(spark, odd_dir, as_if_large):
    expected = {
        uid: neighbours[:10]
        for uid, neighbours in brute_force_neighbours(odd_dir).items()
    }
    assert collect_neighbours(similar_labelled_users(spark, odd_dir)) == expected


def test_small_blocks_reach_90_percent_of_optimal_similarity(spark, sample_dir):
    actual = search_neighbours(spark, sample_dir, block_users=64)
    expected = brute_force_neighbours(sample_dir)
    assert actual.keys() == expected.keys() and all(
        set(neighbours) <= set(expected[uid]) for uid, neighbours in actual.items()
    )
    actual_sum, optimal_sum = (
        sum(match[3] for neighbours in matches.values() for match in neighbours[:10])
        for matches in (actual, expected)
    )
    assert actual_sum >= 0.9 * optimal_sum


def test_multiple_blocks_return_exact_top_ten_with_duplicate_app_lists(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    apps = [f"app{n}" for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    app_lists = [
        (uid, "#".join(rng.choices(apps, weights, k=rng.randint(1, 40))))
        for uid in range(240)
    ]
    app_lists += [(uid, "app0#app1#app7") for uid in range(240, 320)]
    labelled = [(uid, uid % 7) for uid in range(320) if uid % 5]
    data_dir = write_tables(
        tmp_path,
        age_train=labelled,
        age_test=zip(range(0, 320, 5)),
        user_app_actived=app_lists,
    )
    expected = {
        uid: neighbours[:10]
        for uid, neighbours in brute_force_neighbours(data_dir).items()
    }
    assert search_neighbours(spark, data_dir, order_cnt=2, block_users=16) == expected


def test_finds_neighbours_with_one_shared_app_across_blocks(
    spark, tmp_path, as_if_large
):
    # Users are paired so that each pair shares one app, and every paired user is in both cohorts.
    app_lists = [
        (uid, "#".join([f"couple{uid // 2}", *(f"{uid}.{n}" for n in range(30))]))
        for uid in range(40)
    ]
    labelled = [(uid, uid % 7) for uid in range(40)]
    data_dir = write_tables(
        tmp_path,
        age_train=labelled,
        age_test=zip(range(41)),
        user_app_actived=app_lists,
    )
    assert search_neighbours(
        spark, data_dir, order_cnt=1, block_users=2
    ) == brute_force_neighbours(data_dir)


def test_shuffle_size_scales_roughly_linearly_with_user_count(
    spark, tmp_path_factory, shuffled_bytes
):
    def measure_shuffle_bytes(user_cnt: int) -> int:
        rng, actual = random.Random(0), {}
        data_dir = write_tables(
            tmp_path_factory.mktemp("users"),
            age_train=[(uid, uid % 7) for uid in range(1, user_cnt, 2)],
            age_test=zip(range(0, user_cnt, 2)),
            user_app_actived=[
                (uid, "#".join(map(str, rng.sample(range(600), 30))))
                for uid in range(user_cnt)
            ],
        )
        byte_cnt = shuffled_bytes(
            lambda: actual.update(
                search_neighbours(spark, data_dir, order_cnt=1, block_users=4)
            )
        )
        assert actual == {
            uid: neighbours[:10]
            for uid, neighbours in brute_force_neighbours(data_dir).items()
        }
        return byte_cnt

    assert measure_shuffle_bytes(1_600) < 6 * measure_shuffle_bytes(400)


@pytest.mark.parametrize("labelled, unlabelled", [([], [(1,)]), ([(1, 2)], [])])
def test_empty_cohort_returns_no_rows(spark, tmp_path, labelled, unlabelled):
    data_dir = write_tables(
        tmp_path, age_train=labelled, age_test=unlabelled, user_app_actived=[(1, "a")]
    )
    assert similar_labelled_users(spark, data_dir).collect() == []
