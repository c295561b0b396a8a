"""Tests for app co-install counts, which are aggregated map-side for popular apps and in buckets for the rest."""

import random

import pytest

from agelens.operators.co_installs import find_top_co_installed_apps
from tests.tables import spark_table


def test_popular_app_lists_are_not_replicated_per_app_in_shuffle(
    spark, monkeypatch, shuffled_bytes
):
    rng = random.Random(0)
    app_lists = [
        (uid, "#".join(map(str, rng.sample(range(200), 100)))) for uid in range(1_000)
    ]
    monkeypatch.setattr("agelens.operators.co_installs.WORK_PER_BUCKET", 200_000)
    byte_cnt = shuffled_bytes(
        lambda: find_top_co_installed_apps(
            spark_table(spark, "user_app_actived", app_lists)
        ).collect()
    )
    assert byte_cnt < 30 * 100 * len(app_lists)
