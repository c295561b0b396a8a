"""Test reports on six synthetic users against hand-computed values.

Users 1 and 2 are in age group 1, users 3 and 4 in group 2, and users 5 and 6 are unlabelled. Users 4 and 6
have no device record, installed apps or usage events.
"""

from datetime import date
from math import log, sqrt

import pytest
from pytest import approx

from agelens.cli import JOBS
from tests.tables import write_tables

FRIDAY, SATURDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (1, 2, 12, 13))


def make_device_row(uid, gender, city, phone_model, os_version) -> tuple:
    return uid, gender, city, phone_model, *[None] * 8, os_version


TABLES = {
    "age_train": [(1, 1), (2, 1), (3, 2), (4, 2)],
    "age_test": [(5,), (6,)],
    "user_basic_info": [
        make_device_row(1, 0, "x", "p", 10.0),
        make_device_row(2, 0, "X", "p", 8.0),
        make_device_row(3, 1, "", "q", None),
        make_device_row(5, 1, "y", "p", 8.0),
    ],
    "user_behavior_info": [(1, -1.0, *[None] * 7), (3, 4.0, *[None] * 7)],
    "user_app_actived": [(1, "a#b##a"), (2, "a"), (3, "a#c#B"), (4, None), (5, "b")],
    "app_info": [("a", "tools"), ("a", "tools"), ("a", "Games"), ("b", None)],
    "user_app_usage": [
        (1, "b", 4, 1, FRIDAY),
        (1, "b", 4, 1, FRIDAY),
        (1, "a", 10, 0, SATURDAY),
        (1, "a", -2, None, TUESDAY),
        (2, "A ", None, 2, None),
        (3, "a", 12, 1, FRIDAY),
        (3, None, None, None, WEDNESDAY),
        (None, "a", 1, 1, date(2024, 3, 31)),
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a job and indexes its rows by the first `key_cnt` columns."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_job(job: str, key_cnt: int = 1, columns: tuple[str, ...] = ("*",)) -> dict:
        rows = JOBS[job](spark, data_dir).select(*columns).collect()
        rows_by_key = {
            row[:key_cnt] if key_cnt > 1 else row[0]: row[key_cnt:] for row in rows
        }
        assert len(rows_by_key) == len(rows)
        return rows_by_key

    return run_job


def assert_includes(actual: dict, expected: dict, row_cnt: int | None = None):
    assert len(actual) == (row_cnt or len(expected))
    assert {key: actual[key] for key in expected} == {
        key: approx(row, abs=1e-9) for key, row in expected.items()
    }


def test_z_scores_use_imputed_training_values(report):
    # Mean durations are 4, 0, 12 and 0: mean 4, variance 32. Top categories are 1, 41, 1 and 41.
    actual = report(
        "feature_matrix_standardized",
        1,
        ("uid", "duration_mean", "usage_most_used_category"),
    )
    z_score = sqrt(3) / 2
    assert_includes(
        actual,
        {
            1: (0, -z_score),
            3: (sqrt(2), -z_score),
            4: (-sqrt(0.5), z_score),
            6: (-sqrt(0.5), z_score),
        },
        6,
    )


def test_feature_moments(report):
    expected = {
        ("train", "duration_mean"): (4, 4, sqrt(32), 0, 12),
        ("test", "usage_category_cnt"): (2, 41, 0, 41, 41),
    }
    assert_includes(report("feature_moments", 2), expected, 64)


def test_feature_age_separation(report):
    # Group mean durations are 2 and 6, so the between-group sum of squares is 16 out of a total of 96.
    actual = report("feature_age_separation")
    assert actual["duration_mean"] == (
        [None, 2, 6, None, None, None, None],
        approx(1 / 6),
        approx(0.4),
    )
    assert actual["fontsize"][1:] == (None, None) and len(actual) == 32


def test_feature_correlations(report):
    # For genders 0, 0, 1, 0, squared deviations sum to 0.75 and cross-products with mean duration sum to 8.
    expected = {
        ("duration_mean", "gender"): (8 / sqrt(96 * 0.75),),
        ("fontsize", "gender"): (None,),
    }
    assert_includes(report("feature_correlations", 2), expected, 496)


def test_input_integrity_report(report):
    assert report("input_integrity_report") == {
        "usage_null_key": (8, 3),
        "usage_negative": (8, 1),
        "usage_zero_times": (8, 1),
        "usage_repeated": (8, 1),
        "usage_unknown_app": (8, 1),
        "usage_unknown_user": (8, 0),
        "catalogue_repeated": (4, 1),
        "cohort_overlap": (6, 0),
        "cohort_no_basic": (6, 2),
        "cohort_no_behavior": (6, 4),
        "cohort_no_usage": (6, 3),
        "cohort_no_list": (6, 2),
    }


def test_misspelt_app_ids(report):
    assert report("misspelt_app_ids") == {"A ": ("a", 1, 0), "B": ("b", 0, 1)}


def test_profile_column_summary(report):
    expected = {
        ("train", "city"): (4, 1, 3, None, None, None),
        ("train", "boottimes"): (4, 2, 2, -1, 4, 1.5),
        ("test", "os"): (2, 1, 1, 8, 8, 8),
        ("test", "fontsize"): (2, 2, 0, None, None, None),
    }
    assert_includes(report("profile_column_summary", 2), expected, 40)


def test_cohort_profile_drift(report):
    expected = {
        "city": (4, 2, 1, 0.75),
        "prodname": (3, 2, 0, 0.25),
        "color": (1, 1, 0, 0),
    }
    assert_includes(report("cohort_profile_drift"), expected, 7)


def test_profile_age_association(report):
    assert_includes(
        report("profile_age_association"),
        {"prodname": (3, 4, 1, log(2)), "ct": (1, 0, None, 0)},
        7,
    )


def test_category_vocabularies(report):
    expected = {
        **{("os", "10.0"): (1, 1), ("os", "8.0"): (2, 1), ("os", "nan"): (3, 2)},
        **{
            ("city", text): (code, 1)
            for code, text in enumerate(["", "X", "nan", "x"], start=1)
        },
        **{("category", "Games"): (0, 1), ("category", "tools"): (1, 2)},
    }
    assert_includes(report("category_vocabularies", 2), expected, 15)


def test_decode_profile_codes(report):
    actual = report("decode_profile_codes", 2)
    assert actual["train", 3] == (
        [1, 3, 1, 1, 1, 3],
        "",
        "q",
        "nan",
        "nan",
        "nan",
        "nan",
    )
    assert actual["test", 5] == (
        [0, 2, 1, 1, 1, 2],
        None,
        "p",
        "nan",
        "nan",
        "nan",
        "8.0",
    )


def test_user_top_apps(report):
    expected = {
        (1, 1): ("a", 8, 0, 2),
        (1, 2): ("b", 8, 2, 1),
        (2, 1): ("A ", 0, 2, 0),
        (3, 1): ("a", 12, 1, 1),
    }
    assert report("user_top_apps", 2) == expected


def test_user_install_usage_overlap(report):
    expected = {
        1: (2, 2, 2, 0, 0, 1),
        2: (1, 1, 0, 1, 1, 0),
        3: (3, 1, 1, 2, 0, 1 / 3),
        4: (0, 0, 0, 0, 0, None),
    }
    assert_includes(report("user_install_usage_overlap"), expected, 5)


def test_user_activity_rhythm(report):
    assert report("user_activity_rhythm") == {
        1: (3, 1, 2, 9, 1, 6, 10),
        3: (2, 0, 1, 11, 0, 12, 0),
    }
