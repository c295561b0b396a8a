"""Test median imputation of missing device attributes."""

import random
from statistics import median_low

from agelens.operators.imputation import compute_lower_medians
from agelens.operators.small_tables import create_small_table
from agelens.plans.features import impute_device_attributes
from tests.tables import write_tables


def test_medians_are_exact_when_group_spans_multiple_ranges(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        size: [float(rng.randrange(400)) for _ in range(size)]
        for size in (1, 2, 3, 50, 2000)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    df = create_small_table(spark, rows, "group int, value double")
    assert dict(compute_lower_medians(df).collect()) == {
        size: median_low(values) for size, values in groups.items()
    }


def test_imputes_phone_model_median_then_global_median_then_zero(spark, tmp_path):
    phones = [
        (1, "p", 2.0),
        (2, "p", 4.0),
        (3, "q", 8.0),
        (4, "p", None),
        (5, "P", None),
        (6, "P", -1.0),
    ]
    devices = [
        (uid, None, None, phone_model, ram, *[None] * 8)
        for uid, phone_model, ram in phones
    ]
    labelled = [(uid, 1) for uid in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, age_train=labelled, age_test=zip(range(4, 8)), user_basic_info=devices
    )
    imputed_df = impute_device_attributes(spark, data_dir).where("cohort = 'test'")
    assert sorted(
        imputed_df.select(
            "uid", "ramcapacity", "os", "filled_cnt", "phone_filled_cnt"
        ).collect()
    ) == [
        (4, 2.0, 0.0, 6, 1),
        (5, 4.0, 0.0, 6, 0),
        (6, -1.0, 0.0, 5, 0),
        (7, 4.0, 0.0, 6, 0),
    ]
