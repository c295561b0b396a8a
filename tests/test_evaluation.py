"""Test fold assignment, metrics and model selection. Reports are recomputed from the held-out predictions."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from agelens.learning.folds import assign_folds
from agelens.learning.metrics import fold_scores
from agelens.operators.matrix import USER_FEATURES
from agelens.operators.small_tables import create_small_table
from agelens.sources.inputs import Inputs


def test_folds_depend_on_seed_but_not_partitioning(spark, sample_dir, as_if_large):
    labelled_df = Inputs(spark, sample_dir).labelled
    baseline, repartitioned, reseeded = (
        assign_folds(users_df, 3, seed)
        .toPandas()
        .sort_values(["age_group", "uid"])
        .fold.to_numpy()
        for users_df, seed in [
            (labelled_df, 1030),
            (labelled_df.repartition(5), 1030),
            (labelled_df, 1031),
        ]
    )
    assert (baseline == repartitioned).all()
    assert np.mean(baseline == reseeded) == approx(1 / 3, abs=0.06)
    assert np.mean(baseline[1:] == baseline[:-1]) == approx(1 / 3, abs=0.06)


def test_error_rate_and_weighted_f1_match_hand_computed_values(spark):
    rows = zip([0] * 6, [1, 1, 1, 2, 2, 3], [1, 1, 1, 2, 4, 1])
    (scores,) = fold_scores(
        create_small_table(spark, rows, "fold int, age_group int, prediction int")
    ).collect()
    assert (scores.user_cnt, scores.error_rate, scores.weighted_f1) == approx(
        (6, 1 / 3, 0.650794), abs=1e-6
    )
