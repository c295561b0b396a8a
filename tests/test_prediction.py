"""End-to-end tests of the prediction jobs, evaluated on held-out users."""

import json
from dataclasses import replace

import numpy as np
import pytest

from agelens.learning.age_model import AgeModel, train
from agelens.learning.presets import AUDIENCE, STANDARDIZED
from agelens.operators.matrix import TEST, as_cohort
from agelens.sources.inputs import Inputs
from tests.comparison import assert_same_rows
from tests.tables import make_holdout, read_csv_folder


@pytest.fixture(scope="module", params=["made_up", "sample"])
def population(request, holdout, sample_dir, tmp_path_factory):
    return (
        holdout
        if request.param == "made_up"
        else make_holdout(sample_dir, tmp_path_factory.mktemp("sample"))
    )


def read_submission(result_dir):
    rows = read_csv_folder(result_dir / "submission")
    assert len(list(result_dir.glob("submission/*.csv"))) == 1
    assert all(list(row) == ["id", "label"] for row in rows)
    return sorted((int(row["id"]), int(row["label"])) for row in rows)


@pytest.mark.parametrize(
    "preset", [STANDARDIZED, AUDIENCE], ids=lambda preset: preset.name
)
def test_reloaded_model_reproduces_training_run_features_and_votes(
    spark, odd_dir, tmp_path, preset
):
    inputs = Inputs(spark, odd_dir)
    training_run = train(inputs, preset.with_settings(2), inputs.unlabelled)
    training_run.model.save(spark, f"{tmp_path}/model")
    loaded_model = AgeModel.load(spark, f"{tmp_path}/model")
    assert loaded_model.preset == training_run.model.preset
    scored_df = loaded_model.score(inputs, as_cohort(inputs.unlabelled, TEST))
    assert_same_rows(scored_df, training_run.votes().drop("fold"))


@pytest.mark.parametrize(
    "settings, complaint",
    [('{"leaves": 3}', "leaves"), ('{"fold_cnt": 1}', "at least 2")],
)
def test_rejects_unknown_or_invalid_settings(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        AUDIENCE.with_settings(settings=settings)


def test_load_rejects_partially_saved_model(spark, tmp_path):
    (tmp_path / "manifest").mkdir()
    with pytest.raises(FileNotFoundError, match="no completely saved model"):
        AgeModel.load(spark, str(tmp_path))
