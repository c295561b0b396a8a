"""Train, save and load age models, which combine per-fold models with their feature encoding."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from agelens.concurrency import run_steps_concurrently
from agelens.learning.fold_models import FoldModels
from agelens.learning.folds import FOLD_SEED, assign_folds
from agelens.learning.metrics import fold_scores
from agelens.learning.presets import PLAIN, PRESETS, Encoding, Preset
from agelens.operators.catalogue import Catalogue
from agelens.operators.fingerprints import compute_fingerprint
from agelens.operators.matrix import TEST, TRAIN, as_cohort, filter_cohort
from agelens.operators.scaling import Scale
from agelens.operators.small_tables import create_small_table
from agelens.operators.vocabulary import Vocabulary
from agelens.sources.inputs import Inputs
from agelens.workspace import (
    list_committed_subfolders,
    materialize,
    resolve_result_folder,
)

_MANIFEST_DDL = """
    preset string, settings string, trained_on string, coded_columns array<string>,
    has_app_profiles boolean, scales array<struct<feature: string, mean: double, deviation: double>>
"""


def list_saved_versions(spark: SparkSession, model_dir: str) -> list[str]:
    """List the committed model versions, oldest first."""
    return list_committed_subfolders(spark, f"{model_dir}/manifest")


def _versions_by_number(spark: SparkSession, model_dir: str) -> dict[int, str]:
    return {
        int(name.partition("-")[0]): name
        for name in list_saved_versions(spark, model_dir)
    }


@dataclass(frozen=True)
class AgeModel:
    """Trained fold models with their preset and feature encoding.

    `trained_on` is the fingerprint of the labelled users. `version` is 1-based and is set when the model is loaded.
    """

    preset: Preset
    encoding: Encoding
    folds: FoldModels
    trained_on: str
    version: int | None = None

    def reusing(self, usage_features_df: DataFrame) -> AgeModel:
        """Return a copy of the model that scores from precomputed usage features instead of the usage log."""
        return replace(self, preset=self.preset.reusing(usage_features_df))

    def score(
        self, inputs: Inputs, cohort_df: DataFrame, result_dir: str | None = None
    ) -> DataFrame:
        """Add features, `votes` and `label` to a batch or streaming cohort, without refitting."""
        matrix_df, _ = self.preset.build_matrix(
            inputs,
            cohort_df,
            resolve_result_folder(inputs.spark, result_dir),
            self.encoding,
        )
        return self.folds.vote(matrix_df)

    def save(
        self, spark: SparkSession, model_dir: str, scores_df: DataFrame | None = None
    ) -> int:
        """Save the model artifacts and optional `scores_df` as a new version, and return the version number.

        The manifest is written last and commits the version. Earlier versions are never modified.
        """
        version = max(_versions_by_number(spark, model_dir), default=0) + 1
        version_name = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        encoding = self.encoding
        if scores_df is not None:
            scores_df.write.json(f"{model_dir}/{version_name}/scores")
        self.folds.save(spark, f"{model_dir}/{version_name}/folds")
        encoding.catalogue.rows.write.parquet(f"{model_dir}/{version_name}/catalogue")
        encoding.codes.entries.write.parquet(f"{model_dir}/{version_name}/codes")
        if encoding.app_profiles is not None:
            encoding.app_profiles.write.parquet(
                f"{model_dir}/{version_name}/app_profiles"
            )
        scales = [(feature, *scale) for feature, scale in encoding.scales.items()]
        provenance = (self.preset.name, self.preset.settings, self.trained_on)
        manifest = (
            *provenance,
            encoding.codes.columns,
            encoding.app_profiles is not None,
            scales,
        )
        create_small_table(spark, [manifest], _MANIFEST_DDL).write.json(
            f"{model_dir}/manifest/{version_name}"
        )
        return version

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return bool(list_saved_versions(spark, model_dir))

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> AgeModel:
        """Load the given model version, defaulting to the latest committed one."""
        if not (versions := _versions_by_number(spark, model_dir)):
            raise FileNotFoundError(f"{model_dir} holds no completely saved model")
        version = max(versions) if version is None else version
        if version not in versions:
            raise FileNotFoundError(
                f"{model_dir} holds no version {version}, only {sorted(versions)}"
            )
        manifest = (
            spark.read.schema(_MANIFEST_DDL)
            .json(f"{model_dir}/manifest/{versions[version]}")
            .first()
        )
        version_dir = f"{model_dir}/{versions[version]}"
        encoding = Encoding(
            Catalogue(spark.read.parquet(f"{version_dir}/catalogue")),
            Vocabulary(
                spark.read.parquet(f"{version_dir}/codes"), manifest.coded_columns
            ),
            {feature: Scale(mean, stddev) for feature, mean, stddev in manifest.scales},
            (
                spark.read.parquet(f"{version_dir}/app_profiles")
                if manifest.has_app_profiles
                else None
            ),
        )
        preset = PRESETS[manifest.preset].with_settings(settings=manifest.settings)
        return cls(
            preset,
            encoding,
            FoldModels.load(spark, f"{version_dir}/folds"),
            manifest.trained_on,
            version,
        )


@dataclass(frozen=True)
class TrainingResult:
    """A trained model and its feature matrix, where `fold` is set for labelled users and null for users to score."""

    model: AgeModel
    matrix: DataFrame

    def held_out_predictions(self) -> DataFrame:
        return self.model.folds.predict_held_out(filter_cohort(self.matrix, TRAIN))

    def votes(self) -> DataFrame:
        return self.model.folds.vote(filter_cohort(self.matrix, TEST))

    def save(self, model_dir: str) -> tuple[int, DataFrame]:
        """Save the model with its per-fold held-out scores, and return the version number and the scores."""
        scores_df = materialize(fold_scores(self.held_out_predictions()), "fold-scores")
        return (
            self.model.save(self.matrix.sparkSession, model_dir, scores_df),
            scores_df,
        )


def build_cohort_with_folds(
    labelled_df: DataFrame,
    fold_cnt: int,
    test_users_df: DataFrame | None = None,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """(cohort, uid, age_group, fold) for the labelled users, and without label or fold for any users to score."""
    train_df = assign_folds(as_cohort(labelled_df, TRAIN), fold_cnt, seed)
    if test_users_df is None:
        return train_df
    return train_df.unionByName(
        as_cohort(test_users_df, TEST), allowMissingColumns=True
    )


def build_matrix_with_folds(
    inputs: Inputs,
    preset: Preset,
    test_users_df: DataFrame | None = None,
    result_dir: str | None = None,
    encoding: Encoding | None = None,
) -> tuple[DataFrame, Encoding]:
    """Return the preset's feature matrix and encoding for the cohort from `build_cohort_with_folds`.

    The matrix is materialized so that fitting and scoring do not recompute its joins.
    """
    cohort_df = build_cohort_with_folds(
        inputs.labelled, preset.fold_cnt, test_users_df, preset.boosting.seed
    )
    matrix_df, encoding = preset.build_matrix(
        inputs, cohort_df, resolve_result_folder(inputs.spark, result_dir), encoding
    )
    return materialize(matrix_df, "matrix"), encoding


def train(
    inputs: Inputs,
    preset: Preset,
    test_users_df: DataFrame | None = None,
    result_dir: str | None = None,
) -> TrainingResult:
    """Build the preset's feature matrix for the labelled users and any test users, and fit the fold models."""
    (matrix_df, encoding), fingerprint = run_steps_concurrently(
        inputs.spark,
        lambda: build_matrix_with_folds(inputs, preset, test_users_df, result_dir),
        lambda: compute_fingerprint(inputs.labelled),
    )
    return TrainingResult(
        AgeModel(
            preset, encoding, preset.fit(filter_cohort(matrix_df, TRAIN)), fingerprint
        ),
        matrix_df,
    )


@dataclass(frozen=True)
class ModelSource:
    """Provides a model for reports: loads it from `model_dir` if set, otherwise trains the plain preset."""

    inputs: Inputs
    round_limit: int | None = None
    model_dir: str | None = None

    def _train(self, test_users_df: DataFrame | None = None) -> TrainingResult:
        return train(self.inputs, PLAIN.with_settings(self.round_limit), test_users_df)

    def model(self) -> AgeModel:
        return (
            AgeModel.load(self.inputs.spark, self.model_dir)
            if self.model_dir
            else self._train().model
        )

    def held_out_predictions(self) -> DataFrame:
        if not self.model_dir:
            return self._train().held_out_predictions()
        model = self.model()
        if model.trained_on != compute_fingerprint(self.inputs.labelled):
            raise ValueError(
                f"{self.model_dir} was trained on other labelled users, so their folds would differ"
            )
        matrix_df, _ = build_matrix_with_folds(
            self.inputs, model.preset, encoding=model.encoding
        )
        return model.folds.predict_held_out(matrix_df)

    def model_and_votes(self, users_df: DataFrame) -> tuple[AgeModel, DataFrame]:
        if not self.model_dir:
            training_result = self._train(users_df)
            return training_result.model, training_result.votes()
        model = self.model()
        return model, model.score(self.inputs, as_cohort(users_df, TEST))
