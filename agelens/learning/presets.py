"""The three age prediction presets, each defining a feature matrix builder and boosting hyperparameters."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from agelens.concurrency import run_steps_concurrently
from agelens.learning.boosting import BoostingSettings, fit_boosted_folds
from agelens.learning.fold_models import FoldModels
from agelens.operators import matrix
from agelens.operators.audience import audience_profiles, statistics_and_first_user
from agelens.operators.catalogue import Catalogue
from agelens.operators.installs import rank_by_installs
from agelens.operators.scaling import Scale, standardize
from agelens.operators.usage_features import (
    build_category_features,
    build_usage_features,
)
from agelens.operators.vocabulary import Vocabulary
from agelens.sources.inputs import Inputs
from agelens.sources.saved_tables import save_and_reload
from agelens.workspace import materialize


@dataclass(frozen=True)
class Encoding:
    """Preprocessing state fitted on the training data. It must be reused unchanged at scoring time."""

    catalogue: Catalogue
    codes: Vocabulary
    scales: dict[str, Scale] = field(default_factory=dict)
    app_profiles: DataFrame | None = None


def materialize_usage_features(
    inputs: Inputs, catalogue: Catalogue, result_dir: str
) -> DataFrame:
    """Write the per-user usage features to `<result_dir>/user_usage_features` and return the reloaded table."""
    return save_and_reload(
        build_usage_features(inputs.usage, catalogue),
        f"{result_dir}/user_usage_features",
    )


def _materialize_user_categories(inputs: Inputs, catalogue: Catalogue) -> DataFrame:
    return materialize(
        build_category_features(inputs.usage, catalogue), "user-categories"
    )


def materialize_app_profiles(
    inputs: Inputs, catalogue: Catalogue, result_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the per-app audience profiles to `<result_dir>/app_audience_profile`. Return the reloaded table and
    the two per-user category features used to build it."""
    app_stats, user_categories, install_ranks = run_steps_concurrently(
        inputs.spark,
        lambda: statistics_and_first_user(inputs.usage, inputs.devices),
        lambda: _materialize_user_categories(inputs, catalogue),
        lambda: rank_by_installs(inputs.installed),
    )
    profiles = audience_profiles(
        app_stats, inputs.devices, catalogue, user_categories, install_ranks
    )
    return (
        save_and_reload(profiles, f"{result_dir}/app_audience_profile"),
        user_categories,
    )


def build_user_matrix(
    inputs: Inputs,
    cohort: DataFrame,
    result_dir: str,
    encoding: Encoding | None = None,
    scaled: Sequence[str] = (),
    known_usage: DataFrame | None = None,
) -> tuple[DataFrame, Encoding]:
    """Build the cohort's 32-feature matrix, standardizing the usage features in `scaled` to z-scores.

    If `encoding` is None, one is fitted on the labelled users in `inputs`. Pass precomputed usage features as
    `known_usage` to skip reading the usage log.
    """
    catalogue = encoding.catalogue if encoding else Catalogue(inputs.app_info)

    def encode_profiles() -> tuple[Vocabulary, DataFrame]:
        vocabulary = (
            encoding.codes
            if encoding
            else matrix.fit_profile_vocabulary(inputs.labelled, inputs.devices)
        )
        return vocabulary, matrix.build_profile_features(
            cohort, inputs.devices, inputs.behaviour, vocabulary
        )

    def get_usage_features() -> DataFrame:
        return (
            materialize_usage_features(inputs, catalogue, result_dir)
            if known_usage is None
            else known_usage
        )

    usage, (vocab, profiles) = run_steps_concurrently(
        inputs.spark, get_usage_features, encode_profiles
    )
    if encoding is None:
        encoding = Encoding(
            catalogue,
            vocab,
            matrix.fit_usage_scales(inputs.labelled, usage, scaled) if scaled else {},
        )
    return (
        standardize(
            matrix.user_matrix(profiles, inputs.installed, usage), encoding.scales
        ),
        encoding,
    )


def build_audience_matrix(
    inputs: Inputs, cohort: DataFrame, result_dir: str, encoding: Encoding | None = None
) -> tuple[DataFrame, Encoding]:
    """Build the cohort's 35-feature matrix from app audience profiles, fitted on `inputs` if `encoding` is None."""
    if encoding is None:
        catalogue = Catalogue(inputs.app_info)
        (profiles, user_categories), vocab = run_steps_concurrently(
            inputs.spark,
            lambda: materialize_app_profiles(inputs, catalogue, result_dir),
            lambda: matrix.fit_os_vocabulary(inputs.labelled, inputs.devices),
        )
        encoding = Encoding(catalogue, vocab, app_profiles=profiles)
    else:
        user_categories = _materialize_user_categories(inputs, encoding.catalogue)
    feature_matrix = matrix.audience_matrix(
        cohort,
        inputs.devices,
        inputs.installed,
        encoding.app_profiles,
        user_categories,
        encoding.codes,
    )
    return feature_matrix, encoding


@dataclass(frozen=True)
class Preset:
    """A model configuration. `build_matrix` is called like `build_audience_matrix` and must produce `features`."""

    name: str
    build_matrix: Callable[..., tuple[DataFrame, Encoding]]
    features: tuple[str, ...]
    fold_cnt: int
    boosting: BoostingSettings

    def fit(self, train_df: DataFrame) -> FoldModels:
        return fit_boosted_folds(train_df, self.features, self.fold_cnt, self.boosting)

    def reusing(self, usage_features: DataFrame) -> Preset:
        """Return a copy that uses precomputed usage features. Unsupported for the audience matrix, which has none."""
        return replace(
            self, build_matrix=partial(self.build_matrix, known_usage=usage_features)
        )

    def with_settings(
        self, round_limit: int | None = None, settings: str | None = None
    ) -> Preset:
        """Return a copy with the boosting round limit or other `settings` overridden. None keeps the current values.

        `settings` is a JSON object with `fold_cnt` or any `BoostingSettings` fields, e.g. '{"max_leaves": 63}'.
        """
        overrides = json.loads(settings or "{}") | (
            {} if round_limit is None else {"round_limit": round_limit}
        )
        fold_cnt = overrides.pop("fold_cnt", self.fold_cnt)
        if unknown_keys := overrides.keys() - asdict(self.boosting).keys():
            raise ValueError(
                f"Unknown settings {sorted(unknown_keys)}; the preset has {self.settings}"
            )
        if not isinstance(fold_cnt, int) or fold_cnt < 2:
            raise ValueError("fold_cnt must be a whole number of at least 2")
        return replace(
            self, fold_cnt=fold_cnt, boosting=replace(self.boosting, **overrides)
        )

    @property
    def settings(self) -> str:
        """All overridable settings, as the JSON string accepted by `with_settings`."""
        return json.dumps({"fold_cnt": self.fold_cnt, **asdict(self.boosting)})


PLAIN = Preset(
    "plain",
    build_user_matrix,
    matrix.USER_FEATURES,
    fold_cnt=3,
    boosting=BoostingSettings(),
)

STANDARDIZED = Preset(
    "standardized",
    partial(build_user_matrix, scaled=matrix.STANDARDIZED_FEATURES),
    matrix.USER_FEATURES,
    fold_cnt=3,
    boosting=BoostingSettings(learning_rate=0.12, max_depth=None, max_bins=255),
)

AUDIENCE = Preset(
    "audience",
    build_audience_matrix,
    matrix.AUDIENCE_FEATURES,
    fold_cnt=4,
    boosting=BoostingSettings(
        learning_rate=0.14, round_limit=10, max_depth=15, l1=1.0, l2=0.01
    ),
)

PRESETS = {preset.name: preset for preset in (PLAIN, STANDARDIZED, AUDIENCE)}
