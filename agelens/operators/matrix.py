"""Feature matrices with one row of numeric features per cohort user.

Each source is first reduced to one narrow row per user, then left-joined to the cohort on `uid`.
These joins share the same partitioning and also work when the cohort is a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from agelens.functions.numbers import expand_measure_exprs
from agelens.functions.text import MISSING_TEXT
from agelens.operators.audience import STATISTICS
from agelens.operators.installs import count_installed_apps, explode_installs
from agelens.operators.joins import LongTailJoiner
from agelens.operators.scaling import Scale, fit_scales
from agelens.operators.usage_features import CATEGORY_FEATURES, USAGE_FEATURES
from agelens.operators.vocabulary import Vocabulary
from agelens.sources.schemas import BEHAVIOUR_COLUMNS, DEVICE_COLUMNS

TRAIN, TEST = "train", "test"

ENCODED_COLUMNS = ("city", "prodname", "color", "ct", "carrier", "os")
PROFILE_FEATURES = DEVICE_COLUMNS + BEHAVIOUR_COLUMNS
USER_FEATURES = (*PROFILE_FEATURES, "installed_app_cnt", *USAGE_FEATURES)
STANDARDIZED_FEATURES = ("duration_mean", "times_mean", "usage_most_used_category")

APP_PROFILE_FEATURES = (*STATISTICS, "number_sort")
AUDIENCE_FEATURES = (
    "installed_app_cnt",
    *APP_PROFILE_FEATURES,
    *CATEGORY_FEATURES,
    "os",
)

# Sentinel for missing values in both category features. It is outside the code range of the 40 categories.
NO_CATEGORY = 41


def as_cohort(users: DataFrame, cohort: str) -> DataFrame:
    """(cohort, uid, age_group) for a table of users; the label is null if the table has none."""
    label = col("age_group") if "age_group" in users.columns else lit(None).cast("int")
    return users.select(lit(cohort).alias("cohort"), "uid", label.alias("age_group"))


def union_cohorts(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Union the train and test cohorts. A user who is in both has two rows."""
    return as_cohort(labelled, TRAIN).unionByName(as_cohort(unlabelled, TEST))


def filter_cohort(matrix: DataFrame, cohort: str) -> DataFrame:
    return matrix.where(col("cohort") == cohort)


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble `features`, in order, into an array of doubles. Categorical codes are treated as numeric."""
    return array(*features).cast("array<double>")


def fill_missing_features(
    matrix: DataFrame, features: Sequence[str], missing_category: int = NO_CATEGORY
) -> DataFrame:
    """Fill missing category features with `missing_category` and all other missing features with 0."""
    return matrix.fillna(
        dict.fromkeys(features, 0) | dict.fromkeys(CATEGORY_FEATURES, missing_category)
    )


def fit_profile_vocabulary(labelled: DataFrame, devices: DataFrame) -> Vocabulary:
    """Fit a vocabulary for the categorical device attributes on training users only."""
    return Vocabulary.fit(labelled.join(devices, "uid", "left"), ENCODED_COLUMNS)


def build_profile_features(
    cohort: DataFrame, devices: DataFrame, behaviour: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add the 20 device and behaviour columns to the cohort. The six encoded columns are never null."""
    return (
        cohort.join(vocabulary.encode(devices), "uid", "left")
        .join(behaviour, "uid", "left")
        .fillna(vocabulary.codes_of(MISSING_TEXT))
        .select(*cohort.columns, *PROFILE_FEATURES)
    )


def user_matrix(
    profiles: DataFrame, installed: DataFrame, usage_features: DataFrame
) -> DataFrame:
    """Extend the output of `build_profile_features` to all 32 `USER_FEATURES`, with nulls filled."""
    joined = profiles.join(count_installed_apps(installed), "uid", "left").join(
        usage_features, "uid", "left"
    )
    return fill_missing_features(joined, USER_FEATURES).select(
        *profiles.columns, "installed_app_cnt", *USAGE_FEATURES
    )


def fit_usage_scales(
    labelled: DataFrame, usage_features: DataFrame, columns: Sequence[str]
) -> dict[str, Scale]:
    """Fit scales for the given usage features on training users, with nulls filled as in the feature matrix."""
    return fit_scales(
        fill_missing_features(
            labelled.join(usage_features, "uid", "left"), USAGE_FEATURES
        ),
        columns,
    )


def fit_os_vocabulary(labelled: DataFrame, devices: DataFrame) -> Vocabulary:
    """Fit the `os` vocabulary for the audience matrix, treating a missing version as version 0."""
    return Vocabulary.fit(
        labelled.join(devices, "uid", "left").fillna(0, ["os"]), ["os"]
    )


def audience_matrix(
    cohort: DataFrame,
    devices: DataFrame,
    installed: DataFrame,
    app_profiles: DataFrame,
    user_categories: DataFrame,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Add the 35 `AUDIENCE_FEATURES` to the cohort, with nulls filled.

    Profiles are app-level features, so they are averaged over each user's distinct installed apps.
    """
    mean_profiles = (
        LongTailJoiner(explode_installs(installed), "appid")
        .lookup(app_profiles.select("appid", *APP_PROFILE_FEATURES), "inner")
        .groupBy("uid")
        .agg(*expand_measure_exprs(APP_PROFILE_FEATURES, "avg({0}) AS {0}"))
    )
    joined = (
        cohort.join(count_installed_apps(installed), "uid", "left")
        .join(mean_profiles, "uid", "left")
        .join(user_categories, "uid", "left")
        .join(
            vocabulary.encode(devices.select("uid", "os").fillna(0, ["os"])),
            "uid",
            "left",
        )
        .fillna(vocabulary.codes_of("0.0"))
    )
    return fill_missing_features(joined, AUDIENCE_FEATURES).select(
        *cohort.columns, *AUDIENCE_FEATURES
    )
