"""Jobs that build feature tables and matrices, and compute statistics on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from agelens.learning.presets import (
    AUDIENCE,
    PLAIN,
    STANDARDIZED,
    Preset,
    materialize_app_profiles,
    materialize_usage_features,
)
from agelens.operators import feature_statistics
from agelens.operators.catalogue import Catalogue
from agelens.operators.demographics import attribute_associations
from agelens.operators.imputation import impute_with_medians, fit_phone_medians
from agelens.operators.matrix import (
    ENCODED_COLUMNS,
    TRAIN,
    USER_FEATURES,
    as_cohort,
    union_cohorts,
    fit_profile_vocabulary,
    build_profile_features,
)
from agelens.sources.inputs import Inputs
from agelens.workspace import materialize, resolve_result_folder


def user_usage_features(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Aggregate the usage log into eleven features per user and save the result."""
    inputs = Inputs(spark, data_dir)
    return materialize_usage_features(
        inputs, Catalogue(inputs.app_info), resolve_result_folder(spark, result_dir)
    )


def app_audience_profile(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Aggregate the usage log into per-app usage and audience device statistics and save the result."""
    inputs = Inputs(spark, data_dir)
    return materialize_app_profiles(
        inputs, Catalogue(inputs.app_info), resolve_result_folder(spark, result_dir)
    )[0]


def user_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join device and behaviour attributes to both cohorts and encode the categorical columns."""
    inputs = Inputs(spark, data_dir)
    vocabulary = fit_profile_vocabulary(inputs.labelled, inputs.devices)
    cohort = union_cohorts(inputs.labelled, inputs.unlabelled)
    return build_profile_features(cohort, inputs.devices, inputs.behaviour, vocabulary)


def impute_device_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric device attributes in both cohorts with the training medians per phone model."""
    inputs = Inputs(spark, data_dir)
    cohort = union_cohorts(inputs.labelled, inputs.unlabelled).drop("age_group")
    return impute_with_medians(
        cohort, inputs.devices, fit_phone_medians(inputs.labelled, inputs.devices)
    )


def category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes for all app categories (0-based) and categorical device values (1-based)."""
    inputs = Inputs(spark, data_dir)
    profile_vocabulary = fit_profile_vocabulary(inputs.labelled, inputs.devices)
    return profile_vocabulary.entries.unionByName(
        Catalogue(inputs.app_info).vocabulary_entries()
    )


def decode_profile_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each user's device codes back to strings; values not seen in training decode to null."""
    inputs = Inputs(spark, data_dir)
    vocabulary = fit_profile_vocabulary(inputs.labelled, inputs.devices)
    encoded = vocabulary.encode(
        union_cohorts(inputs.labelled, inputs.unlabelled).join(
            inputs.devices, "uid", "left"
        )
    )
    return vocabulary.decode(
        encoded.select(
            "cohort", "uid", array(*ENCODED_COLUMNS).alias("codes"), *ENCODED_COLUMNS
        )
    )


def _build_combined_matrix(
    inputs: Inputs, preset: Preset, result_dir: str | None = None
) -> DataFrame:
    cohort = union_cohorts(inputs.labelled, inputs.unlabelled)
    return preset.build_matrix(
        inputs, cohort, resolve_result_folder(inputs.spark, result_dir)
    )[0]


def _build_training_matrix(inputs: Inputs) -> DataFrame:
    """Build the 32-feature matrix for labelled users only."""
    return PLAIN.build_matrix(
        inputs,
        as_cohort(inputs.labelled, TRAIN),
        resolve_result_folder(inputs.spark, None),
    )[0]


def feature_matrix(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Build the 32 non-null numeric features for every user in the training and test cohorts."""
    return _build_combined_matrix(Inputs(spark, data_dir), PLAIN, result_dir)


def feature_matrix_standardized(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Build the 32 features, standardizing three of them to z-scores fitted on the training cohort."""
    return _build_combined_matrix(Inputs(spark, data_dir), STANDARDIZED, result_dir)


def audience_feature_matrix(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Build 35 features per cohort user from the audience profiles of their installed apps."""
    return _build_combined_matrix(Inputs(spark, data_dir), AUDIENCE, result_dir)


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation and range per cohort, to compare the cohorts."""
    return feature_statistics.compute_summary_statistics(
        feature_matrix(spark, data_dir), USER_FEATURES
    )


def feature_age_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature separates the age groups, using one-way ANOVA."""
    return feature_statistics.compute_age_group_anova(
        _build_training_matrix(Inputs(spark, data_dir)), USER_FEATURES
    )


def profile_age_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical device attribute's association with age, which arbitrary label codes obscure."""
    inputs = Inputs(spark, data_dir)
    return attribute_associations(inputs.labelled, inputs.devices)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations on the training cohort, to find redundant features."""
    matrix = materialize(_build_training_matrix(Inputs(spark, data_dir)), "matrix")
    return feature_statistics.compute_correlations(matrix, USER_FEATURES)


def feature_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every cohort user's 32 features onto five principal components fitted on the training cohort."""
    matrix = materialize(feature_matrix(spark, data_dir), "matrix")
    return feature_statistics.compute_principal_components(matrix, USER_FEATURES)
