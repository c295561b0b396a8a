"""Jobs that compute user-level and event-level features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agelens.learning.install_graph import compute_latent_factors
from agelens.learning.segments import segment_users
from agelens.operators import activity, demographics, events, installs
from agelens.operators.catalogue import Catalogue
from agelens.operators.matrix import union_cohorts
from agelens.operators.neighbours import find_nearest_labelled_users
from agelens.sources.inputs import Inputs


def usage_events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each usage event with app categories, device attributes and duration per launch."""
    inputs = Inputs(spark, data_dir)
    return events.enrich_events(
        inputs.usage, Catalogue(inputs.app_info), inputs.devices
    )


def event_user_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's category count and most used category to each categorized event."""
    inputs = Inputs(spark, data_dir)
    return events.with_user_categories(inputs.usage, Catalogue(inputs.app_info))


def event_app_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each usage event's measures with their per-app maximum, minimum and mean."""
    inputs = Inputs(spark, data_dir)
    return events.with_app_statistics(inputs.usage, inputs.devices)


def user_category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate app usage by user and category."""
    inputs = Inputs(spark, data_dir)
    return activity.category_usage(inputs.usage, Catalogue(inputs.app_info))


def user_top_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five apps by usage duration."""
    return activity.top_apps(Inputs(spark, data_dir).usage)


def user_activity_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity pattern: weekend usage, streaks, gaps and recency."""
    return activity.activity_rhythm(Inputs(spark, data_dir).usage)


def user_rolling_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day usage for each user and active day."""
    return activity.rolling_usage(Inputs(spark, data_dir).usage)


def user_installed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each installed-app list to a vector of counts per category."""
    inputs = Inputs(spark, data_dir)
    return installs.count_installed_categories(
        inputs.installed, Catalogue(inputs.app_info)
    )


def user_install_usage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between each user's installed and used apps."""
    inputs = Inputs(spark, data_dir)
    return installs.compute_install_usage_overlap(inputs.installed, inputs.usage)


def user_audience_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cohort user, compute the age distribution of other users with the same apps, without target leakage."""
    inputs = Inputs(spark, data_dir)
    cohort = union_cohorts(inputs.labelled, inputs.unlabelled)
    return demographics.peer_age_shares(cohort, inputs.labelled, inputs.installed)


def similar_labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user to score, list ten labelled users with very similar installed apps, and their age groups."""
    inputs = Inputs(spark, data_dir)
    return find_nearest_labelled_users(
        inputs.labelled, inputs.unlabelled, inputs.installed
    )


def segment_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate labelled users' usage by age group, gender and carrier, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    return demographics.segment_totals(inputs.labelled, inputs.devices, inputs.usage)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the category distribution of their installed apps."""
    inputs = Inputs(spark, data_dir)
    return segment_users(inputs.installed, Catalogue(inputs.app_info))


def user_app_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn 16 latent factors per user and per app from the installed-app lists, as compact model features."""
    return compute_latent_factors(Inputs(spark, data_dir).installed)
