"""Z-score standardization: fit the mean and standard deviation on one cohort and apply them to any cohort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_samp

from agelens.functions.numbers import expand_measure_exprs


class Scale(NamedTuple):
    mean: float | None
    deviation: float | None


def sample_stddev(column: Column | str) -> Column:
    """Aggregate to the sample standard deviation, forced to 0 for constant values to avoid floating-point error."""
    return stddev_samp(column) * (F.max(column) > F.min(column)).cast("double")


def unpivot_features(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a feature matrix to long format: the `keep` columns, `feature`, and `value` as a double."""
    numeric_df = df.select(*keep, *expand_measure_exprs(columns, "double({0}) AS {0}"))
    return numeric_df.unpivot(list(keep), list(columns), "feature", "value")


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute each column's mean and sample standard deviation in a single pass."""
    moments = (
        unpivot_features(df, columns)
        .groupBy("feature")
        .agg(avg("value"), sample_stddev("value"))
    )
    scales = {name: Scale(mean, stddev) for name, mean, stddev in moments.collect()}
    return {name: scales.get(name, Scale(None, None)) for name in columns}


def standardize(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace each column in `scales` with its z-score, or 0.0 if its fitted standard deviation is zero or missing."""
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in scales.items()
        }
    )
