"""Null-safe sums and ratios, and arithmetic on numeric arrays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, expr, lit, try_divide, zip_with


def expand_measure_exprs(measures: Iterable[str], *sql_templates: str) -> list[Column]:
    """Substitute each measure name for `{0}` in every SQL template, returning the columns in measure order."""
    return [
        expr(sql_template.format(measure))
        for measure in measures
        for sql_template in sql_templates
    ]


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values across rows, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def duration_per_launch() -> Column:
    """Return the seconds per launch for a usage row, or null if it has no launches."""
    return try_divide("duration", "times")


def build_array(sql_template: str, length: int) -> Column:
    """Build an array by evaluating `sql_template` with each index substituted for `{0}`."""
    return expr(
        f"array({', '.join(sql_template.format(index) for index in range(length))})"
    )


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
