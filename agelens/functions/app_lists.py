"""Column expressions for installed-app lists, stored as `#`-delimited app IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    lit,
    split,
)

SEPARATOR = "#"


def token_count(app_list: Column | str) -> Column:
    """Count the tokens in the raw list, including duplicate and empty ones. Return 0 for a null list."""
    return coalesce(array_size(split(app_list, SEPARATOR)), lit(0))


def distinct_apps(app_list: Column | str) -> Column:
    """Return the distinct non-empty app IDs, or an empty array for a null list."""
    return array_distinct(
        array_remove(split(coalesce(app_list, lit("")), SEPARATOR), "")
    )
