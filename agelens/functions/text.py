"""Format values as strings for categorical encoding and reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import DataType, DoubleType

# Placeholder for missing values, which are treated as a separate category.
MISSING_TEXT = "nan"


def _format_decimal(column: str) -> Column:
    """Format a double as its shortest string with at least one decimal place: `8.0`, `9.1`, `10000000.0`.

    Spark uses scientific notation outside the range 0.001 to 10 million; this expands it to plain decimal notation.
    """
    string_sql = f"string({column})"
    digits_sql = f"trim(TRAILING '0' FROM translate(substring_index({string_sql}, 'E', 1), '-.', ''))"
    point_pos_sql = f"int(substring_index({string_sql}, 'E', -1)) + 1"
    small_sql = f"'0.' || repeat('0', -({point_pos_sql})) || {digits_sql}"
    large_sql = f"rpad({digits_sql}, {point_pos_sql}, '0') || '.' || coalesce(nullif(substr({digits_sql}, {point_pos_sql} + 1), ''), '0')"
    expanded_sql = (
        f"if({column} < 0, '-', '') || if(abs({column}) < 1, {small_sql}, {large_sql})"
    )
    return expr(f"if(contains({string_sql}, 'E'), {expanded_sql}, {string_sql})")


def to_category_string(column: str, data_type: DataType | None = None) -> Column:
    """Convert the column to a string, replacing nulls with `MISSING_TEXT`. Whitespace and case are preserved."""
    text = (
        _format_decimal(column)
        if isinstance(data_type, DoubleType)
        else expr(f"string({column})")
    )
    return coalesce(text, lit(MISSING_TEXT))
