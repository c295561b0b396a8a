"""Strict line-by-line CSV parsing that detects malformed lines without affecting other lines.

Spark's CSV reader is unsuitable here: it accepts stray quotes, padded numbers and non-ASCII digits, yet
parses `2.0` in an integer column as null, and it supports only one null marker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

# Strings that represent a missing value in the source exports.
NULL_MARKERS = ("", "NA", "N/A", "null", "NULL", "nan", "NaN")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0)?\z"
_DOUBLE_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if any quoting does not enclose a whole field."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(quoted_fields, _unquote)
    )


def is_missing(field: Column) -> Column:
    return field.isin(*NULL_MARKERS)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse the field as `data_type`. Return null if it is missing or invalid for that type."""
    if isinstance(data_type, StringType):
        return when(~is_missing(field), field)
    if isinstance(data_type, IntegralType):
        return when(
            field.rlike(_INTEGER_PATTERN),
            substring_index(field, ".", 1).try_cast(data_type),
        )
    if isinstance(data_type, DoubleType):
        number = field.try_cast(data_type)
        return when(
            field.rlike(_DOUBLE_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if isinstance(data_type, DateType):
        return when(field.rlike(_DATE_PATTERN), field.try_cast(data_type))
    raise TypeError(f"Exports have no {data_type.simpleString()} columns")
