"""Headerless CSV exports: validate raw lines and parse them into typed rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array_size,
    col,
    format_string,
    get,
    lit,
    raise_error,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from agelens.functions.csv_fields import (
    is_missing,
    parse_field,
    split_fields,
    strip_carriage_return,
)
from agelens.functions.labels import AGE_GROUPS
from agelens.sources.schemas import EXPORTS

# Line statuses, in order of precedence.
BLANK = "blank"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
NO_KEY = "no_key"
DUPLICATE_KEY = "repeated_key"
OK = "ok"


def parse_lines(lines: DataFrame, export: str) -> DataFrame:
    """Parse each `raw_line` independently, adding `status` and the export's typed columns.

    Duplicate keys are not detected here. Rejected lines keep any values that parsed successfully.
    """
    schema = EXPORTS[export]
    fields = [get("_fields", position) for position in range(len(schema))]
    parsed = (
        lines.withColumn("_line", strip_carriage_return(col("raw_line")))
        .withColumn("_fields", split_fields(col("_line")))
        .withColumns(
            {
                column.name: parse_field(field, column.dataType)
                for column, field in zip(schema, fields)
            }
        )
    )

    invalid_conditions = [
        col(name).isNull() & ~is_missing(field)
        for name, field in zip(schema.names, fields)
    ]
    if "age_group" in schema.names:
        invalid_conditions += [
            col("age_group").isNull(),
            ~col("age_group").isin(*AGE_GROUPS),
        ]
    status = (
        when(col("_line") == "", BLANK)
        .when(~array_size("_fields").eqNullSafe(len(schema)), BAD_SHAPE)
        .when(reduce(or_, invalid_conditions), BAD_VALUE)
        .when(col(schema.names[0]).isNull(), NO_KEY)
        .otherwise(OK)
    )
    return parsed.select(*lines.columns, status.alias("status"), *schema.names)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a text file or a directory of part files into a `raw_line` column."""
    # Split on line feeds only; an embedded carriage return is part of the data.
    return reader.text(path, lineSep="\n").withColumnRenamed("value", "raw_line")


def read_export(
    reader: DataFrameReader | DataStreamReader, path: str, export: str
) -> DataFrame:
    """Read a clean export as a typed batch or streaming DataFrame. A malformed line fails the job."""
    parsed = parse_lines(
        read_lines(reader, path).where(~col("raw_line").isin("", "\r")), export
    )
    key, *value_columns = EXPORTS[export].names
    error_message = format_string(
        "Unreadable line (%s) in %s; load_csv_delivery can quarantine it: %s",
        "status",
        lit(path),
        "raw_line",
    )
    checked_key = when(
        col("status").isin(BAD_SHAPE, BAD_VALUE), raise_error(error_message)
    )
    return parsed.select(checked_key.otherwise(col(key)).alias(key), *value_columns)
