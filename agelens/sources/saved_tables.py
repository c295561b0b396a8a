"""Results saved for downstream tools, as directories of CSV part files with headers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

# Escape quotes by doubling them (RFC 4180) and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write `df` as CSV, overwriting `path`. Nulls are written as empty fields and empty strings as `""`."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table saved by `write_csv_table`. A header or value that does not match `schema` fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
        # Empty fields are read as null with any nullValue; with the default, `""` would be too.
        .option("nullValue", uuid.uuid4().hex)
        # Only string columns can contain line breaks, so keep files without them splittable.
        .option(
            "multiLine",
            any(isinstance(column.dataType, StringType) for column in schema),
        )
        .csv(path)
    )


def save_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` and read it back, so that downstream steps do not recompute it."""
    write_csv_table(df, path)
    return read_csv_table(df.sparkSession, path, df.schema)


def write_submission(predictions: DataFrame, result_dir: str) -> None:
    """Write `id,label` to `<result_dir>/submission`, as a single part file unless the output is large.

    A `_SUCCESS` marker indicates that the write is complete.
    """
    write_csv_table(
        predictions.select("id", "label").hint("rebalance"), f"{result_dir}/submission"
    )
