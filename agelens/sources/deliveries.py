"""Raw delivery ingestion: classify every export line as accepted, blank or quarantined."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from agelens.concurrency import map_concurrently
from agelens.operators.joins import lookup, materialize_unless_small
from agelens.sources.exports import BLANK, OK, DUPLICATE_KEY, parse_lines, read_lines
from agelens.sources.schemas import EXPORTS, PER_USER_EXPORTS
from agelens.workspace import exists, materialize

# Line IDs of the n-th export are offset by n times this stride, so the trailing digits are the line number.
LINE_ID_STRIDE = 10**15


def file_name_of(export: str) -> str:
    return f"{export}.csv"


def read_delivery_lines(
    spark: SparkSession, data_dir: str, exports: Sequence[str] = tuple(EXPORTS)
) -> DataFrame:
    """Read the raw lines of the `exports` present in `data_dir`, as (line_id, file_name, raw_line).

    Lines are numbered without shuffling the text, by adding a per-split offset to each line's position in its
    file split. They are materialized first, because split boundaries depend on the available executors.
    """
    export_dfs = [
        read_lines(spark.read, f"{data_dir}/{file_name_of(export)}").select(
            lit(file_name_of(export)).alias("file_name"),
            lit(export_index * LINE_ID_STRIDE).cast("long").alias("first_id"),
            col("_metadata.file_path").alias("part"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("place"),
            "raw_line",
        )
        for export_index, export in enumerate(EXPORTS)
        if export in exports and exists(spark, f"{data_dir}/{file_name_of(export)}")
    ]
    if not export_dfs:
        raise FileNotFoundError(
            f"{data_dir} holds none of the exports {', '.join(map(file_name_of, exports))}"
        )

    lines = materialize(
        reduce(DataFrame.unionByName, export_dfs), "lines", ["file_name"]
    )
    lines = lines.withColumn("split", concat_ws("@", "part", "split_start"))
    cumulative_window = Window.partitionBy("first_id").orderBy("part", "split_start")
    preceding_line_cnt = F.sum("line_cnt").over(cumulative_window) - col("line_cnt")
    split_offsets = (
        lines.groupBy("first_id", "part", "split_start", "split")
        .agg(count("*").alias("line_cnt"), F.min("place").alias("first_place"))
        .select(
            "split",
            (col("first_id") + preceding_line_cnt - col("first_place") + 1).alias(
                "shift"
            ),
        )
    )
    return lookup(
        lines, materialize(split_offsets, "line-shifts"), "split", spread_by=["place"]
    ).select((col("place") + col("shift")).alias("line_id"), "file_name", "raw_line")


def validate_lines(lines: DataFrame, export: str) -> DataFrame:
    """Parse one export's lines once and assign each its final validation status.

    Typed values are null for rejected lines, and the raw text is null for accepted lines. Per-user exports
    accept only the first valid line for each user.
    """
    columns = EXPORTS[export].names
    is_ok = col("status") == OK
    rejected_text = when(~is_ok, col("raw_line"))
    validated = parse_lines(
        lines.where(col("file_name") == file_name_of(export)), export
    )

    if export in PER_USER_EXPORTS:
        validated = _mark_duplicate_users(materialize(validated, export))
    value_columns = [when(is_ok, col(name)).alias(name) for name in columns]
    validated = materialize(validated.withColumn("raw_line", rejected_text), export)
    return validated.select(
        "line_id", "file_name", "raw_line", "status", *value_columns
    )


def _mark_duplicate_users(parsed: DataFrame) -> DataFrame:
    is_ok = col("status") == OK
    duplicate_users = (
        parsed.where(is_ok)
        .groupBy("uid")
        .agg(F.min("line_id").alias("first_line_id"), count("*").alias("line_cnt"))
        .where(col("line_cnt") > 1)
        .select("uid", "first_line_id")
    )
    is_duplicate = is_ok & (col("line_id") > col("first_line_id"))
    return lookup(
        parsed, materialize_unless_small(duplicate_users, "repeated-users"), "uid"
    ).withColumn("status", when(is_duplicate, DUPLICATE_KEY).otherwise(col("status")))


def get_accepted_rows(validated: DataFrame, export: str) -> DataFrame:
    return validated.where(col("status") == OK).select(*EXPORTS[export].names)


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines to quarantine. Blank lines are excluded because they contain nothing to repair."""
    return validated.where(~col("status").isin(OK, BLANK)).select(
        "line_id", "file_name", "raw_line", "status"
    )


def load_delivery(
    lines: DataFrame, output_dir: str, exports: Sequence[str] = tuple(EXPORTS)
) -> dict[str, DataFrame]:
    """Overwrite each export's typed table and quarantine partition, and return the validated lines by export.

    Tables are written to `<output_dir>/<export>.parquet`, so any other job can use `output_dir` as its data
    directory. Rejected lines are written to `<output_dir>/quarantine/export=<export>`.
    """

    def load_export(export: str) -> DataFrame:
        validated = validate_lines(lines, export)
        get_accepted_rows(validated, export).write.mode("overwrite").parquet(
            f"{output_dir}/{export}.parquet"
        )
        get_rejected_lines(validated).write.mode("overwrite").parquet(
            f"{output_dir}/quarantine/export={export}"
        )
        return validated

    return dict(
        zip(exports, map_concurrently(lines.sparkSession, load_export, exports))
    )


def summarize_line_statuses(validated_exports: dict[str, DataFrame]) -> DataFrame:
    """Return the line count, first line ID and null field count (accepted lines only) per file and status."""
    status_dfs = []
    for export, validated in validated_exports.items():
        null_cnt = sum(isnull(name).cast("int") for name in EXPORTS[export].names)
        accepted_null_cnt = when(col("status") == OK, null_cnt).alias("null_field_cnt")
        status_dfs.append(
            validated.select("file_name", "status", "line_id", accepted_null_cnt)
        )
    return (
        reduce(DataFrame.unionByName, status_dfs)
        .groupBy("file_name", "status")
        .agg(
            count("*").alias("line_cnt"),
            F.min("line_id").alias("first_line_id"),
            F.sum("null_field_cnt").alias("null_field_cnt"),
        )
    )
