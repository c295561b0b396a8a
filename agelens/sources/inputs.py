"""Input tables in a data directory, each stored as `<table>.parquet` or a headerless `<table>.csv`."""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from agelens.operators.fingerprints import short_hash
from agelens.sources.deliveries import file_name_of, read_delivery_lines
from agelens.sources.exports import read_export
from agelens.sources.schemas import EXPORTS, TABLES
from agelens.workspace import describe_files, exists, materialize


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


class Inputs:
    """Lazily loads input tables. CSV is parsed once and materialized in scratch space for reuse."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.folder = spark, str(data_dir)
        self._opened = {}
        self._locks = {table: Lock() for table in TABLES}

    def _read(self, table: str, export: str | None = None) -> DataFrame:
        with self._locks[table]:
            if table not in self._opened:
                self._opened[table] = self._open(table, export or table)
            return self._opened[table]

    def _path_of(self, table: str) -> str:
        paths = table_path(self.folder, table), f"{self.folder}/{table}.csv"
        for path in paths:
            if exists(self.spark, path):
                return path
        raise FileNotFoundError(f"Found neither {' nor '.join(paths)}")

    def _open(self, table: str, export: str) -> DataFrame:
        if (path := self._path_of(table)).endswith(".parquet"):
            return self.spark.read.schema(TABLES[table]).parquet(path)
        return materialize(read_export(self.spark.read, path, export), table)

    def version_of(self, table: str) -> str:
        """Return a fingerprint that changes when any of the table's files change. Reads file metadata only."""
        return short_hash(*describe_files(self.spark, self._path_of(table)))

    @property
    def labelled(self) -> DataFrame:
        """Users with a known age group."""
        return self._read("age_train")

    @property
    def unlabelled(self) -> DataFrame:
        """Users to score."""
        return self._read("age_test")

    @property
    def devices(self) -> DataFrame:
        """One row per user: gender, city and device attributes."""
        return self._read("user_basic_info")

    @property
    def behaviour(self) -> DataFrame:
        """One row per user: usage of built-in phone functions."""
        return self._read("user_behavior_info")

    @property
    def installed(self) -> DataFrame:
        """One row per user: a delimited list of installed apps."""
        return self._read("user_app_actived")

    @property
    def app_info(self) -> DataFrame:
        """The app catalogue: (app, category) pairs, including duplicates."""
        return self._read("app_info")

    @property
    def usage(self) -> DataFrame:
        """The usage log, by far the largest table."""
        return self._read("user_app_usage")

    @property
    def usage_increment(self) -> DataFrame:
        """The next incremental delivery of the usage log."""
        return self._read("usage_increment", export="user_app_usage")

    def raw_lines(self, exports: Sequence[str] = tuple(EXPORTS)) -> DataFrame:
        """Read the raw lines of `exports` from the `csv_lines` table, falling back to their CSV files.

        The input is scanned once, and filtering on `file_name` then reads only that export's lines.
        """
        if not exists(self.spark, table_path(self.folder, "csv_lines")):
            return read_delivery_lines(self.spark, self.folder, exports)
        lines = self._read("csv_lines").where(
            col("file_name").isin(*map(file_name_of, exports))
        )
        return materialize(lines, "lines", ["file_name"]) if len(exports) > 1 else lines
