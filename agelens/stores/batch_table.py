"""Idempotent appends and upserts on plain Parquet, using one directory per named batch and merge-on-read.

Rows are partitioned into buckets by key or by day. An update reads, writes and compacts only the affected
buckets, so its cost scales with the delivery rather than the table. A table bucketed by key takes its bucket count
from the session config on its first non-empty write, and records it in the bucket names.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, unix_date, xxhash64
from pyspark.sql.types import StructType

from agelens.workspace import list_committed_subfolders, glob_paths, remove_run_path

Transform = Callable[[DataFrame], DataFrame]

# A bucket that spans more batches than this is compacted into a snapshot, which later reads start from.
BATCHES_PER_SNAPSHOT = 16

BUCKETS_SETTING = "spark.agelens.store.buckets"
DEFAULT_BUCKET_CNT = 16

# Number of hash slots (cells) for keys. Each table distributes them evenly across its buckets.
KEY_CELL_CNT = 2**14

_BATCHES, _SNAPSHOTS = "batches", "snapshots"
_BUCKET_CNT_SEPARATOR = "-of-"

# Directories written by the current run. Superseded files are deleted only from these.
_own_folders: set[str] = set()


class BucketSpec(NamedTuple):
    """Assigns rows to buckets by the integer expression `cell`. Hashed cells share buckets; others map one-to-one."""

    cell: Column
    is_hashed: bool


def bucket_by_key(key: str) -> BucketSpec:
    return BucketSpec(pmod(xxhash64(key), KEY_CELL_CNT), is_hashed=True)


def bucket_by_day(date_column: str) -> BucketSpec:
    return BucketSpec(unix_date(date_column), is_hashed=False)


def upsert_by(*keys: str) -> Transform:
    """Return an upsert transform that keeps only each key's rows from the latest batch containing that key."""

    def keep_latest(df: DataFrame) -> DataFrame:
        is_latest = col("batch_no") == F.max("batch_no").over(Window.partitionBy(*keys))
        return df.withColumn("is_latest", is_latest).where("is_latest")

    return keep_latest


class _BucketPart(NamedTuple):
    """One bucket's subdirectory within a batch or snapshot, or a single part file in an unbucketed table."""

    kind: str
    number: int
    folder: str
    entry: str

    @property
    def bucket(self) -> str:
        return self.entry.partition("=")[2]

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.entry}"


class BatchTable:
    """A table with schema `ddl`. `merge_fn` reduces the union of its batches, with `batch_no`, to the current rows.

    A batch is visible only after Spark commits its directory, so interrupted writes are ignored and replayed
    batches are detected. The bucket spec `by` must co-locate all rows that `merge_fn` merges with each other.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        merge_fn: Transform | None = None,
        by: BucketSpec | None = None,
    ):
        self._spark = spark
        self._folder = path
        self._combine = merge_fn
        self._division = by
        self._schema = StructType.fromDDL(f"{ddl}, batch_no int")
        self._columns = self._schema.names[:-1]

    def _parts(self, kind: str) -> list[_BucketPart]:
        root = f"{self._folder}/{kind}"
        committed = set(list_committed_subfolders(self._spark, root))
        paths = (
            path.split("/")
            for path in glob_paths(self._spark, root, "*/{bucket=,part-}*")
        )
        return [
            _BucketPart(kind, int(name[:9]), f"{root}/{name}", entry)
            for name, entry in paths
            if name in committed
        ]

    def _live_and_superseded(self) -> tuple[list[_BucketPart], list[_BucketPart]]:
        snapshots = self._parts(_SNAPSHOTS)
        live_parts = []
        superseded_parts = []
        latest_snapshot_by_bucket = {part.bucket: part.number for part in snapshots}
        for part in snapshots + self._parts(_BATCHES):
            min_live_batch_no = latest_snapshot_by_bucket.get(part.bucket, 0) + (
                part.kind == _BATCHES
            )
            (
                live_parts if part.number >= min_live_batch_no else superseded_parts
            ).append(part)
        return live_parts, superseded_parts

    def _load(self, parts: list[_BucketPart]) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(part.path for part in parts))

    def _combined(
        self, parts: list[_BucketPart], key_filter: Transform | None = None
    ) -> DataFrame:
        df = (
            key_filter(self._load(parts)) if key_filter and parts else self._load(parts)
        )
        spans_batches = len({part.folder for part in parts}) > 1
        return (self._combine(df) if self._combine and spans_batches else df).select(
            *self._columns
        )

    def _bucket_cnt(self, live_parts: list[_BucketPart]) -> int:
        if live_parts:
            return int(live_parts[0].bucket.partition(_BUCKET_CNT_SEPARATOR)[2])
        configured_cnt = int(
            self._spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKET_CNT))
        )
        if configured_cnt < 1 or KEY_CELL_CNT % configured_cnt:
            raise ValueError(
                f"{BUCKETS_SETTING} must be a power of two up to {KEY_CELL_CNT}, not {configured_cnt}"
            )
        return configured_cnt

    def _bucket_name(self, live_parts: list[_BucketPart]) -> Column:
        if not self._division.is_hashed:
            return self._division.cell
        bucket_cnt = self._bucket_cnt(live_parts)
        return concat(
            (self._division.cell % bucket_cnt).cast("string"),
            lit(f"{_BUCKET_CNT_SEPARATOR}{bucket_cnt}"),
        )

    def _holding(
        self, cells: Collection[int], live_parts: list[_BucketPart]
    ) -> list[_BucketPart]:
        if self._division.is_hashed:
            bucket_cnt = self._bucket_cnt(live_parts)
            bucket_names = {
                f"{cell % bucket_cnt}{_BUCKET_CNT_SEPARATOR}{bucket_cnt}"
                for cell in cells
            }
        else:
            bucket_names = set(map(str, cells))
        return [part for part in live_parts if part.bucket in bucket_names]

    def _save(
        self,
        df: DataFrame,
        live_parts: list[_BucketPart],
        kind: str,
        batch_no: int,
        batch_name: str,
    ) -> None:
        df = df.select(*self._columns, lit(batch_no).alias("batch_no"))
        writer = df.write
        if self._division:
            bucketed = df.withColumn("bucket", self._bucket_name(live_parts))
            writer = bucketed.hint("rebalance", "bucket").write.partitionBy("bucket")
        output_dir = (
            f"{self._folder}/{kind}/{batch_no:09d}-{uuid.uuid4().hex[:8]}-{batch_name}"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            output_dir
        )
        _own_folders.add(output_dir)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [
            name.split("-", 2)[2]
            for name in list_committed_subfolders(
                self._spark, f"{self._folder}/{_BATCHES}"
            )
        ]

    def add(self, batch_name: str, build_batch: Callable[[], DataFrame]) -> None:
        """Write the result of `build_batch` as `batch_name`, unless that batch is already committed.

        Files superseded by earlier writes are cleaned up first, so they remain readable until the next write.
        """
        if not re.fullmatch(r"[\w.-]+", batch_name):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_', '.' and '-', unlike {batch_name!r}"
            )
        committed = self.batches()
        if batch_name in committed:
            return
        live_parts, superseded_parts = self._live_and_superseded()
        for part in superseded_parts:
            if part.folder in _own_folders:
                remove_run_path(self._spark, part.path)

        self._save(build_batch(), live_parts, _BATCHES, len(committed) + 1, batch_name)
        live_parts, _ = self._live_and_superseded()
        batches_per_bucket = Counter(
            bucket for bucket, _ in {(part.bucket, part.folder) for part in live_parts}
        )
        if parts_to_compact := [
            part
            for part in live_parts
            if batches_per_bucket[part.bucket] > BATCHES_PER_SNAPSHOT
        ]:
            self._save(
                self._combined(parts_to_compact),
                live_parts,
                _SNAPSHOTS,
                len(committed) + 1,
                batch_name,
            )

    def superseded_paths(self) -> list[str]:
        """Return paths that reads no longer need. A run deletes only its own; the table owner cleans up older ones."""
        return [part.path for part in self._live_and_superseded()[1]]

    def cells_of(self, df: DataFrame) -> set[int]:
        """Return the distinct cells in `df`, valid for any table with this bucket spec regardless of bucket count."""
        return {cell for (cell,) in df.select(self._division.cell).distinct().collect()}

    def read(
        self, key_filter: Transform | None = None, cells: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, pruned to the buckets containing `cells` if set. `key_filter` runs before merging."""
        live_parts, _ = self._live_and_superseded()
        return self._combined(
            live_parts if cells is None else self._holding(cells, live_parts),
            key_filter,
        )

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read the rows written by `batch_name`, which must be the latest batch."""
        batch_no = self.batches().index(batch_name) + 1
        return self._load(
            [part for part in self._parts(_BATCHES) if part.number == batch_no]
        ).drop("batch_no")
