"""Sharding as vector bin packing: balance bytes, tokens and rows across shards while keeping groups together.

Each group is a vector of its shares of the three totals. Groups are assigned largest first to the shard whose
residual capacity has the highest dot product with that vector (Panigrahy et al. 2011). This heuristic is
sequential, so it runs in two levels: the few heavy groups are packed on the driver against full shard capacities,
and the rest are hash-partitioned into batches (`lot`) that tasks pack in parallel, each against its share of the
remaining capacity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from agelens.llm.documents import document_key, text_or_empty, word_count
from agelens.llm.running_totals import with_exclusive_running_total
from agelens.operators.joins import unique_column_name
from agelens.operators.small_tables import create_small_table
from agelens.workspace import materialize

DIMENSIONS = ("bytes", "tokens", "rows")

# All three dimensions can usually be balanced. When a skewed group prevents that, these weights prioritize bytes.
DIMENSION_WEIGHTS = np.array([8.0, 1.0, 1.0])

# A group is heavy if this many of its size would fill a shard in any dimension, which bounds the heavy group count.
HEAVY_ITEMS_PER_SHARD = 64

# Approximate number of groups per shard in each packing batch.
LOT_GROUPS_PER_SHARD = 512

# Salt each group into up to this many cells, so no single task aggregates, joins or numbers all of its documents.
CELLS_PER_GROUP = 4096

_PLACEMENT_DDL = "item long, shard int"


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for the record terminator."""
    return octet_length(text_or_empty()).cast("long") + 1


def _dimension_sums() -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in DIMENSIONS]


def _compute_demands(items: pa.Table, totals: np.ndarray) -> np.ndarray:
    shares = np.column_stack(
        [items[name].to_numpy() for name in DIMENSIONS]
    ) / np.maximum(totals, 1)
    return shares * DIMENSION_WEIGHTS


def pack_bins(
    demands: np.ndarray, capacities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each demand's bin and the residual capacities. Ties go to the lower demand index and bin index."""
    bins = np.zeros(len(demands), np.int32)
    residuals = capacities.copy()
    for item in np.argsort(-np.linalg.norm(demands, axis=1), kind="stable"):
        bins[item] = (residuals @ demands[item]).argmax()
        residuals[bins[item]] -= demands[item]
    return bins, residuals


def _place_items(items: DataFrame, totals: np.ndarray, shard_cnt: int) -> DataFrame:
    limits = totals / (HEAVY_ITEMS_PER_SHARD * shard_cnt)
    is_heavy = greatest(
        *(col(name) > float(limit) for name, limit in zip(DIMENSIONS, limits))
    )
    heavy = items.where(is_heavy).toArrow().sort_by("item")
    heavy_shards, residuals = pack_bins(
        _compute_demands(heavy, totals),
        np.tile(DIMENSION_WEIGHTS / shard_cnt, (shard_cnt, 1)),
    )
    free_shares = np.maximum(residuals, 1e-12)
    free_shares /= free_shares.sum(axis=0)

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("item")
        # Rotate the shard order per batch, so that overflow from the first groups does not accumulate in one shard.
        shards = np.roll(np.arange(shard_cnt, dtype=np.int32), batch["lot"][0].as_py())
        demands = _compute_demands(batch, totals)
        return pa.table(
            {
                "item": batch["item"],
                "shard": shards[
                    pack_bins(demands, free_shares[shards] * demands.sum(axis=0))[0]
                ],
            }
        )

    batch_cnt = max(math.ceil(items.count() / (LOT_GROUPS_PER_SHARD * shard_cnt)), 1)
    batches = (
        items.where(~is_heavy)
        .withColumn("lot", pmod("item", lit(batch_cnt)))
        .groupBy("lot")
    )
    placed_heavy = create_small_table(
        items.sparkSession,
        zip(heavy["item"].to_pylist(), heavy_shards.tolist()),
        _PLACEMENT_DDL,
    )
    return batches.applyInArrow(pack_batch, _PLACEMENT_DDL).union(placed_heavy)


def _place_cells(cells: DataFrame, shard_cnt: int) -> DataFrame:
    """Assign each cell a `shard` and a starting offset within it (`first_slot`)."""
    totals = np.array(cells.agg(*_dimension_sums()).first())
    oversized = (
        cells.groupBy("key.group")
        .agg(*_dimension_sums())
        .where(col("bytes") * shard_cnt > int(totals[0]))
    )
    is_split = col("key.group").isin([row.group for row in oversized.collect()])
    cells = cells.withColumn(
        "item", when(is_split, xxhash64("key")).otherwise(col("key.group"))
    )

    items = materialize(cells.groupBy("item").agg(*_dimension_sums()), "shard-items")
    placed = materialize(
        cells.join(_place_items(items, totals, shard_cnt), "item"), "placed-cells"
    )
    return with_exclusive_running_total(
        placed, "first_slot", "rows", within="shard", draw="item", tie_breaks=["key"]
    )


def with_shards(
    docs: DataFrame, shard_cnt: int, group: Column | None = None
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within that shard to every row of `docs`.

    Rows with the same `group` value (by default the text, with null treated as empty) get adjacent slots in one
    shard. A group is split only if it has more bytes than an entire shard, since it could not fit in any. Duplicate
    rows each get a slot, and some shards stay empty if there are too few groups. The result does not depend on the
    ordering or partitioning of `docs`.
    """
    if shard_cnt < 1:
        raise ValueError(f"There must be at least one shard, not {shard_cnt}")
    cell_key = struct(
        xxhash64(text_or_empty() if group is None else group).alias("group"),
        pmod(xxhash64("doc_id"), lit(CELLS_PER_GROUP)).alias("cell"),
    )
    doc_sizes = docs.select(cell_key, stored_size(), word_count(), lit(1)).toDF(
        "key", *DIMENSIONS
    )
    cells = _place_cells(
        materialize(doc_sizes.groupBy("key").agg(*_dimension_sums()), "shard-cells"),
        shard_cnt,
    )

    key_col = unique_column_name("key", docs)
    placement_col = unique_column_name("place", docs)
    placements = cells.select(
        col("key").alias(key_col), struct("shard", "first_slot").alias(placement_col)
    )
    row_in_cell = row_number().over(
        Window.partitionBy(key_col).orderBy(
            "doc_id" if group is None else document_key()
        )
    )
    return (
        docs.withColumn(key_col, cell_key)
        .join(placements, key_col)
        .withColumns(
            {
                "shard": col(placement_col)["shard"],
                "slot": col(placement_col)["first_slot"] + row_in_cell - 1,
            }
        )
        .drop(key_col, placement_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `with_shards` to a new directory as Parquet, partitioned by `shard` and sorted by `slot`."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
