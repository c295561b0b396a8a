"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame functions.

1. Convert weights to target word counts. Repeats are capped per source, and any excess is redistributed to the rest.
2. Build the mix from blocks of equal word count. Each successive block is allocated to the source with the highest
   quotient target / (2 * allocated blocks + 1). Shards take consecutive ranges of that sequence, so every shard
   gets integer quotas and its rounding error is compensated in the next shard.
3. Order each source's documents by a seeded hash into a word stream, repeat it up to the cap and split it into blocks.
   Shards consume their quotas sequentially, so no word is repeated until its whole source has been sampled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from agelens.llm.documents import join_attributes, document_key, word_count
from agelens.llm.running_totals import with_exclusive_running_total
from agelens.operators.joins import HotKeys, unique_column_name
from agelens.workspace import materialize


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    The mix has `volume` times the corpus word count and samples each word at most `max_repeats` times. Blocks have
    `max_block_words` words, or fewer if the smallest target would otherwise span fewer than `min_blocks` blocks.
    """

    volume: float = 1.5
    max_repeats: int = 2
    shard_cnt: int = 8
    max_block_words: int = 2048
    min_blocks: int = 256
    seed: int = 0


def _source_key() -> Column:
    """Return a non-null join key for `source`, so documents with a null source join and group like any others."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("?"))


def assign_cyclic_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Assign `weights` round-robin to the distinct sources of `docs`, in code-point order with nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(weights))[index % len(weights)])
    )


def with_targets(sources: DataFrame, volume: float, max_repeats: int) -> DataFrame:
    """Add a `target` word count to `sources` (`key`, `source_size`, `weight`), computed as min(weight * scale, cap).

    Capping the sources that saturate first and splitting the remaining budget among the rest gives a lower bound on
    the scale. The bound is exact for the correct number of capped sources, so the scale is the maximum of the bounds.
    """
    cap = col("source_size") * max_repeats
    weight = col("weight")
    by_saturation = Window.orderBy(cap / weight, "key")
    capped_words = coalesce(
        F.sum(cap).over(by_saturation.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    uncapped_weight = F.sum(weight).over(
        Window.orderBy((cap / weight).desc(), desc("key"))
    )
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    scale_bounds = sources.where(weight > 0).select(
        ((budget - capped_words) / uncapped_weight).alias("level")
    )
    (scale,) = scale_bounds.agg(F.max("level")).first()
    return sources.withColumn(
        "target", least(cap.cast("double"), weight * (scale or 0.0))
    )


def apportion(targets: DataFrame, block_cnt: int, shard_cnt: int) -> DataFrame:
    """Return the block `quota` and its inclusive running total `so_far` for each source (`key`) and `shard`.

    Only sources with a positive `target` are included. With n sources, each allocation is within half a block of
    the source's share of (total +/- n / 2). The lower bound is therefore guaranteed, and only the few quotients
    beyond it are ranked, which avoids enumerating one per block.
    """
    active_sources = targets.where("target > 0")
    source_cnt, total = active_sources.agg(count("*"), F.sum("target")).first()
    share = col("target") / (total or 1)
    shard_ends = lit(
        [block_cnt * (shard + 1) // shard_cnt for shard in range(shard_cnt)]
    )
    candidates = (
        active_sources.select(
            "key", "target", posexplode(shard_ends).alias("shard", "house")
        )
        .withColumn(
            "sure",
            greatest(floor(share * (col("house") - source_cnt / 2) - 0.5), lit(0)),
        )
        .withColumn(
            "held",
            explode(
                sequence("sure", ceil(share * (col("house") + source_cnt / 2) + 0.5))
            ),
        )
    )
    by_shard = Window.partitionBy("shard")
    remaining_blocks = col("house") - F.sum(
        when(col("held") == col("sure"), col("sure"))
    ).over(by_shard)
    rank = row_number().over(
        by_shard.orderBy((col("target") / (2 * col("held") + 1)).desc(), "key")
    )
    grouped = candidates.withColumn("wins", rank <= remaining_blocks).groupBy(
        "key", "shard"
    )
    allocations = grouped.agg((F.min("sure") + count_if("wins")).alias("so_far"))
    previous_total = lag("so_far", 1, 0).over(
        Window.partitionBy("key").orderBy("shard")
    )
    return allocations.withColumn("quota", col("so_far") - previous_total)


def _sampled_spans(
    offset: Column, quota_ends: Column, block_words: int, max_repeats: int
) -> Column:
    """Return the spans where sampled blocks overlap a document starting at `offset` in its source's word stream."""

    def build_repeat_spans(repeat: Column) -> Column:
        doc_start = offset + repeat * col("source_size")
        doc_stop = least(
            doc_start + col("size"), element_at(quota_ends, -1) * block_words
        )

        def build_block_span(block: Column) -> Column:
            start = greatest(doc_start, block * block_words)
            stop = least(doc_stop, (block + 1) * block_words)
            shard = size(F.filter(quota_ends, lambda quota_end: quota_end <= block))
            span = {
                "shard": shard,
                "block": block,
                "first_word": start - doc_start,
                "words": stop - start,
            }
            return struct(*(value.alias(name) for name, value in span.items()))

        blocks = sequence(
            floor(doc_start / block_words), floor((doc_stop - 1) / block_words)
        )
        return when(
            quota_ends.isNotNull() & (doc_stop > doc_start),
            transform(blocks, build_block_span),
        )

    return flatten(
        array_compact(
            transform(sequence(lit(0), lit(max_repeats - 1)), build_repeat_spans)
        )
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Annotate each row of `docs` with its contribution to the mix defined by `weights` (`source`, `weight`).

    `docs` must have a `source` column. Adds the document's word count (`size`), its source's `source_size` and
    `target`, the sampled word ranges with their shard and block (`spans`), and their total length (`taken`).

    A null source is treated like any other. Null or blank texts and sources without a positive weight contribute
    nothing. Duplicate rows count as separate documents. The same rows and seed give the same mix on any cluster.
    """
    key_col, hash_col, offset_col, ends_col = (
        unique_column_name(name, docs)
        for name in ("source", "draw", "start", "quota_ends")
    )
    keyed_docs = docs.withColumns(
        {key_col: _source_key(), hash_col: xxhash64(lit(settings.seed), document_key())}
    )
    sized_docs = keyed_docs.withColumn("size", word_count())
    sizes = materialize(sized_docs.select(key_col, hash_col, "size"), "sizes")

    source_weights = (
        weights.where("weight > 0")
        .groupBy(_source_key().alias("key"))
        .agg(F.sum("weight").alias("weight"))
    )
    sources = sizes.groupBy(col(key_col).alias("key")).agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        sources.join(source_weights, "key", "left").fillna(0), "sources"
    )
    targets = with_targets(sources, settings.volume, settings.max_repeats)
    total, min_target = (
        targets.where("target > 0")
        .agg(F.sum(F.round("target")), F.min("target"))
        .fillna(0)
        .first()
    )
    block_words = max(
        min(int(min_target / settings.min_blocks), settings.max_block_words), 1
    )

    quotas = apportion(targets, round(total / block_words), settings.shard_cnt)
    quota_ends = quotas.groupBy("key").agg(
        sort_array(collect_list("so_far")).alias(ends_col)
    )
    plan = materialize(targets.drop("weight").join(quota_ends, "key", "left"), "quotas")
    with_offsets = with_exclusive_running_total(
        sized_docs, offset_col, "size", within=key_col, draw=hash_col, counted_in=sizes
    )
    return (
        join_attributes(with_offsets, plan, col(key_col), HotKeys(sizes, key_col))
        .withColumn(
            "spans",
            _sampled_spans(
                col(offset_col), col(ends_col), block_words, settings.max_repeats
            ),
        )
        .withColumn(
            "taken",
            aggregate(
                "spans", lit(0).cast("long"), lambda acc, span: acc + span["words"]
            ),
        )
        .drop(key_col, hash_col, offset_col, ends_col)
    )


def expand_to_whole_documents(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row for each time a document is sampled.

    A source's last block may end inside a document. That copy is included if at least half of it is sampled.
    """
    repeat_col = unique_column_name("repeat", mixed)
    repeat_cnt = F.round(try_divide("taken", "size")).cast("int")
    return mixed.withColumn(
        repeat_col, explode(array_repeat(lit(True), repeat_cnt))
    ).drop(repeat_col)
