"""Benchmark contamination detection that tolerates changed numbers, names and units, using only DataFrame functions.

1. Normalize both sides to templates: "Tom walks 3 km" becomes "<name> walks <number> <unit>". Any capitalized word
   counts as a name, so items are also indexed in lower and upper case to catch case-folded copies. A text with
   multi-token slots, such as "Mary Jane" or "3 1/2", gets a second variant with each slot merged into one token.
2. Hash all sliding windows (n-grams) of the templates and join on the hash. A bounded-size bitmap of the benchmark
   hashes prefilters the corpus map-side, so only likely matches are shuffled.
3. Group matches with the same offset between a document and an item into an alignment. It is a leak if it covers
   enough of the item, either verbatim or with consistent slot substitutions: equal values get the same
   replacement, and distinct names stay distinct.
4. Match items shorter than one window only in full and verbatim.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    lead,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
)

from agelens.llm.documents import (
    join_attributes,
    document_key,
    filter_by_keys,
    text_or_empty,
)
from agelens.operators.joins import lookup
from agelens.workspace import materialize

NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"

# Matches words, numbers with their separators, and unit symbols. All other punctuation is ignored.
_TOKEN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++){0,8}|[$€£¥%°]"

# Units of currency, proportion, length, mass, volume and time: symbols and abbreviations, then regular-plural nouns.
_UNIT_SYMBOLS = (
    "$ € £ ¥ % ° percent km cm mm m ft foot feet inch inches mph kg g mg lb lbs oz l ml"
)
_UNIT_NOUNS = (
    "dollar euro cent degree kilometer kilometre meter metre centimeter centimetre mile yard kilogram gram pound "
    "ounce ton liter litre gallon cup second minute hour day week month year"
)
UNITS = (
    *_UNIT_SYMBOLS.split(),
    *(noun + suffix for noun in _UNIT_NOUNS.split() for suffix in ("", "s")),
)

# A window with fewer non-placeholder words than this is not treated as a template and must match verbatim.
MIN_WINDOW_WORDS = 2

# Items with fewer tokens than this occur in running text by chance, so they only count as leaks on their own line.
MIN_PHRASE_TOKENS = 3

# The combining grapheme joiner. It is a Unicode mark, so the words it joins are tokenized as one.
_JOINER = "\u034f"

# The prefilter bitmap has 2^27 bits, so its broadcast holds at most 2^21 longs regardless of benchmark size.
PREFILTER_BITS = 27


@dataclass(frozen=True)
class LeakSettings:
    """A leak must cover `min_tokens` tokens of an item, or `min_share` of a shorter one, in `window`-token n-grams.

    Up to `max_conflict_share` of its slots may be inconsistent, since two slots can share a value by chance.
    """

    window: int = 6
    min_tokens: int = 13
    min_share: float = 0.8
    max_conflict_share: float = 0.1


def tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def canonical(token: Column) -> Column:
    """Replace a number, name or unit with its typed placeholder, and lowercase any other token."""
    word = when(lower(token).isin(*UNITS), UNIT).otherwise(lower(token))
    # Most words start with a-z and can skip the regex checks.
    fast_path = when(token.between("a", "{"), word)
    return (
        fast_path.when(token.rlike(r"^\p{Lu}\p{Ll}"), NAME)
        .when(token.rlike(r"^\p{N}"), NUMBER)
        .otherwise(word)
    )


def _merge_slot_tokens(text: Column | str) -> Column:
    """Rewrite the text so that each multi-word name and multi-part number becomes a single token."""
    names_merged = regexp_replace(
        text, r"(\p{Lu}\p{Ll}[\p{Ll}\p{M}]*+)[\s\h-]++(?=\p{Lu}\p{Ll})", f"$1{_JOINER}"
    )
    return regexp_replace(names_merged, r"(\p{N})[\h/:](?=\p{N})", "$1,")


def _case_variants() -> list[Column]:
    return [col("text"), lower("text"), upper("text")]


def _build_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Explode (`owner`, `text`) rows into windows with `start`, `words`, template `hash` and the text's `token_cnt`."""
    templates = texts.select("owner", tokenize(col("text")).alias("tokens"))
    templates = templates.withColumns(
        {"template": transform("tokens", canonical), "token_cnt": size("tokens")}
    )
    starts = when(
        col("token_cnt") >= window_size,
        sequence(lit(0), col("token_cnt") - window_size),
    )

    positions = [col("start") + offset for offset in range(window_size)]
    template, words = (
        [get(column, position) for position in positions]
        for column in ("template", "tokens")
    )
    is_template = (
        sum((~token.startswith("<")).cast("int") for token in template)
        >= MIN_WINDOW_WORDS
    )
    return templates.withColumn("start", explode(starts)).select(
        "owner",
        "token_cnt",
        "start",
        F.slice("tokens", col("start") + 1, window_size).alias("words"),
        when(is_template, xxhash64(*template))
        .otherwise(xxhash64(*map(lower, words)))
        .alias("hash"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    variants = explode(array(*_case_variants(), _merge_slot_tokens("text"))).alias(
        "text"
    )
    items = benchmark.select("item_id", variants).distinct()
    variant_key = struct("item_id", xxhash64("text").alias("spelling"))
    windows = _build_windows(
        items.select(variant_key.alias("owner"), "text"), window_size
    )
    return materialize(
        windows.toDF("item", "item_tokens", "item_start", "item_words", "hash"),
        "benchmark-windows",
    )


def _prefilter_windows(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct `windows` whose `hash` is set in a bitmap of `items`. False positives are possible."""
    cell = shiftrightunsigned("hash", 64 - PREFILTER_BITS + 6)
    bit = expr("shiftleft(1L, int(hash & 63))")
    bitmap = items.groupBy(cell.alias("cell")).agg(bit_or(bit).alias("bits"))
    is_hit = (cell == col("cell")) & (col("bits").bitwiseAND(bit) != 0)
    return materialize(
        windows.join(broadcast(bitmap), is_hit).select(*windows.columns).distinct(),
        "sieved-windows",
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> DataFrame:
    item_windows = _build_benchmark_windows(benchmark, window_size)
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    variants = posexplode(
        array_distinct(array("text", _merge_slot_tokens("text")))
    ).alias("reading", "text")
    texts = texts.select("key", variants).select(
        struct("key", "reading").alias("owner"), "text"
    )
    doc_windows = _build_windows(texts, window_size).select(
        "owner.*", "start", "words", "hash"
    )
    return lookup(
        _prefilter_windows(doc_windows, item_windows),
        item_windows,
        "hash",
        "inner",
        spread_by=["key", "start"],
    )


def _find_short_item_leaks(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of leaks for items shorter than a window. The corpus is scanned only for lengths that occur."""
    words = tokenize(lower("text")).alias("words")
    items = benchmark.select(
        "item_id", explode(array(*_case_variants())).alias("text")
    ).select("item_id", words)
    items = items.select(
        "item_id",
        size("words").alias("matched_tokens"),
        xxhash64("words").alias("hash"),
    )
    items = materialize(
        items.where(col("matched_tokens").between(1, window_size - 1)).distinct(),
        "short-items",
    )
    lengths = [
        length for (length,) in items.select("matched_tokens").distinct().collect()
    ]

    def match_phrases(texts: DataFrame, phrase: Column) -> DataFrame:
        phrases = _prefilter_windows(
            texts.select("key", xxhash64(phrase).alias("hash")), items
        )
        matches = lookup(phrases, items, "hash", "inner", spread_by=["key"])
        return matches.select(
            "key", "item_id", "matched_tokens", lit(True).alias("is_verbatim")
        )

    key = document_key().alias("key")
    if any(length < MIN_PHRASE_TOKENS for length in lengths):
        lines = docs.select(key, explode(split("text", r"\R")).alias("text"))
        yield match_phrases(lines.select("key", words), col("words"))
    if lengths := [length for length in lengths if length >= MIN_PHRASE_TOKENS]:
        starts = docs.select(key, words).select("*", posexplode("words"))
        starts = starts.withColumn("length", explode(lit(lengths)))
        yield match_phrases(starts, F.slice("words", col("pos") + 1, col("length")))


def _align_tokens(matches: DataFrame, window_size: int) -> DataFrame:
    """Return one row per alignment and token, with its `kind`, item token (`value`) and document token (`filling`)."""

    def count_tokens_until_next(*partition_cols: str) -> Column:
        """Count a window's tokens before the next window starts, so that overlaps are counted once."""
        spec = Window.partitionBy(
            "key", "reading", "item", "offset", *partition_cols
        ).orderBy("item_start")
        return least(
            lead("item_start").over(spec) - col("item_start"), lit(window_size)
        )

    item_lc, doc_lc = (
        transform(column, lambda word: lower(word))
        for column in ("item_words", "words")
    )
    windows = matches.withColumns(
        {"offset": col("start") - col("item_start"), "is_verbatim": item_lc == doc_lc}
    )
    windows = windows.withColumns(
        {
            "own_tokens": count_tokens_until_next(),
            "own_verbatim": count_tokens_until_next("is_verbatim"),
        }
    )
    item_token = get("item_words", "place")
    doc_token = get("words", "place")
    return windows.withColumn(
        "place", explode(sequence(lit(0), col("own_tokens") - 1))
    ).select(
        "key",
        "reading",
        "item",
        "offset",
        "item_tokens",
        when(col("is_verbatim") & (col("place") == 0), col("own_verbatim"))
        .otherwise(0)
        .alias("verbatim"),
        canonical(item_token).alias("kind"),
        lower(item_token).alias("value"),
        lower(doc_token).alias("filling"),
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document (`key`, `doc_id`) and `benchmark` item (`item_id`, `text`) that leaked into it.

    `matched_tokens` is the maximum covered by one alignment. `is_verbatim` is true if an alignment qualifies without
    slot substitutions. Documents and items with no tokens never match. Duplicate rows are counted once.
    """

    def n_distinct(condition: Column, *columns: Column | str) -> Column:
        return size(collect_set(when(condition, concat_ws(" ", "kind", *columns))))

    is_slot = col("kind").isin(NAME, NUMBER, UNIT)
    is_name = col("kind") == NAME
    # A capitalized word preceding a name is merged into it, so only the last word has to be consistent.
    conflicts = n_distinct(
        is_slot, "value", substring_index("filling", _JOINER, -1)
    ) - n_distinct(is_slot, "value")
    name_collisions = n_distinct(is_name, "value", "filling") - n_distinct(
        is_name, "filling"
    )
    aligned_tokens = _align_tokens(
        _find_matching_windows(docs, benchmark, settings.window), settings.window
    )
    alignments = aligned_tokens.groupBy(
        "key", "reading", "item", "offset", "item_tokens"
    ).agg(
        count("*").alias("matched_tokens"),
        F.sum("verbatim").alias("verbatim_tokens"),
        (
            conflicts + name_collisions
            <= settings.max_conflict_share * count_if(is_slot)
        ).alias("is_consistent"),
    )

    required_tokens = least(
        lit(settings.min_tokens), col("item_tokens") * settings.min_share
    )
    is_verbatim = col("verbatim_tokens") >= required_tokens
    leaks = alignments.where(
        is_verbatim
        | (col("is_consistent") & (col("matched_tokens") >= required_tokens))
    )
    leaks = leaks.select(
        "key", "item.item_id", "matched_tokens", is_verbatim.alias("is_verbatim")
    )
    for short_leaks in _find_short_item_leaks(docs, benchmark, settings.window):
        leaks = leaks.unionByName(short_leaks)
    return leaks.groupBy("key", "key.doc_id", "item_id").agg(
        F.max("matched_tokens").alias("matched_tokens"),
        F.max("is_verbatim").alias("is_verbatim"),
    )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a `contaminated` flag, the leaked item count (`n_items`) and longest match (`matched_tokens`) to `docs`."""
    leaks_by_doc = find_leaks(docs, benchmark, settings).groupBy("key")
    stats = leaks_by_doc.agg(
        lit(True).alias("contaminated"),
        count("*").alias("n_items"),
        F.max("matched_tokens").alias("matched_tokens"),
    )
    return join_attributes(docs, materialize(stats, "leaks")).fillna(
        {"contaminated": False, "n_items": 0, "matched_tokens": 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents that contain a leaked benchmark item."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, settings).select("key").distinct(), "leaks"
    )
    return filter_by_keys(docs, contaminated_keys, "left_anti")
