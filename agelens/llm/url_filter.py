"""URL filtering by host and path rules, falling back to a weighted vocabulary when no rule matches.

An Aho-Corasick automaton finds all vocabulary terms in one pass over the decoded, lowercased URL. A match counts
only if it has no adjacent letter, so "sex" does not match "essex", but "casino" matches "casino777". A single strict
term blocks a URL. Soft terms also have benign uses, so they must reach a minimum distinct count and total weight.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
    when,
)

from agelens.functions.constants import typed_literal
from agelens.operators.joins import unique_column_name

ALLOW, BLOCK = "allow", "block"

# Keywords for adult, gambling, piracy and drug-selling sites: strict terms and weighted soft terms.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "hentai",
    "keygen",
    "onlinecasino",
    "porn",
    "porno",
    "sexcam",
    "warez",
    "xxx",
)
SOFT_TERMS = {
    **dict.fromkeys(
        ("erotic", "escort", "escorts", "fetish", "nsfw", "nude", "nudes", "sex"), 1.0
    ),
    **dict.fromkeys(("adult", "babes", "cams", "dating", "naked", "sexy"), 0.5),
    **dict.fromkeys(
        ("betting", "blackjack", "casino", "gambling", "jackpot", "poker", "roulette"),
        1.0,
    ),
    **dict.fromkeys(("bet", "bonus", "odds", "slots", "spins"), 0.5),
    **dict.fromkeys(("cracked", "nulled", "torrent", "torrents"), 1.0),
    **dict.fromkeys(("crack", "serials"), 0.5),
    **dict.fromkeys(("cialis", "steroids", "viagra"), 1.0),
    **dict.fromkeys(("cheap", "pills"), 0.5),
}

_HITS_TYPE = pa.struct(
    [
        ("strict_hits", pa.int32()),
        ("soft_terms", pa.int32()),
        ("soft_weight", pa.float64()),
    ]
)


class Rule(NamedTuple):
    """Allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5

    def _automaton(self) -> ahocorasick.Automaton:
        """Build an automaton that yields `(term, weight)` for each match. The weight is None for strict terms."""
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton

    def hits(self, url: Column | str) -> Column:
        """Return a struct with the strict match count and the count and total weight of distinct soft terms."""

        def count_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = self._automaton()
            for urls in batches:
                yield pa.array(
                    [
                        _count_term_hits(url or "", automaton)
                        for url in urls.to_pylist()
                    ],
                    _HITS_TYPE,
                )

        hits_udf = arrow_udf(
            count_hits, "strict_hits int, soft_terms int, soft_weight double"
        )
        return hits_udf(make_valid_utf8(url))

    def rejects(self, hits: Column) -> Column:
        meets_soft_thresholds = (hits["soft_terms"] >= self.min_soft_terms) & (
            hits["soft_weight"] >= self.min_soft_weight
        )
        return (hits["strict_hits"] > 0) | meets_soft_thresholds


def _count_term_hits(
    url: str, automaton: ahocorasick.Automaton
) -> tuple[int, int, float]:
    text = f" {unquote(url).lower()} "
    matches = [
        (term, weight)
        for end_index, (term, weight) in (
            automaton.iter(text) if len(automaton) else ()
        )
        if not text[end_index - len(term)].isalpha()
        and not text[end_index + 1].isalpha()
    ]
    soft_weights = {term: weight for term, weight in matches if weight is not None}
    return (
        sum(weight is None for _, weight in matches),
        len(soft_weights),
        sum(soft_weights.values()),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule matching the `host` and `path` columns. Ties prefer the longer host, then `BLOCK`."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule allows or blocks, but found {sorted(invalid_verdicts)}"
        )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    entries = [rule._asdict() | {"host": rule.host.lower()} for rule in sorted_rules]

    def matches_url(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return in_domain & col("path").startswith(rule["path"])

    return get(
        F.filter(
            typed_literal(
                entries, "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_url,
        ),
        0,
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Add the `host`, `path`, matching `rule`, `verdict` and term hit statistics for each `url` in `pages`.

    The host runs from the first "://" to the next "/", "?" or "#", with ASCII letters lowercased; the path continues
    to "?" or "#". Both are empty if the URL is null or lacks "://", in which case only the vocabulary applies. Rows
    are classified independently, so no shuffle is needed.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    rule_col = unique_column_name("rule", pages)
    hits_col = unique_column_name("hits", pages)
    rule, hits = col(rule_col), col(hits_col)
    return (
        pages.withColumns(
            {
                "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
                "path": path,
            }
        )
        .withColumns(
            {rule_col: _longest_matching_rule(rules), hits_col: vocabulary.hits("url")}
        )
        .withColumn("rule", concat(rule["host"], rule["path"]))
        .withColumn(
            "verdict",
            coalesce(
                rule["verdict"], when(vocabulary.rejects(hits), BLOCK).otherwise(ALLOW)
            ),
        )
        .withColumns({name: hits[name] for name in _HITS_TYPE.names})
        .drop(rule_col, hits_col)
    )
