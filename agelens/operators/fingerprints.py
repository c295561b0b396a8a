"""Deterministic hashes for identifying data that an earlier run has already processed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64


def short_hash(*parts: str) -> str:
    """Return a truncated SHA-256 digest of `parts` for use as a directory name or batch ID."""
    return hashlib.sha256("\0".join(parts).encode()).hexdigest()[:24]


def compute_fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and file layout."""
    # xxhash64 skips nulls, so each column's null flag is hashed as well.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    row_cnt, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{row_cnt}-rows-{int(hash_sum or 0) % 2**64:016x}"
