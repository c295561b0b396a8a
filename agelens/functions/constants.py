"""Literal columns for small fitted values, such as offsets and priors."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: Sequence | Mapping[str, object], ddl: str) -> Column:
    """Build an array or map of type `ddl` as one literal in the query plan, whereas `lit` adds one per element."""
    return from_json(lit(json.dumps(value)), ddl)
