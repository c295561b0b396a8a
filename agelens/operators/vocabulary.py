"""Label encoding for categorical columns: fitted once, then applied to any cohort."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from agelens.functions.text import to_category_string
from agelens.operators.joins import HotKeys, lookup, materialize_unless_small
from agelens.operators.numbering import with_row_number

UNSEEN_CODE = 0


def cast_to_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to the string representation used for encoding."""
    schema = df.schema
    return df.withColumns(
        {name: to_category_string(name, schema[name].dataType) for name in columns}
    )


class Vocabulary:
    """A mapping from each column's distinct string values to codes, numbered from 1 in code point order.

    The entries are kept in a DataFrame of (column_name, value_text, code, row_cnt) and applied with joins, because
    the cardinality of free-text columns such as the phone model grows with the number of users.
    """

    def __init__(self, entries: DataFrame, columns: Sequence[str]):
        self.entries = entries
        self.columns = tuple(columns)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        counts = (
            cast_to_strings(df.select(*columns), columns)
            .unpivot([], list(columns), "column_name", "value_text")
            .groupBy("column_name", "value_text")
            .agg(count("*").alias("row_cnt"))
        )
        numbered = with_row_number(counts, ["value_text"], "code", within="column_name")
        return cls(
            numbered.select(
                "column_name", "value_text", col("code").cast("int"), "row_cnt"
            ),
            columns,
        )

    @cached_property
    def _by_column(self) -> dict[str, DataFrame]:
        # Check the size per column, so that one large vocabulary does not prevent broadcasting the small ones.
        return {
            name: materialize_unless_small(
                self.entries.where(col("column_name") == name).select(
                    "value_text", "code"
                ),
                "vocabulary",
            )
            for name in self.columns
        }

    def codes_of(self, value: str) -> dict[str, int]:
        """Return the code for `value` in each column, defaulting to `UNSEEN_CODE`."""
        matches = self.entries.where(col("value_text") == value).collect()
        return dict.fromkeys(self.columns, UNSEEN_CODE) | {
            row.column_name: row.code for row in matches
        }

    def _translate(self, df: DataFrame, source_col: str, target_col: str) -> DataFrame:
        joined = df
        for name, entries in self._by_column.items():
            mapping = entries.select(
                col(source_col).alias(name), col(target_col).alias(f"_new_{name}")
            )
            joined = lookup(joined, mapping, name, hot=HotKeys(df, name))
        return joined.select(
            *[
                col(f"_new_{name}").alias(name) if name in self.columns else name
                for name in df.columns
            ]
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace categorical values with their codes. Values not seen during fitting map to `UNSEEN_CODE`."""
        encoded = self._translate(
            cast_to_strings(df, self.columns), "value_text", "code"
        )
        return encoded.fillna(UNSEEN_CODE, self.columns)

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace codes with their string values. `UNSEEN_CODE` maps to null."""
        return self._translate(df, "code", "value_text")
