"""App catalogue: category lookups and integer encoding of category names."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count, get, lit, nullif

from agelens.functions.constants import typed_literal
from agelens.operators.joins import HotKeys, lookup
from agelens.operators.numbering import with_row_number

# Default for apps without a category. Existing consumers depend on this misspelling.
UNKNOWN_CATEGORY = "unknow"

# Maximum number of category names to inline as a literal in query plans. Larger sets use a join.
MAX_INLINE_CATEGORIES = 1_000


class Catalogue:
    """Views over `app_info`, where an app may have multiple categories, duplicate rows or no category.

    A category's code is its zero-based index among the distinct names, sorted by code point.
    """

    def __init__(self, app_info: DataFrame):
        self.rows = app_info
        self._categorized = app_info.where("category IS NOT NULL")

    @cached_property
    def _inline_names(self) -> list[str] | None:
        rows = (
            self._categorized.select("category")
            .distinct()
            .orderBy("category")
            .take(MAX_INLINE_CATEGORIES + 1)
        )
        return (
            [row.category for row in rows]
            if len(rows) <= MAX_INLINE_CATEGORIES
            else None
        )

    @cached_property
    def _numbered_names(self) -> DataFrame:
        numbered = with_row_number(
            self._categorized.select("category").distinct(),
            ["category"],
            "code",
            start=0,
        )
        return numbered.selectExpr("category", "int(code) AS category_code")

    @cached_property
    def category_cnt(self) -> int:
        return (
            self._numbered_names.count()
            if self._inline_names is None
            else len(self._inline_names)
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add `category_code` by encoding `category`. Nulls and names missing from the catalogue map to null."""
        if self._inline_names is None:
            return lookup(df, self._numbered_names, "category")
        position = array_position(
            typed_literal(self._inline_names, "array<string>"), col("category")
        )
        return df.withColumn(
            "category_code", (nullif(position, lit(0)) - 1).cast("int")
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add `category` by decoding `category_code`."""
        if self._inline_names is None:
            return lookup(df, self._numbered_names, "category_code")
        return df.withColumn(
            "category",
            get(typed_literal(self._inline_names, "array<string>"), "category_code"),
        )

    def vocabulary_entries(self) -> DataFrame:
        """Return each category's code and catalogue row count in the vocabulary schema."""
        return self.with_codes(
            self._categorized.groupBy("category").count()
        ).selectExpr(
            "'category' AS column_name",
            "category AS value_text",
            "category_code AS code",
            "count AS row_cnt",
        )

    def listings(self) -> DataFrame:
        """Count listings per app and category code, flagging each app's lowest category as primary."""
        is_primary = col("category") == F.min("category").over(
            Window.partitionBy("appid")
        )
        listing_counts = self._categorized.groupBy("appid", "category").agg(
            count("*").alias("listing_cnt")
        )
        return self.with_codes(
            listing_counts.withColumn("is_primary", is_primary)
        ).drop("category")

    def with_primary_category(self, apps: DataFrame) -> DataFrame:
        """Add each app's lowest category as `category` (nullable) and `app_cate` (defaults to `UNKNOWN_CATEGORY`)."""
        primary_categories = self._categorized.groupBy("appid").agg(
            F.min("category").alias("category")
        )
        return apps.join(primary_categories, "appid", "left").withColumn(
            "app_cate", coalesce("category", lit(UNKNOWN_CATEGORY))
        )

    def once_per_category(
        self, df: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Join each row to its app's distinct categories, using `UNKNOWN_CATEGORY` for unmatched rows."""
        joined = lookup(df, self._categorized.distinct(), "appid", hot=hot_keys)
        return joined.fillna(UNKNOWN_CATEGORY, ["category"])
