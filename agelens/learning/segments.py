"""User segmentation by k-means clustering on the category distribution of installed apps."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from agelens.concurrency import map_concurrently
from agelens.functions.constants import typed_literal
from agelens.functions.numbers import squared_distance
from agelens.operators.catalogue import Catalogue
from agelens.operators.installs import count_installed_categories
from agelens.operators.small_tables import create_small_table
from agelens.workspace import materialize

log = logging.getLogger(__name__)

SEGMENT_CNT = 8
# k-means only finds a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1030, 1031, 1032)
MAX_ITERATIONS = 50
TOLERANCE = 5e-4


def _with_distances(assignments: DataFrame) -> tuple[DataFrame, set[int]]:
    """Add each row's `squared_distance` from its segment centroid. Also return the ids of non-empty segments."""
    centroids = dict(
        assignments.groupBy("segment")
        .agg(vector_to_array(Summarizer.mean(col("features"))))
        .collect()
    )
    by_segment = typed_literal(
        [centroids.get(i) for i in range(max(centroids) + 1)], "array<array<double>>"
    )
    centroid = by_segment[col("segment")]
    return assignments.withColumn(
        "squared_distance", squared_distance("mix", centroid)
    ), set(centroids)


def segment_users(
    installed: DataFrame, catalogue: Catalogue, segment_cnt: int = SEGMENT_CNT
) -> DataFrame:
    """Return the segment and squared distance from its centroid for each user with a categorized app."""
    counts = count_installed_categories(installed, catalogue).where(
        "app_cnt > uncatalogued_cnt"
    )
    vectors = counts.select("uid", array_to_vector("category_counts").alias("counts"))
    normalized = Normalizer(p=1, inputCol="counts", outputCol="features").transform(
        vectors
    )
    users = materialize(normalized.drop("counts"), "category-mixes").withColumn(
        "mix", vector_to_array("features")
    )
    if users.isEmpty():
        return create_small_table(
            users.sparkSession, [], "uid long, segment int, squared_distance double"
        )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segment_cnt, maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=seed
        ).fit(users)

    best_model = min(
        map_concurrently(users.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter == MAX_ITERATIONS:
        log.warning("The segments have not settled in %d iterations", MAX_ITERATIONS)
    assignments, non_empty_segments = _with_distances(
        best_model.setPredictionCol("segment").transform(users)
    )

    # With very few distinct points, k-means can leave a segment empty. Assign it the point farthest from its centroid.
    for segment in sorted(set(range(segment_cnt)) - non_empty_segments):
        outlier = assignments.orderBy(desc("squared_distance"), "uid").first()
        if outlier.squared_distance < 1e-24:
            break
        label = when(
            col("mix") == typed_literal(outlier.mix, "array<double>"), segment
        ).otherwise(col("segment"))
        assignments, _ = _with_distances(assignments.withColumn("segment", label))
    return assignments.select("uid", "segment", "squared_distance")
