"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from agelens.operators.joins import HotKeys, lookup
from agelens.workspace import materialize_narrow


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    edge_pair = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    return edges.where("node != other").select(inline(edge_pair)).distinct()


def _elect_leaders(
    edges: DataFrame, edge_cnt: int, seed: int
) -> tuple[DataFrame, HotKeys]:
    """Set each node's `component` to the minimum-rank node within two hops. Also return high-degree hot keys."""

    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    nodes = edges.groupBy("node").agg(
        min_by("other", rank("other")).alias("other"), count("*").alias("degree")
    )
    local_min = (
        when(rank("node") < rank("other"), col("node"))
        .otherwise(col("other"))
        .alias("near")
    )
    nodes = materialize_narrow(
        nodes.select(col("node").alias("other"), local_min, "degree"),
        "neighbours",
        edge_cnt,
    )
    hot_keys = HotKeys(nodes, "other", "degree")
    paths = lookup(
        edges, nodes.drop("degree"), "other", "inner", hot_keys, spread_by=["node"]
    )
    leaders = paths.groupBy("node").agg(min_by("near", rank("near")).alias("component"))
    return materialize_narrow(leaders, "leaders", edge_cnt), hot_keys


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with a representative node of its `component`.

    `edges` has the long columns `node` and `other`. Each iteration assigns pseudorandom ranks and merges every node
    into the minimum-rank node within two hops. This contracts a star in one pass and removes a constant fraction of
    the nodes of any graph, so even a path graph converges in O(log n) iterations. Each iteration is materialized to
    shared storage, in fewer files as the graph shrinks.
    """
    edges = materialize_narrow(_symmetrize_edges(edges), "edges", 2 * edges.count())
    merges = []
    while edge_cnt := edges.count():
        leaders, hot_keys = _elect_leaders(edges, edge_cnt, seed=len(merges))
        for side in ("node", "other"):
            edges = lookup(
                edges,
                leaders.toDF(side, f"new_{side}"),
                side,
                "inner",
                hot_keys,
                spread_by=["node", "other"],
            )
        edges = (
            edges.select("new_node", "new_other")
            .toDF("node", "other")
            .where("node != other")
            .distinct()
        )
        edges = materialize_narrow(edges, "edges", edge_cnt)
        merges.append((leaders, edge_cnt))

    # Propagate labels from the smallest graph back to the largest, so each iteration's nodes are joined only once.
    components = merges.pop()[0] if merges else edges.toDF("node", "component")
    for leaders, edge_cnt in reversed(merges):
        resolved = lookup(
            leaders,
            components.toDF("component", "final"),
            "component",
            spread_by=["node"],
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
        components = materialize_narrow(components, "components", edge_cnt)
    return components
