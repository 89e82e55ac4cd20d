"""Compute connected components of arbitrarily large graphs using only aggregations and joins.

Each iteration is checkpointed to shared storage to truncate the query plan and tolerate executor loss.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import alias_columns, record
from shopwarden.operators.joins import skew_join
from shopwarden.session import stored


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(
            F.array(
                record(node="node", other="other"), record(node="other", other="node")
            )
        )
    )


def _replace_with_parent(
    rows: DataFrame, node_col: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its parent, leaving nodes without a parent unchanged."""
    joined = skew_join(
        rows,
        parents.select(
            F.col("node").alias(node_col), F.col("parent").alias("moved_to")
        ),
        [node_col],
    )
    return joined.withColumn(node_col, F.coalesce("moved_to", node_col)).drop(
        "moved_to"
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a parent: its min-hash neighbour or that neighbour's min-hash neighbour, whichever is lower."""
    hashed_neighbour = record(rank=F.xxhash64(F.lit(seed), "other"), id="other")
    min_neighbours = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(hashed_neighbour).alias("pick"))
    )
    second_hop = min_neighbours.select(alias_columns(other="node", next_pick="pick"))
    candidates = skew_join(
        min_neighbours.withColumn("other", F.col("pick.id")), second_hop, ["other"]
    )
    return candidates.select("node", F.least("pick", "next_pick")["id"].alias("parent"))


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return a `component` label for each `node` linked to another node by the (`node`, `other`) edges.

    The label is one of the component's nodes. Randomised contraction (Bögeholz, Brand and Todor, 2020)
    removes a constant fraction of the nodes per iteration, so even a long chain needs only a logarithmic number
    of progressively smaller iterations. Following two hops at once contracts a star or a clique in one iteration.
    Callers that clean up their intermediate tables can supply their own `checkpoint` function.
    """
    checkpoint = checkpoint or stored
    not_self_loop = F.col("node") != F.col("other")
    edges = checkpoint(edges.select("node", "other").filter(not_self_loop))
    parent_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        parents = checkpoint(_choose_parents(edges, seed=len(parent_mappings)))
        parent_mappings.append(parents)
        contracted = _replace_with_parent(
            _replace_with_parent(edges, "node", parents), "other", parents
        ).filter(not_self_loop)
        canonical_edge = alias_columns(
            node=F.least("node", "other"), other=F.greatest("node", "other")
        )
        edges = checkpoint(contracted.select(canonical_edge).distinct())

    labels = edges.toDF("node", "parent").limit(0)
    for parents in reversed(parent_mappings):
        labels = _replace_with_parent(parents, "parent", labels)
    return labels.withColumnRenamed("parent", "component")
