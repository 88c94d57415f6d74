"""Connected components: in-memory union-find for small graphs, and Spark for graphs of any size."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.operators.joins import lookup_join
from seatcast.session import materialize

# Reusing a node ordering for a few steps contracts star subgraphs; switching to a new one breaks up
# long sorted chains.
_STEPS_PER_ORDERING = 3


class UnionFind:
    """Disjoint sets over ``range(size)``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        parents = self._parents
        while not np.array_equal(
            grandparents := parents[parents[nodes]], parents[nodes]
        ):
            parents[nodes] = grandparents
        return grandparents

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        while len(src):
            src, dst = np.split(self.roots(np.concatenate([src, dst])), 2)
            roots_differ = src != dst
            src, dst = src[roots_differ], dst[roots_differ]
            np.minimum.at(self._parents, np.maximum(src, dst), np.minimum(src, dst))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` using ``mapping``, leaving unmapped ids unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "new_name"), [column])
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)


def _node_sort_key(column: str, seed: int) -> Column:
    """Return a struct that orders nodes by a seeded hash, or by node id when ``seed`` is 0."""
    priority = F.xxhash64(F.lit(seed), column) if seed else F.col(column)
    return F.struct(priority.alias("place"), F.col(column).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``one``, ``other``) edge list with its ``component``.

    A component is identified by one of its nodes. Each step contracts every node into the minimum
    of itself and its neighbours under a pseudo-random ordering, which shrinks the graph
    geometrically. Only aggregations and joins that Spark can split are used, so there is no limit
    on component size.
    """
    edges = materialize(edges.select("one", "other"))
    mappings = []
    for step in itertools.count():
        if edges.isEmpty():
            break
        min_endpoint = F.least(
            *(
                _node_sort_key(column, step // _STEPS_PER_ORDERING)
                for column in edges.columns
            )
        )
        candidates = edges.select(
            F.expr("explode(array(one, other)) AS node"), min_endpoint.alias("first")
        )
        mapping = materialize(
            candidates.groupBy("node").agg(F.min("first")["id"].alias("component"))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "one", mapping), "other", mapping
        ).filter("one != other")
        undirected = contracted.selectExpr(
            "least(one, other) one", "greatest(one, other) other"
        )
        edges = materialize(undirected.distinct())
        mappings.append(mapping)
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components
