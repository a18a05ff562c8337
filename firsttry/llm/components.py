"""Distributed connected components."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from firsttry.operators.lookups import Lookup, join_lookups
from firsttry.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which flatten even a
    long chain in a logarithmic number of steps. Each step is materialized, and its join handles
    skew from high-degree nodes. ``edges`` must have non-null node columns ``a`` and ``b``.
    """
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    for step in cycle((_large_star, _small_star)):
        nodes = Lookup.measure(_find_parents(edges), ["node"])
        if nodes.table.filter("NOT settled").isEmpty():
            return nodes.table.filter("parent IS NOT NULL").selectExpr(
                "node", "parent AS root"
            )
        edges = materialize(step(edges, nodes).distinct())


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's smallest lower neighbour and whether the node is a star centre or leaf."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
    return endpoints.groupBy("node").agg(
        F.min("lower").alias("parent"),
        expr("min(lower) <=> max(lower) AND count(lower) IN (0, count(*)) AS settled"),
    )


def _large_star(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Replace the lower endpoint of each edge with its parent, if it has one."""
    joined = join_lookups(edges.withColumnRenamed("low", "node"), [nodes])
    return joined.selectExpr("high", "nvl(parent, node) AS low")


def _small_star(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    joined = join_lookups(edges.withColumnRenamed("high", "node"), [nodes])
    return joined.selectExpr("if(low = parent, node, low) AS high", "parent AS low")
