"""Distributed connected components over an edge list with columns ``(a, b)``."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from hopscope.operators.skew import with_join_hint
from hopscope.session import materialize, materialize_as_parquet

# Merging into the lowest-ID neighbour collapses stars and cliques immediately but barely shrinks
# a sorted chain, so later passes order by hash instead.
_ORDERED_PASSES = 3


def with_component(nodes: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each node in ``column``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash until no edges remain. Each pass removes a constant fraction of
    the nodes on average, so even a long chain takes O(log n) passes. Neighbours are aggregated
    rather than collected into a list, so high-degree nodes add no extra cost.
    """
    edges = edges.filter("a != b")
    nodes = nodes.withColumn("component", F.col(column))
    for seed in count():
        priority = "0" if seed < _ORDERED_PASSES else f"xxhash64({seed}, {{}})"
        endpoints = ", ".join(
            f"struct({priority.format(col)} as draw, {col} as node)" for col in "ab"
        )
        merges = materialize(
            both_ways(edges)
            .groupBy(F.col("a").alias("merged"))
            .agg(expr(f"min(least({endpoints})).node as merged_into"))
            .filter("merged != merged_into")
        )
        merges = with_join_hint(merges, merges.count())
        nodes = _apply_merges(nodes, "component", merges)
        edges = materialize_as_parquet(
            _apply_merges(_apply_merges(edges, "a", merges), "b", merges)
            .filter("a != b")
            .selectExpr("least(a, b) as a", "greatest(a, b) as b")
            .distinct()
        )
        if edges.isEmpty():
            return nodes


def both_ways(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("stack(2, a, b, b, a) as (a, b)")


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("merged", column), column, "left")
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )
