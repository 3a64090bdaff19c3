"""Connected components of a large graph as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import saved


def _to_smallest(edges: DataFrame, include_self: bool) -> DataFrame:
    """Point every neighbour ``b`` of ``a`` at the smallest id among ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.unionByName(least.withColumnRenamed("least", "b")) if include_self else moved).where("a > b")


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the links ``a``, ``b``; a component's name is its smallest id.

    Alternates two steps until nothing changes: every larger neighbour is linked
    to the smallest one around it, then every id's smaller neighbours are.  Each
    step keeps the components and makes the graph flatter, so the number of
    steps grows with the logarithm of the longest path, and a hub's links are
    only ever aggregated, never gathered in one row.
    """
    current = saved(edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a > b").distinct(), "links")
    mark = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            break
        mark = state
        both = current.unionByName(current.selectExpr("b AS a", "a AS b"))
        large = _to_smallest(both, include_self=False).distinct()
        current = saved(_to_smallest(large, include_self=True).distinct(), "links")
    members = current.selectExpr("a AS id", "b AS component")
    return members.unionByName(current.selectExpr("b AS id", "b AS component").distinct())
