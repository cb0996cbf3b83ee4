"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has an edge.

    ``edges`` has long columns ``a`` and ``b``.  Returns ``node``,
    ``component``.  Edges are rewired by alternating star steps: each node's
    larger neighbours are linked to its smallest neighbour, then its smaller
    ones are.  The number of edges never grows, every step is an aggregation
    and a join on the node, and the steps needed grow with the logarithm of
    the longest path.  Loops, repeated edges and nulls are ignored; an empty
    table gives an empty result.
    """
    links = _directed_down(edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")))
    links = stored(links, "components")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(both, larger=True)
        links = stored(_to_smallest(links, larger=False), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select(F.col("b"), F.col("b"))).distinct()


def _directed_down(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller id."""
    return (
        edges.filter("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of ``a`` to the smallest of them and ``a`` itself.

    With ``larger``, ``edges`` holds both directions and the neighbours above
    ``a`` are moved; otherwise it points down and ``a`` and all of its
    neighbours are.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if larger:
        moved = edges.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = edges.join(least, "a").select("b", "least").union(least.select("a", "least")).toDF("a", "b")
    return _directed_down(moved)
