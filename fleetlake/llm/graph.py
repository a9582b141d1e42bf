"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``(a, b)`` links; the root is the smallest id it is linked with.

    Two steps take turns until nothing changes: each id first hands its larger
    neighbours, then its smaller ones, to the smallest id it knows. Every step is
    one aggregation and one join over the links, whatever the size of a group.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = None
    while True:
        edges = stored(_hand_over(_hand_over(edges, larger=True), larger=False), "groups")
        found = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = found


def _hand_over(edges: DataFrame, larger: bool) -> DataFrame:
    """Links from each id's larger (or smaller) neighbours to the smallest id that it knows."""
    seen = edges.union(edges.select("b", "a")) if larger else edges
    known = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = seen.join(known, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))))
        moved = moved.distinct()
    return moved.filter("a != b")
