"""Connected components of a graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus.session import stored_step


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has ``id``, a whole number; ``edges`` has ``src`` and ``dst``.
    Labels are ids themselves, so each vertex points to a smaller one of its
    component. In each round a vertex looks two steps ahead, takes the smallest
    id that it or a neighbour sees there, and passes it on to the vertex that it
    pointed to. Whole groups thus join at once, and long chains need few rounds.
    The rounds end when one changes nothing. With ``max_rounds``, a graph that
    needs more raises an error instead of returning unfinished labels. Labels are
    written to the session's checkpoint folder every round, so the plan stays one
    round deep and a lost executor recomputes at most one round.
    """
    both = stored_step(edges.select("src", "dst")
                       .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                       .distinct(), "edges")
    labels = stored_step(vertices.select("id", F.col("id").alias("component")).distinct(), "labels")

    def total(labels):
        return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]

    rounds, before = 0, total(labels)
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components were not settled after {max_rounds} rounds")
        rounds += 1
        ahead = labels.select(F.col("id").alias("component"), F.col("component").alias("lowest"))
        seen = labels.join(ahead, "component").select("id", "component", "lowest")
        offered = (both.join(seen.select(F.col("id").alias("src"), "lowest"), "src")
                   .select(F.col("dst").alias("id"), F.col("dst").alias("component"), "lowest"))
        # A vertex points to a smaller id or to itself, so the smaller value is where it points.
        lowest = (seen.unionByName(offered).groupBy("id")
                  .agg(F.min("component").alias("component"), F.min("lowest").alias("lowest")))
        labels = stored_step(lowest.select(F.explode(F.array("id", "component")).alias("id"), "lowest")
                             .groupBy("id").agg(F.min("lowest").alias("component")), "labels")
        # Labels only ever get smaller, so an equal sum means that none changed.
        after = total(labels)
        if after == before:
            return labels
        before = after
