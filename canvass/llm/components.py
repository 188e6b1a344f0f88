"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.plans.workspace import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The component of every node that has a link: id, component_id (the smallest id reachable).

    ``links`` has columns a and b in any order; links of a node to itself and repeats are
    ignored.  Two steps alternate: every node hands its larger neighbours to its smallest
    one, then its smaller ones.  Edges so turn into stars around each component's smallest
    node, in a number of rounds that grows with the logarithm of the component's size.  Each
    round's edges are stored in ``folder``, a new one, so a lost executor costs one round.
    """
    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct()
    edges = written(pairs, f"{folder}/edges-0")
    state, round_number = _state(edges), 0
    while True:
        round_number += 1
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        # Stored, so that the join reads two plain tables and Spark may split a node with many neighbours.
        smallest = written(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("smallest")), f"{folder}/smallest-{round_number}")
        larger = both.filter("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct()
        larger = written(larger, f"{folder}/larger-{round_number}")
        least = larger.groupBy("high").agg(F.min("low").alias("smallest"))
        moved = larger.join(least, "high").select(F.explode(F.array(F.col("high"), F.col("low"))).alias("high"), F.col("smallest").alias("low"))
        edges = written(moved.filter("high > low").distinct(), f"{folder}/edges-{round_number}")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id")).unionByName(edges.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct())
