"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklog.session import cut_lineage

# Steps that one plan follows back; beyond them, what was found so far is written down.
PLAN_STEPS = 3


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); component is its smallest id.

    Each round every node joins the neighbour, or itself, that comes first in a fresh hash
    order, and links are rewritten between the nodes joined.  That at least halves the nodes
    on average, whatever the shape of the graph.  A node with many links is only ever the key
    of a pre-combined minimum or of a join whose other side holds it once.
    """
    links = cut_lineage(links.where("a != b").select("a", "b").distinct())
    steps = []
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), F.col(c)), F.col(c).alias("id"))
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        step = cut_lineage(both.groupBy("a").agg(F.min(order("b")).alias("best"))
                           .select(F.col("a").alias("id"), F.least("best", order("a"))["id"].alias("up")))
        steps.append(step)
        links = cut_lineage(links.join(step.selectExpr("id AS a", "up AS ua"), "a")
                            .join(step.selectExpr("id AS b", "up AS ub"), "b")
                            .where("ua != ub").selectExpr("ua AS a", "ub AS b").distinct())
    if not steps:
        return links.selectExpr("a AS id", "b AS component")
    top = steps[-1]
    for number, step in enumerate(reversed(steps[:-1]), 1):
        top = (step.join(top.selectExpr("id AS up", "up AS root"), "up", "left")
               .select("id", F.coalesce("root", "up").alias("up")))
        if number % PLAN_STEPS == 0:
            top = cut_lineage(top)
    top = cut_lineage(top)
    least = top.groupBy("up").agg(F.min(F.least("id", "up")).alias("component"))
    return top.join(least, "up").select("id", "component")
