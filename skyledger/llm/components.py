"""Connected components of an edge table, by alternating star contractions.

Each round relinks every node to the smallest neighbour it knows of: first
its larger neighbours, then its smaller ones.  Chains halve, so even long ones
end after few rounds.  A node with very many neighbours costs no task more
than its share, for both steps are hash aggregations and joins on the node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), the root being its component's smallest node.

    Self links and repeated edges do no harm; without edges the result is empty.
    """
    links = stored(_downward(edges), "components")
    state = _summary(links)
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        after = _summary(links)
        if after == state:
            break
        state = after
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Every edge once, from its larger to its smaller node."""
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    joined = links.join(lowest, links["b"] == lowest["node"], "left")
    return joined.select("a", F.coalesce("low", "b").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    joined = links.join(lowest, links["a"] == lowest["node"])
    return _downward(
        joined.select("b", F.col("low").alias("a")).unionByName(lowest.select(F.col("node").alias("b"), F.col("low").alias("a")))
    )


def _summary(links: DataFrame) -> tuple:
    """Changes whenever a round changes the links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
