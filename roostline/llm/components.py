"""Connected components of a graph of any size, with joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostline.llm.scratch import stored

# With more links than this, a round joins by sorting. Spark judges written tables by their compressed files,
# which may hold a link in 2 bytes, and would gather some forty times as much on the driver to broadcast them.
BROADCAST_LINKS = 100_000


def _shape(links: DataFrame) -> tuple:
    """A count and checksum by which two rounds' links can be told apart."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def _to_lowest(links: DataFrame, count: int) -> DataFrame:
    """Tie every node's neighbours above it, and then all below it, to the lowest node seen from it.

    The lowest neighbours are written before they are joined, so that Spark can
    split the links of a node that very many others are tied to. ``count`` is
    the number of links.
    """

    def side(df: DataFrame) -> DataFrame:
        return df.hint("merge") if count > BROADCAST_LINKS else df

    both = links.unionAll(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = stored(both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("lowest")), "components")
    above = both.where("low > node").join(side(lowest), "node").select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct()
    lowest = above.groupBy("node").agg(F.min("low").alias("lowest"))  # by now a node has few links to lower ones
    below = above.join(side(lowest), "node").where("low > lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    return below.unionAll(lowest.select("node", F.col("lowest").alias("low"))).distinct()


def connected_components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Return (node, component) for every node of ``edges``; a component is named by its lowest node.

    Rows with a null end are ignored, a node tied only to itself is its own
    component, and repeated or reversed edges change nothing. Each round ends
    in a written table; the number of rounds grows with the logarithm of the
    longest path. No node's neighbours are ever gathered in one place.
    """
    ends = edges.select(F.col(one).alias("node"), F.col(other).alias("low")).dropna()
    links = stored(ends.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")).distinct(), "components")
    alone = links.where("node = low")
    links, seen = links.where("node > low"), None
    while (shape := _shape(links)) != seen:
        links, seen = stored(_to_lowest(links, shape[0]), "components"), shape
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component"))
    members = links.select("node", F.col("low").alias("component"))
    return members.unionAll(roots).unionAll(alone.select("node", F.col("low").alias("component"))).groupBy("node").agg(F.min("component").alias("component"))
