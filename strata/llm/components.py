"""Connected components of a large graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it reaches.

    ``links`` has two long columns ``a`` and ``b``; loops, repeated links and
    either direction are fine, links with a null are ignored.  Returns
    ``node`` and ``component``, without the nodes that have no links.

    Every round first ties all larger neighbours of a node to its smallest
    one, then all smaller neighbours, as long as links change.  No node's
    neighbours are ever gathered; only their minimum is, which combines before
    the shuffle.  The links stay as many or get fewer, and the number of rounds
    grows with the logarithm of the longest chain.  Each round is cut off by a
    checkpoint in the shared folder.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = materialize(links.where("a <> b").select(low.alias("a"), high.alias("b")).distinct())
    state = _state(links)
    while state[0]:
        links = materialize(_tie(_tie(links, larger=True), larger=False))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select("a", "a").distinct()
    )


def _tie(links: DataFrame, larger: bool) -> DataFrame:
    """Replace links by ones to the smallest node around: for all larger neighbours, or the smaller ones."""
    if larger:
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    else:
        ends = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    lowest = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
    tied = ends.join(lowest, "node")
    if larger:
        tied = tied.where("other > node").select(F.col("lowest").alias("a"), F.col("other").alias("b"))
    else:
        tied = tied.select(F.col("lowest").alias("a"), F.col("other").alias("b")).union(lowest.select("lowest", "node"))
    return tied.where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    """Number and digest of the links: equal for equal links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
