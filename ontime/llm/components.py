"""Connected components of a large graph, by contracting its links towards the smallest nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.tables import stored


def _hooked(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    With ``larger_only`` that goes for the neighbours above the node, else for those below it
    and for the node itself.  The minimum is combined before the shuffle and joined back, so a
    node with very many links needs no task of its own.
    """
    if larger_only:
        ends = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = ends.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        lowest = lowest.select("node", F.least("node", "least").alias("least"))
        # every link (high, low) is seen from its low end: high moves to the least neighbour of low
        moved = links.join(lowest, links["low"] == lowest["node"]).select("high", F.col("least").alias("low"))
    else:
        lowest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        joined = links.join(lowest, links["high"] == lowest["node"])
        moved = joined.select(F.explode(F.array(
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
            F.struct("high", F.col("least").alias("low")))).alias("link")).select("link.*")
    return moved.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link to a smaller one.

    ``links`` has two integer columns ``high`` and ``low`` with ``high > low``; direction has no
    meaning.  Steps alternate until nothing changes, which takes a number of rounds that grows
    with the logarithm of the longest chain.  No links give an empty table.
    """
    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    links = stored(links.where("high > low").select("high", "low").distinct(), "links")
    before = state(links)
    while before[0]:
        links = stored(_hooked(_hooked(links, True), False), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
