"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.storage import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node``, ``component`` for every linked node but the smallest of each component.

    ``component`` is the smallest node reachable.  Links are replaced by links
    to the smallest neighbour, from the larger side and from the smaller side
    in turn, until every component is a star.  Each round is one stored table
    and never holds more links than the first.  Repeated links and links of
    a node to itself are harmless; an empty table gives an empty result.
    """
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    pairs = stored(pairs.where("node <> component").distinct(), "links")
    before = None
    while (now := _signature(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("m"))
        larger = (both.join(least, "node").where("component > node")
                  .select(F.col("component").alias("node"), F.least("m", "node").alias("component")).distinct())
        least = larger.groupBy("node").agg(F.min("component").alias("m"))
        smaller = larger.join(least, "node").where("component <> m").select(F.col("component").alias("node"), "m")
        pairs = stored(smaller.union(least).distinct().toDF("node", "component"), "links")
    return pairs


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
