"""Connected components of a large graph, with DataFrame joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.common import stored


def _state(pairs: DataFrame) -> tuple:
    """A fingerprint of a set of pairs that doesn't depend on their order."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node that has a link.

    ``links`` holds ``a`` and ``b``, both long; direction, repeats and loops don't
    matter, and links with a null end are left out.  A component is named by its
    smallest node.  An empty table gives an empty result.

    Each round joins every node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until every component is a star
    around its smallest node.  That takes a few rounds even for long chains, and
    the number of links never grows.  Smallest neighbours are pre-aggregated in
    each task, so a node with very many links is no hot spot.
    """
    a, b = F.col("a"), F.col("b")
    pairs = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = _state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        pairs = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        ends = F.explode(F.array("u", "v"))
        pairs = pairs.join(least, "u").select(ends.alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        pairs = stored(pairs)
        before, state = state, _state(pairs)
        if state == before:
            break
    members = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
