"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.llm.storage import materialise


def component_labels(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach: columns ``node`` and ``label`` (long).

    Alternates two rewrites until nothing changes: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller
    neighbours are. Each keeps the components as they are and the number of
    links at most the same, and paths shrink to stars in a number of rounds
    that grows with the logarithm of their length. Links live in the shared
    checkpoint folder between rounds; only their count and a checksum reach
    the driver. Nodes without a link are absent from the result.
    """
    pairs = links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v")) \
        .where("u <> v").distinct()
    current = materialise(pairs)
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("label")) \
                .union(current.select("v", "v").distinct())
        before = state
        both = current.union(current.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v") \
            .union(lowest).distinct()
        current = materialise(small)
