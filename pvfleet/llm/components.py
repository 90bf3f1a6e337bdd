"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvfleet.session import run_folder, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``a, b`` in, ``node, component`` out.

    Large-star and small-star steps in turn (Kiveris et al., 2014): each node's
    larger, then its smaller neighbours are linked to the smallest one around it,
    until every component is a star.  That takes a number of rounds that grows
    with the logarithm of the longest path.  Each round is written, so a lost
    executor costs one round, and only a count and a checksum reach the driver.
    Nodes without links aren't in the result; an empty table gives an empty one.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    seen, step = None, 0
    while True:
        edges = write_table(pairs, f"{folder}/{step}")
        sums = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if tuple(sums) == seen or not sums[0]:
            return (edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
                    .union(edges.select("u", "u")).distinct())
        seen, step = tuple(sums), step + 1
        both = edges.select("v", "u").union(edges.select(F.col("u"), F.col("v")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = (both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .where("v <> u").distinct())
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v")
        pairs = (small.where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .union(least.select("v", F.col("m").alias("u"))).distinct())
