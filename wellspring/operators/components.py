"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.sources.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links(a, b)`` can reach.

    Each round first links every node's larger neighbours to its smallest
    one, then its smaller neighbours, until only stars around the smallest
    nodes remain. That takes a few rounds even for long chains. Rows are
    joined to their node's minimum, never gathered, so a node may have any
    number of links. Returns ``node`` and ``component``; nodes without a link
    to another are left out, and so are links with a null end.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before = written(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a > b").distinct()
        links = written(small, "links")
