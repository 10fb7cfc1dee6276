"""Spots that a user keeps returning to although no known place covers them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.time import day_of
from wellspring.operators.components import connected_components
from wellspring.sources.scratch import written

#: Cells for each degree, about 110 m of latitude.
CELLS_PER_DEGREE = 1000
#: Days with pings that make a cell a frequent one.
MIN_DAYS = 3


def new_place_candidates(pings: DataFrame, min_days: int = MIN_DAYS, owner: str = "user") -> DataFrame:
    """Rectangles around frequent cells outside every point of interest.

    ``pings`` carry ``point_of_interest``, the names of the places around them.
    A cell is frequent if its owner's pings fall in it on ``min_days`` different
    UTC days. Frequent cells that touch, by an edge or a corner, make one
    candidate, however long the chain. Returns ``owner``, the bounds, and how
    many ``cells``, ``pings`` and ``days`` there are.
    """
    outside = pings.where((F.size("point_of_interest") == 0) & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("timestamp").isNotNull())
    cell = lambda degrees: F.floor(F.col(degrees) * F.lit(float(CELLS_PER_DEGREE))).cast("bigint")
    days = outside.groupBy(F.col(owner).alias("owner"), cell("lat").alias("y"), cell("lon").alias("x"), day_of("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("pings"))
    days = written(days, "visited-cells")
    frequent = written(days.groupBy("owner", "y", "x").agg(F.count(F.lit(1)).alias("days")).where(F.col("days") >= min_days).drop("days"), "frequent-cells")

    # Each cell looks for four of its neighbours; the other four find it.
    steps = F.array(*(F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))))
    near = frequent.select("owner", "y", "x", F.explode(steps).alias("to")).select(
        "owner", F.struct("owner", "y", "x").alias("a"), (F.col("y") + F.col("to.dy")).alias("y"), (F.col("x") + F.col("to.dx")).alias("x"))
    links = near.join(frequent, ["owner", "y", "x"]).select("a", F.struct("owner", "y", "x").alias("b"))
    groups = connected_components(links).select("node.*", F.col("component").alias("group"))

    cells = days.join(frequent, ["owner", "y", "x"], "left_semi").join(groups, ["owner", "y", "x"], "left")
    cells = cells.withColumn("group", F.coalesce("group", F.struct("owner", "y", "x")))
    per_day = cells.groupBy("owner", "group", "day").agg(F.sum("pings").alias("pings"))
    spans = cells.groupBy("owner", "group", "y", "x").agg(F.lit(1).alias("one")).groupBy("owner", "group").agg(
        F.count(F.lit(1)).alias("cells"), *(total(axis).alias(f"{name}_{axis}") for axis in "yx" for name, total in (("min", F.min), ("max", F.max))))
    counts = per_day.groupBy("group").agg(F.sum("pings").alias("pings"), F.count(F.lit(1)).alias("days"))
    low, high = lambda c: F.col(c) / F.lit(CELLS_PER_DEGREE), lambda c: (F.col(c) + 1) / F.lit(CELLS_PER_DEGREE)
    return spans.join(counts, "group").select(
        F.col("owner").alias(owner), low("min_y").alias("lat_min"), high("max_y").alias("lat_max"), low("min_x").alias("lon_min"), high("max_x").alias("lon_max"),
        "cells", "pings", "days")
