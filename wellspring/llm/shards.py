"""Dealing rows out to shards of nearly equal size, equal texts together.

Texts are hashed into ordered groups, so copies always share one. The least
capacity with which the groups, in order, fit into the wanted number of shards
is found by binary search: each capacity is tried by filling one shard after
the other. The cuts then stay within that capacity and as close as they can to
equal shares, so a group that is larger than a share doesn't leave other shards
empty. There are so many groups for each shard, however large the table is:
only their sizes reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups for each shard: without very common texts, shards differ by about one group.
GROUPS_PER_SHARD = 1024
#: Parts in which the rows of a shard are numbered.
PARTS = 4096
#: What a row takes in a shard besides its text.
ROW_BYTES = 16


def least_capacity(totals: list[int], shards: int) -> int:
    """The smallest capacity with which ordered groups fit into ``shards``.
    ``totals`` are the groups' running totals, from 0."""

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(totals, totals[at] + capacity) - 1
            if at == len(totals) - 1:
                return True
        return False

    low, high = -(-totals[-1] // shards), totals[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cuts(sizes: list[int], shards: int) -> list[int]:
    """The number of groups before the end of each shard but the last. No shard
    is larger than the least possible capacity."""
    totals = [0, *accumulate(sizes)]
    capacity = least_capacity(totals, shards)
    earliest = [len(sizes)]  # where each shard may end so that the others can hold the rest
    for _ in range(shards - 1):
        earliest.append(bisect_left(totals, totals[earliest[-1]] - capacity))
    rest, alone = totals[-1], 0  # groups larger than an equal share of the rest count as a shard each
    for size in sorted(sizes, reverse=True):
        if alone == shards - 1 or size * (shards - alone) <= rest:
            break
        rest, alone = rest - size, alone + 1
    large = rest / (shards - alone)
    found, at = [], 0
    for left, first in zip(range(shards, 1, -1), earliest[:0:-1]):
        if at < len(sizes) and sizes[at] > large:
            near, alone = at + 1, alone - 1
        else:
            share = totals[at] + rest / max(left - alone, 1)
            near = min(bisect_left(totals, share), len(sizes))
            if near > at + 1 and share - totals[near - 1] < totals[near] - share:
                near -= 1
        end = min(max(near, first, at), bisect_right(totals, totals[at] + capacity) - 1)
        rest -= sum(size for size in sizes[at:end] if size <= large)
        found.append(end)
        at = end
    return found


def row_bytes(text_col: str = "text") -> Column:
    """The bytes that a row takes in a shard; a null text takes none."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("bigint")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its ``shard``, from 0, and its ``slot`` in it, from 0
    without gaps (columns of these names are replaced).

    Shards are nearly equal in bytes of UTF-8 plus ``ROW_BYTES`` a row. Rows
    with equal texts share a shard, and so do all null texts. A text with more
    copies than a shard's share makes its shard larger; the others divide the
    rest. If there are fewer distinct texts than shards, some shards stay empty.
    """
    docs = docs.drop("shard", "slot")
    count = shards * GROUPS_PER_SHARD
    group = F.pmod(F.xxhash64(text_col), F.lit(count)).cast("int")
    found = docs.groupBy(group.alias("group")).agg(F.sum(row_bytes(text_col)).alias("size")).collect()
    sizes = [0] * count
    for row in found:
        sizes[row["group"]] = row["size"]
    ends = F.lit(cuts(sizes, shards)).cast("array<int>")
    shard_of = docs.sparkSession.range(count).select(
        F.col("id").cast("int").alias("_group"), F.size(F.filter(ends, lambda end: end <= F.col("id"))).alias("shard"))

    part = F.pmod(F.xxhash64(id_col, text_col), F.lit(PARTS)).cast("int")
    rows = docs.withColumns({"_group": group, "_part": part, "_text": F.xxhash64(text_col)}).join(F.broadcast(shard_of), "_group")
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "_part").count().select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(id_col, "_text"))
    return rows.withColumn("_place", place).join(offsets, ["shard", "_part"]).select(
        *docs.columns, "shard", (F.col("_before") + F.col("_place") - 1).alias("slot"))
