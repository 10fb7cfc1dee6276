"""Which sets of files changed between two manifests, with version keys.

A manifest is a table of ``(key, etag)``. Two manifests are compared with
one full outer join on the key; sets are then formed by grouping keys with
a column expression, so no listing is ever brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File-name month of a location log key: loc/.../<yyyy-MM>....rec
LOCATION_MONTH = r"^loc/(?:.*/)?(\d{4}-\d{2})[^/]*\.rec$"


def _json_string(c: Column) -> Column:
    """A string as a JSON string literal, quotes and escapes included."""
    return F.regexp_replace(F.regexp_replace(F.to_json(F.array(c)), r"^\[", ""), r"\]$", "")


def diff_manifests(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Every key of either manifest with its two etags and a ``changed`` flag
    (added, removed or a different etag)."""
    p = previous.select("key", F.col("etag").alias("prev_etag"))
    c = current.select("key", F.col("etag").alias("etag"))
    return p.join(c, "key", "full").select(
        "key", "prev_etag", "etag", (~F.col("prev_etag").eqNullSafe(F.col("etag"))).alias("changed")
    )


def month_version_key(month: Column, pairs: Column) -> Column:
    """``yyyy-MM-01::`` plus the MD5 of the month's current (key, etag) pairs,
    sorted and written as ``[["key", "etag"], ...]``; no pairs hash ``[]``."""
    text = F.transform(
        F.array_sort(pairs),
        lambda p: F.concat(F.lit("["), _json_string(p["key"]), F.lit(", "), _json_string(p["etag"]), F.lit("]")),
    )
    listing = F.concat(F.lit("["), F.array_join(text, ", "), F.lit("]"))
    return F.concat(month, F.lit("-01::"), F.md5(listing))


def changed_partitions(previous: DataFrame, current: DataFrame, month_pattern: str = LOCATION_MONTH) -> DataFrame:
    """Months with an added, changed or removed location file, including months
    whose files all vanished, with each month's version key."""
    d = diff_manifests(previous, current).withColumn("_month", F.regexp_extract("key", month_pattern, 1)).filter(
        F.col("_month") != ""
    )
    present = F.when(F.col("etag").isNotNull(), F.struct(F.col("key"), F.col("etag")))
    per_month = d.groupBy("_month").agg(
        F.bool_or("changed").alias("_changed"),
        F.collect_list(present).alias("_pairs"),
    )
    return per_month.filter("_changed").select(
        F.concat(F.col("_month"), F.lit("-01")).alias("partition"),
        month_version_key(F.col("_month"), F.col("_pairs")).alias("run_key"),
    )


def changed_sets(diff: DataFrame, set_cols: dict[str, Column], order_col: Column) -> DataFrame:
    """Group a manifest diff into sets by ``set_cols`` (keys mapping to no set
    have a null first column) and report per set whether anything changed
    and the current etags joined by ``-`` in ``order_col`` order."""
    names = list(set_cols)
    keyed = diff.select("*", *[v.alias(k) for k, v in set_cols.items()], order_col.alias("_order")).filter(
        F.col(names[0]).isNotNull()
    )
    current = F.when(F.col("etag").isNotNull(), F.struct(F.col("_order"), F.col("etag")))
    return keyed.groupBy(*names).agg(
        F.bool_or("changed").alias("changed"),
        F.count("etag").alias("current_members"),
        F.array_join(F.transform(F.array_sort(F.collect_list(current)), lambda s: s["etag"]), "-").alias("run_key"),
    )
