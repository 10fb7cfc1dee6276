"""Previous and next rows, positions and running maxima of per-subject time
series, without one task per subject.

A plain window over ``Window.partitionBy(subject)`` sorts a subject's whole
history in one task, so one busy device or user would serialise the job.
Here the windows are partitioned by subject *and* a time bucket (a UTC day
by default), and what crosses a bucket boundary is carried by a second,
small window over at most a couple of rows per subject and bucket.

The per-bucket group is bounded by the time resolution of the data once
exact repeats are removed (at most one row per distinct order key), and the
windows across buckets are bounded by the length of a subject's history in
buckets, not by its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
DAY_SECONDS = 86_400


def day_bucket(ts: str | Column) -> Column:
    """UTC day number of a timestamp, the default bucket."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(col) / F.lit(DAY_SECONDS))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    prev: Sequence[str] = (),
    next: Sequence[str] = (),
) -> DataFrame:
    """``df`` plus ``prev_<c>`` for each ``c`` in ``prev`` and ``next_<c>`` for
    each ``c`` in ``next``: the value of ``c`` in the previous / next row of
    the same ``keys`` in ascending ``order`` (nulls first), or null at the
    ends of the series.

    ``bucket`` must be non-decreasing along ``order`` within a subject (a time
    bucket of the leading order column). Rows must be unique in
    ``keys + order``; remove exact repeats first, so that the neighbour of a
    row is well defined and no bucket holds unbounded copies.

    The window runs per subject and bucket. Only a bucket's first row lacks
    its previous row and only its last row lacks its next one; those edge
    rows (at most two per subject and bucket) are ordered again per subject,
    where each one's neighbour across the bucket boundary is the adjacent
    edge row, and are put back beside the inner rows.
    """
    keys, order = list(keys), list(order)
    if not prev and not next:
        return df
    cols = df.columns
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    first, last = F.col("_first"), F.col("_last")
    local = df.withColumn(BUCKET, bucket).select(
        *cols, BUCKET,
        *[F.lag(c).over(within).alias(f"prev_{c}") for c in prev],
        *[F.lead(c).over(within).alias(f"next_{c}") for c in next],
        F.lag(F.lit(True)).over(within).isNull().alias("_first"),
        F.lead(F.lit(True)).over(within).isNull().alias("_last"),
    )
    out_cols = [*cols, *[f"prev_{c}" for c in prev], *[f"next_{c}" for c in next]]
    # New names for the same columns: a union keeps those of its first part down
    # to where they arise, and the two parts would no longer share their shuffle.
    inner = local.where(~first & ~last).select(*[F.col(c).alias(c) for c in out_cols])
    across = Window.partitionBy(*keys).orderBy(BUCKET, *order)
    edges = local.where(first | last).select(
        *cols,
        *[F.when(first, F.lag(c).over(across)).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in prev],
        *[F.when(last, F.lead(c).over(across)).otherwise(F.col(f"next_{c}")).alias(f"next_{c}") for c in next],
    )
    return inner.unionByName(edges)


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    name: str = "index",
) -> DataFrame:
    """``df`` with ``name``: each row's 0-based position among the rows of the
    same ``keys`` in ascending ``order`` (ties in any order; every copy of a
    repeated row gets its own position).

    Identical rows are first counted (a map-side combine), the distinct rows
    are numbered per subject and bucket, and each bucket is offset by the row
    count of the subject's earlier buckets (a running sum over one row per
    bucket). Copies are restored by expanding each distinct row over its
    range of positions, so no task sorts a subject's whole history or a large
    block of copies.
    """
    keys, order = list(keys), list(order)
    cols = df.columns
    counted = df.withColumn(BUCKET, bucket).groupBy(*cols, BUCKET).agg(F.count(F.lit(1)).alias("_copies"))
    before_in_bucket = F.sum("_copies").over(
        Window.partitionBy(*keys, BUCKET).orderBy(*order, *[c for c in cols if c not in order and c not in keys])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = counted.withColumn("_before", F.coalesce(before_in_bucket, F.lit(0)))
    offsets = counted.groupBy(*keys, BUCKET).agg(F.sum("_copies").alias("_n")).select(
        *keys, BUCKET,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    first = (F.col("_offset") + F.col("_before")).cast("long")
    return numbered.join(offsets, [*keys, BUCKET]).select(
        *cols, F.explode(F.sequence(first, first + F.col("_copies") - F.lit(1))).alias(name)
    )


def with_running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    name: str,
) -> DataFrame:
    """``df`` with ``name``: the largest ``value`` among the earlier rows of
    the same ``keys`` in ascending ``order`` (null for the first row).

    Rows must be unique in ``keys + order``. The maximum is taken within each
    subject and bucket, and combined with the maximum of the subject's
    earlier buckets (a running maximum over one row per bucket).
    """
    keys, order = list(keys), list(order)
    rows = df.withColumn(BUCKET, bucket)
    within = F.max(value).over(
        Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = rows.groupBy(*keys, BUCKET).agg(F.max(value).alias("_bucket_max")).select(
        *keys, BUCKET,
        F.max("_bucket_max").over(
            Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_earlier"),
    )
    return rows.withColumn("_within", within).join(earlier, [*keys, BUCKET]).select(
        *df.columns, F.greatest("_within", "_earlier").alias(name)
    )
