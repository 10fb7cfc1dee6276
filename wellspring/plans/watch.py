"""Change detection over bucket listings: manifests, changed file sets and
changed location months, ready to drive incremental runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import changes as ch
from wellspring.sources import listings as ls
from wellspring.sources.tables import read_table

PREVIOUS_LISTING, CURRENT_LISTING = 3, 4


def _listing(spark: SparkSession, root: str, n: int) -> DataFrame:
    return read_table(spark, root, "object_listings").filter(F.col("listing_no") == n).select("key", "etag")


def file_manifest(spark: SparkSession, root: str, listing_no: int = CURRENT_LISTING,
                  prefix: str = "loc/", suffix: str = ".rec") -> DataFrame:
    """Location log files of one listing with fingerprint, size and modification time."""
    return ls.file_manifest(read_table(spark, root, "object_listings"), listing_no, prefix, suffix)


def changed_partitions(spark: SparkSession, root: str, previous: int = PREVIOUS_LISTING,
                       current: int = CURRENT_LISTING) -> DataFrame:
    """Months with an added, changed or removed location file, with each month's version key."""
    return ch.changed_partitions(_listing(spark, root, previous), _listing(spark, root, current))


_MEDICINE_MEMBER = r"^med/(u\d+)/(prescriptions|skips)\.csv$"
_EXPORT_KEY = r"^exports/(u\d+)/[^/]+$"


def changed_sources(spark: SparkSession, root: str, previous: int = PREVIOUS_LISTING,
                    current: int = CURRENT_LISTING) -> DataFrame:
    """Per watched set (one per exported database, one medicine pair per user):
    whether any member changed and the version key of its current members."""
    diff = ch.diff_manifests(_listing(spark, root, previous), _listing(spark, root, current))
    key = F.col("key")
    is_med = key.rlike(_MEDICINE_MEMBER)
    is_export = key.rlike(_EXPORT_KEY)
    owner = F.split(key, "/").getItem(1)
    sets = ch.changed_sets(
        diff,
        {
            "set_kind": F.when(is_med, F.lit("medicine")).when(is_export, F.lit("export")),
            "owner": owner,
            "member_key": F.when(is_med, F.concat(F.lit("med/"), owner, F.lit("/"))).otherwise(key),
        },
        F.when(is_med, F.regexp_extract(key, _MEDICINE_MEMBER, 2)).otherwise(F.lit("export")),
    )
    return sets.filter(F.col("current_members") > 0).select("set_kind", "owner", "member_key", "changed", "run_key")


def source_change_watch(spark: SparkSession, root: str, previous: int = PREVIOUS_LISTING,
                        current: int = CURRENT_LISTING) -> DataFrame:
    """One run request per changed set: each user's exports, each user's
    medicine files and each location month."""
    prev, cur = _listing(spark, root, previous), _listing(spark, root, current)
    diff = ch.diff_manifests(prev, cur)
    key = F.col("key")
    user_sets = ch.changed_sets(
        diff,
        {
            "set_kind": F.when(key.rlike(r"^exports/u\d+/"), F.lit("export")).when(
                key.rlike(r"^med/u\d+/"), F.lit("medicine")
            ),
            "owner": F.split(key, "/").getItem(1),
        },
        key,
    ).filter("changed").select("set_kind", "owner", F.lit("").alias("partition"), "run_key")
    months = ch.changed_partitions(prev, cur).select(
        F.lit("location").alias("set_kind"), F.lit("").alias("owner"), "partition", "run_key"
    )
    return user_sets.unionByName(months)


# Reference SQL (DuckDB) for the listing jobs, over the raw listing table.

FILE_MANIFEST_SQL = """
SELECT "key", etag, size, last_modified FROM object_listings
WHERE listing_no = 4 AND starts_with("key", 'loc/') AND ends_with("key", '.rec')
"""

CHANGED_PARTITIONS_SQL = """
WITH p AS (SELECT "key", etag FROM object_listings WHERE listing_no = 3),
     c AS (SELECT "key", etag FROM object_listings WHERE listing_no = 4),
     d AS (SELECT coalesce(p."key", c."key") AS "key", c.etag, p.etag IS DISTINCT FROM c.etag AS changed
           FROM p FULL OUTER JOIN c ON p."key" = c."key"),
     m AS (SELECT regexp_extract("key", '^loc/(?:.*/)?(\\d{4}-\\d{2})[^/]*\\.rec$', 1) AS month, * FROM d)
SELECT month || '-01' AS "partition",
       month || '-01::' || md5('[' || coalesce(string_agg(CASE WHEN etag IS NOT NULL THEN
           '[' || to_json("key") || ', ' || to_json(etag) || ']' END, ', ' ORDER BY "key", etag), '') || ']') AS run_key
FROM m WHERE month <> '' GROUP BY month HAVING bool_or(changed)
"""

CHANGED_SOURCES_SQL = r"""
WITH p AS (SELECT "key", etag FROM object_listings WHERE listing_no = 3),
     c AS (SELECT "key", etag FROM object_listings WHERE listing_no = 4),
     d AS (SELECT coalesce(p."key", c."key") AS "key", c.etag, p.etag IS DISTINCT FROM c.etag AS changed
           FROM p FULL OUTER JOIN c ON p."key" = c."key"),
     k AS (SELECT *, regexp_matches("key", '^med/(u\d+)/(prescriptions|skips)\.csv$') AS is_med,
                  regexp_matches("key", '^exports/(u\d+)/[^/]+$') AS is_export,
                  split_part("key", '/', 2) AS owner
           FROM d),
     s AS (SELECT CASE WHEN is_med THEN 'medicine' WHEN is_export THEN 'export' END AS set_kind, owner,
                  CASE WHEN is_med THEN 'med/' || owner || '/' ELSE "key" END AS member_key,
                  CASE WHEN is_med THEN regexp_extract("key", '^med/(u\d+)/(prescriptions|skips)\.csv$', 2)
                       ELSE 'export' END AS member, etag, changed
           FROM k)
SELECT set_kind, owner, member_key, bool_or(changed) AS changed, string_agg(etag, '-' ORDER BY member, etag) AS run_key
FROM s WHERE set_kind IS NOT NULL GROUP BY set_kind, owner, member_key HAVING count(etag) > 0
"""

SOURCE_CHANGE_WATCH_SQL = r"""
WITH p AS (SELECT "key", etag FROM object_listings WHERE listing_no = 3),
     c AS (SELECT "key", etag FROM object_listings WHERE listing_no = 4),
     d AS (SELECT coalesce(p."key", c."key") AS "key", c.etag, p.etag IS DISTINCT FROM c.etag AS changed
           FROM p FULL OUTER JOIN c ON p."key" = c."key"),
     u AS (SELECT CASE WHEN regexp_matches("key", '^exports/u\d+/') THEN 'export'
                       WHEN regexp_matches("key", '^med/u\d+/') THEN 'medicine' END AS set_kind,
                  split_part("key", '/', 2) AS owner, "key", etag, changed
           FROM d)
SELECT set_kind, owner, '' AS "partition", coalesce(string_agg(etag, '-' ORDER BY "key"), '') AS run_key
FROM u WHERE set_kind IS NOT NULL GROUP BY set_kind, owner HAVING bool_or(changed)
UNION ALL
SELECT 'location', '', "partition", run_key FROM (""" + CHANGED_PARTITIONS_SQL + """)
"""
