"""Bucket listings: successive snapshots of the landing bucket's objects,
one row per ``(listing_no, key)`` with its etag, size and modification time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_manifest(listings: DataFrame, listing_no: int, prefix: str = "loc/", suffix: str = ".rec") -> DataFrame:
    """Objects of one listing whose key starts with ``prefix`` and ends with
    ``suffix`` (exact, case-sensitive), with fingerprint, size and time."""
    return listings.filter(
        (F.col("listing_no") == listing_no) & F.col("key").startswith(prefix) & F.col("key").endswith(suffix)
    ).select("key", "etag", "size", "last_modified")


def manifest_from_files(files: DataFrame) -> DataFrame:
    """A manifest of files read with Spark's ``binaryFile`` source: the path
    as key, the MD5 of the content as fingerprint, its length and time."""
    return files.select(
        F.col("path").alias("key"),
        F.md5(F.col("content")).alias("etag"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("last_modified"),
    )
