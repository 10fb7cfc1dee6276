"""A log of requests by listing number that survives stops and restarts.

Each listing's requests are appended first; then one row moves the cursor and
names the attempt that counts. A run that is stopped between the two is
repeated, and its first attempt stays invisible. Nothing is replaced or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CURSOR = "listing_no bigint, attempt string"
REQUESTS = "listing_no bigint, set_kind string, owner string, partition string, run_key string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def last_listing(spark: SparkSession, path: str) -> int | None:
    """The newest listing whose requests are stored."""
    return _read(spark, f"{path}/cursor", _CURSOR).agg(F.max("listing_no")).first()[0]


def store_requests(spark: SparkSession, requests: DataFrame, path: str, listing_no: int) -> None:
    """Store the requests of one listing, then move the cursor to it."""
    attempt = uuid.uuid4().hex
    rows = requests.withColumns({"listing_no": F.lit(listing_no).cast("bigint"), "attempt": F.lit(attempt)})
    rows.write.mode("append").parquet(f"{path}/requests")
    spark.createDataFrame([(listing_no, attempt)], _CURSOR).coalesce(1).write.mode("append").parquet(f"{path}/cursor")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Every stored request of every listing up to the cursor."""
    done = _read(spark, f"{path}/cursor", _CURSOR).groupBy("listing_no").agg(F.max("attempt").alias("attempt"))
    return _read(spark, f"{path}/requests", f"{REQUESTS}, attempt string").join(done, ["listing_no", "attempt"]).drop("attempt")
