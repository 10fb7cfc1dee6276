"""Stored tables: whole-table versions and month-partitioned tables.

A whole table lives at ``<root>/<domain>/<layer>/<name>``. Each write goes
to a new version folder; publishing appends one row naming that version to
the table's commit log. Readers take the newest committed version, so they
never see a half-written or unaudited table, and a version that fails its
checks is simply never committed. Earlier versions stay on storage as
history.

Partitioned tables (location tables by month, the health snapshot by bucket of
users) are replaced in part: each write adds a folder with the new parts, and a
commit lists the folder of every part that the table now has. A part that lost
all rows is simply left out.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
PARTS = "_parts"
_PARTS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("version", "part", "folder")])
_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.StringType()), T.StructField("committed_at", T.LongType())])


def table_path(root: str, domain: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{domain}/{layer}/{name}"


def stage(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new, uncommitted version of the table at ``path``
    and return the version name."""
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{path}/{version}")
    return version


def commit(spark: SparkSession, path: str, version: str) -> None:
    """Make a staged version the one readers see."""
    row = spark.createDataFrame([(version, int(time.time() * 1000))], _COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{path}/{COMMITS}")


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version, or None for a table never published."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{path}/{COMMITS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = log.agg(F.max("version")).first()
    return row[0] if row else None


def read(spark: SparkSession, path: str) -> DataFrame:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no published version at {path}")
    return spark.read.parquet(f"{path}/{version}")


def publish(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Stage and commit in one step; returns the version."""
    version = stage(df, path)
    commit(spark, path, version)
    return version


def _parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each part in the newest commit of a partitioned table."""
    try:
        log = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/{PARTS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = log.agg(F.max("version").alias("version"))
    return {r.part: r.folder for r in log.join(F.broadcast(newest), "version").collect() if r.part is not None}


def has_parts(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table has any part."""
    return bool(_parts(spark, path))


def write_parts(df: DataFrame, path: str, partition: str, replaced: Iterable[str] = (), whole: bool = False) -> None:
    """Replace the parts present in ``df``, a part being the rows with one value
    of ``partition``. Parts in ``replaced`` that have no row any more leave the
    table, and so do all others if ``df`` is the ``whole`` table.

    The rows go to a new folder, then one commit lists the folder of every part
    of the table. Nothing is deleted, and readers see all of a write or nothing.
    A large part is written by many tasks.
    """
    spark, version = df.sparkSession, f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.withColumn("part", F.col(partition).cast("string")).hint("rebalance", "part").write.partitionBy("part").parquet(f"{path}/{version}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{version}")
    names = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    written = {name.removeprefix("part="): f"{version}/{name}" for name in names if name.startswith("part=")}
    kept = {} if whole else {part: at for part, at in _parts(spark, path).items() if part not in set(replaced)}
    rows = [(version, part, at) for part, at in (kept | written).items()] or [(version, None, None)]
    spark.createDataFrame(rows, _PARTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/{PARTS}")


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: Iterable[str] | None = None) -> DataFrame:
    """A partitioned table, whole or some parts of it; no other folder is read."""
    found = _parts(spark, path)
    folders = [f"{path}/{found[part]}" for part in (found if parts is None else parts) if part in found]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_months(df: DataFrame, path: str, months: Iterable[str] = (), whole: bool = False) -> None:
    """Replace months (``yyyy-MM-01``) of a table with a ``year_month``."""
    write_parts(df, path, "year_month", months, whole)


def read_months(spark: SparkSession, path: str, schema: T.StructType, months: Iterable[str] | None = None) -> DataFrame:
    """A table kept by month, whole or limited to some months."""
    return read_parts(spark, path, schema, months)
