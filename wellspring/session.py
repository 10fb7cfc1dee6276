"""Spark session and storage-root helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_ROOT_CONF = "wellspring.store.root"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "wellspring") -> SparkSession:
    """A session with the settings the library is tuned for.

    The library never depends on the session time zone for its results, but
    UTC keeps displayed instants readable. AQE coalesces small shuffles and
    splits skewed join partitions at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and stored tables.

    Uses ``wellspring.store.root`` when set, else the folder the cluster names
    in ``spark.checkpoint.dir`` (or one registered on the context). Only a
    local-mode session with neither (as in tests) gets a private folder,
    registered as its checkpoint directory; a cluster session without a
    shared folder is an error, since executors cannot share a machine-local
    one.
    """
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(ckpt)
        return ckpt.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or wellspring.store.root) to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="wellspring-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/wellspring-runs/{name}-{uuid.uuid4().hex[:12]}"

