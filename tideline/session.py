"""Spark session defaults for event-stream analytics.

All time arithmetic in the library works on epoch numbers, so results do not
depend on the session time zone; the zone is still pinned to UTC so that
timestamps print the way the logs mean them.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "tideline",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with the library's defaults applied.

    ``shuffle_partitions`` should be sized to the data: a few hundred MB per
    partition on a cluster, about the core count for local runs.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and cut-lineage tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Only when it is
    unset in a local run, as in tests, a fresh folder under the system temp dir
    is created and recorded in the session, so later calls agree. A cluster
    must name a folder that all its executors share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext._jsc.sc().isLocal():
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tideline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def _on_local_fs(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` resolves to the local file system (a path without a
    scheme resolves against the cluster's default file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getScheme() == "file"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    if not _on_local_fs(spark, root):
        import uuid

        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    local_root = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(local_root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=local_root)
