"""Session construction and the shared working folder.

Jobs that must persist something (reports, snapshots, streaming checkpoints)
write below one shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and only set when the
session has none (local runs and tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution split a skewed join even when that adds a
    # shuffle before a following aggregate on the same key (hot orders,
    # hot emails).
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state (request-id de-duplication, window counts) lives in
    # RocksDB, off the JVM heap and spilled to local disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "storelytics", **conf: str) -> SparkSession:
    """Return a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a folder below the session's warehouse location is taken
    and registered as the checkpoint folder, so later calls agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_storelytics_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Checkpoint ``df`` into the shared folder, cutting its lineage.

    The data is written once, so later steps and reruns after a lost
    executor read the same rows instead of recomputing them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, *keys):
    """Deal ``df`` by ``keys`` to as many tasks as ``spark.sql.shuffle.partitions`` says.

    Adaptive execution merges partitions by their compressed size. That makes too few
    tasks where rows take far more memory or time than their bytes suggest.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
