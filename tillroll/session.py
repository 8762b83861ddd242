"""Session construction and the shared work folder.

Library operators never create sessions or change settings. These helpers
are for the command line, the tests and the timing script, and they encode
the settings a deployment should start from: adaptive execution (runtime
re-planning, partition coalescing, skew-join splitting), broadcast only
below Spark's size threshold, RocksDB for streaming state, no web UI.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Starting points for inputs of many terabytes: a generous shuffle partition
# count that adaptive execution coalesces, larger scan splits, skew splitting
# of hot join keys, and a broadcast limit that keeps growing dimensions on
# sort-merge joins once they exceed it.
LARGE_INPUT_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Without ``master`` the one given to spark-submit or the cluster holds.
    ``checkpoint_dir`` is only applied when the cluster has not named one in
    ``spark.checkpoint.dir``; on a cluster that folder must be shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_SETTINGS)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(settings or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints.

    Taken from ``spark.checkpoint.dir``, or else from the SparkContext's
    checkpoint directory when one was set at runtime. Written tables,
    streaming checkpoints and lineage cuts all live below it, so they
    survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            context = spark.sparkContext
            root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        except NotImplementedError:
            # Sessions without SparkContext access (Spark Connect).
            root = None
    if not root and required:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder for written tables"
        )
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "tillroll", *parts)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")
