"""Spark session settings and the shared work folder for sinks and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamp_ntz data, adaptive
# execution (coalescing, skew-join splitting, runtime broadcast), Arrow for the
# few pandas steps, and dynamic partition overwrite for bucketed upserts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidemark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Runtime options every job sets on the session it is given. The state store
# provider takes effect when a streaming query first starts (it is then kept in
# the checkpoint): RocksDB keeps keyed state on local disk instead of the heap.
JOB_CONF_KEYS = ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode",
                 "spark.sql.streaming.stateStore.providerClass")


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options a job needs on an existing session."""
    for key in JOB_CONF_KEYS:
        spark.conf.set(key, DEFAULT_CONF[key])


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and lineage cuts.

    On a cluster this is ``spark.checkpoint.dir``, which names storage every
    executor can reach. Only when the session has none (a local test run) is a
    fresh folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "lineage"))
    return root


_LOCAL_ROOTS: dict[str, str] = {}


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the work root."""
    root = work_root(spark)
    return os.path.join(root.rstrip("/"), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
