"""Session helpers: the settings the jobs expect and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time for timestamps, AQE so joins
# switch to broadcast only when the measured side is small and skewed
# partitions are split at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "trama",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    The setting is read from the session. Only a local-mode session without
    one gets a fresh folder of its own (local mode has a single machine, so
    its disk is the shared disk); a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="trama-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for tables a job writes.

    Jobs that write outputs (exports, upserted tables, stream state) take
    their destination as an argument; this helper gives callers a default
    destination that every executor can reach.
    """
    root = spark.conf.get("trama.output.dir", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), *parts])


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under work_dir for one run of a job."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")
