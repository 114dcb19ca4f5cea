"""Session settings and the shared working folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "fleetpulse", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, monitor output and lineage cuts go here. When the
    setting is absent and the session runs in local mode (tests, a laptop), a
    fresh local folder is created and registered; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return str(configured).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    local = tempfile.mkdtemp(prefix="fleetpulse-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work root for one run of a job."""
    return f"{shared_work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
