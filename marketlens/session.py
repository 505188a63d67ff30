"""Session helpers: a configured SparkSession and a shared working folder.

Jobs that write tables (raw logs, series, reports, stream checkpoints) put
them under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach.  Only a local-mode session without that setting
falls back to a fresh folder in the machine's temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings a job relies on; AQE re-plans joins from runtime sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Raises on a cluster without ``spark.checkpoint.dir``; a local-mode
    session without it gets a new temporary folder, registered as its
    checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/marketlens-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_subdir(path: str) -> str:
    """A new, unique folder name below ``path``, for staging that is never overwritten."""
    return f"{path.rstrip('/')}/{uuid.uuid4().hex}"
