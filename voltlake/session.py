"""Session-level helpers: shared work folders and checkpointing.

Work that must cut lineage or keep intermediate tables writes under the
shared folder the cluster names in ``spark.checkpoint.dir``.  When that
setting is missing, a folder under the SQL warehouse is used instead; both
are expected to live on storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_voltlake_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, reading the folder from the session.

    With a classic session whose context has no checkpoint folder yet, the
    shared folder is set on it.  A remote (Spark Connect) session keeps the
    folder on the server, configured by ``spark.checkpoint.dir``.
    """
    folder = shared_dir(spark)
    try:
        sc = spark.sparkContext
    except Exception:  # remote sessions have no local context
        return folder
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/voltlake/{job}/{uuid.uuid4().hex}"


def run_token() -> str:
    """A short unique suffix for names that must not clash between runs."""
    return uuid.uuid4().hex[:10]
