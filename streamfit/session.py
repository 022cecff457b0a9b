"""Session helpers: the shared checkpoint folder and fresh work folders under it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, registered with the context.

    On a cluster this must be a shared folder that every executor can reach, so
    an unset value is an error there. A local session without one gets a fresh
    folder of its own, as tests do.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="streamfit-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one job's tables or state."""
    return f"{checkpoint_root(spark).rstrip('/')}/streamfit-{name}-{uuid.uuid4().hex[:12]}"
