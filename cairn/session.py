"""Session-level settings the jobs rely on: the shared scratch folder.

Streams need checkpoints and staged outputs need a place to live.  Both go
under the folder the cluster names in ``spark.checkpoint.dir``; every run
takes a fresh sub-folder so runs never see each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """True when the session runs in a single local JVM."""
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    job never falls back to a machine-local folder there.  In local mode an
    unset folder is replaced by a fresh temporary one, as tests do.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; streaming checkpoints and staged "
            "outputs need a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cairn-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
