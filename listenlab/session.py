"""Session-level settings the jobs rely on: where checkpoints and written tables live.

Checkpoints and job outputs go to the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local master without that setting (a test or a laptop)
gets a fresh folder of its own; on a cluster a missing setting is an error, because a
machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.listenlab.outputDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the SparkContext.

    Reads ``spark.checkpoint.dir``; sets one of its own only on a local master where it
    is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="listenlab-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and files when no path is given."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/outputs"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused output path for one run of the job ``name``."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"
