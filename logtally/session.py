"""Session helpers: where jobs keep their outputs and checkpoints.

On a cluster the shared folder comes from ``spark.checkpoint.dir``. The jobs read it
from the session and never pick a machine-local folder themselves; only a local session
without the setting (as in tests) gets one. On a cluster its absence is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created only in a local session that lacks one."""
    root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="logtally-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/logtally/{name}-{uuid.uuid4().hex[:12]}"
