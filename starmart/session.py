"""Where jobs keep intermediate and output files.

Jobs that cut lineage or need a scratch location use the shared folder named by the session
setting ``spark.checkpoint.dir``.  On a cluster that setting points at shared storage; the
library never invents a machine-local folder when it is set.  Only when it is unset in a local
session (as in tests) does :func:`shared_dir` make a private temporary folder and register it;
on a cluster an unset folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, registering one if none is configured."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; a machine-local one cannot serve a cluster")
    local = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/starmart-runs/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable, shared target."""
    shared_dir(spark)


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value, so executors need not install the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
