"""Where jobs keep checkpoints and intermediate tables.

On a cluster the shared folder named by ``spark.checkpoint.dir`` holds every
checkpoint, landed table and sink that a job writes for itself, and a job
refuses to start without it.  In a local session without the setting a
private folder is created once and recorded in the session so that later
jobs reuse it.
"""

from __future__ import annotations

import tempfile
import types
import uuid

from pyspark import cloudpickle

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from the session's settings."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="vitalstream-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that its path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def ship_by_value(module: types.ModuleType) -> None:
    """Pickle the module's functions and classes by value for Python tasks."""
    cloudpickle.register_pickle_by_value(module)
