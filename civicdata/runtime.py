"""Where tables are read from and where jobs write.

Jobs take the folder holding the Parquet tables as an argument.  Everything a
job writes (datasets, streaming checkpoints, staged files) goes under one root
taken from the session: ``spark.checkpoint.dir``, which on a cluster names
shared storage that survives the loss of any executor.  Only a local-mode
session without that setting gets a fresh private folder, and the session is
told to use it, so later jobs agree on the location.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Private folders made for local sessions without the setting, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def ship_by_value(module_name: str) -> None:
    """Send the code of ``module_name`` with each job that runs it on the executors.

    Functions that run in Python workers (``mapInPandas``) are pickled by
    value instead of by import, so executors need no installed copy of this
    package and always run the same code as the driver.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints, read from the session.

    Raises on a cluster when the setting is missing, as a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
    if sc.applicationId not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="civicdata-")
        sc.setCheckpointDir(os.path.join(root, "rdd"))
        _LOCAL_ROOTS[sc.applicationId] = root
    return _LOCAL_ROOTS[sc.applicationId]


def new_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Materialise ``df`` as Parquet under the checkpoint root and read it back.

    Used where one result feeds several outputs: it is computed once, survives
    executor loss, and later plans start from the files instead of the lineage.
    """
    path = new_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
