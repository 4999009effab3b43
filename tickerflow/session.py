"""Session settings the jobs rely on, and the shared work folder.

All time logic assumes the session time zone is UTC.  Jobs that cut lineage,
keep streaming checkpoints or stage intermediate topics write under the
folder named by ``spark.checkpoint.dir``; on a cluster that must be a shared
file system, and the jobs refuse to guess one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Read and render every timestamp in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder, as in tests.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder for checkpoints and staged topics")
        root = tempfile.mkdtemp(prefix="tickerflow-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}") if "://" not in root else f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if there is a file or folder at ``path``; storage errors are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
