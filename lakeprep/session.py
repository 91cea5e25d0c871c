"""Session helpers: the shared storage folder and per-run workspaces.

Tables, stream checkpoints and staged files of a job live under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by the driver
and every executor, so written data survives the loss of any one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``, as a path or URI.

    A local session without the setting gets a fresh folder of its own (the
    only case where we choose one). A cluster session without it is an error:
    a machine-local folder would lose data with the machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for tables and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakeprep/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be handed to Python I/O."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of a path, and the path in it; one without a scheme is on the default one."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    files, where = hadoop_path(spark, path)
    return bool(files.exists(where))
