"""Where jobs keep intermediate and published files.

Jobs cut lineage and stage outputs under the shared folder the cluster names
in ``spark.checkpoint.dir``; nothing is written to a machine-local temporary
folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder.

    On a cluster the session must name one in ``spark.checkpoint.dir``; only in
    ``local[...]`` mode, where every task runs on one machine, is a folder
    created when none is set.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get(CHECKPOINT_KEY, None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # Single-machine mode: a local folder is visible to every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tagwave-checkpoints-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach before running tagwave jobs"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tagwave/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The stable output folder of a job on one input folder, replaced by each run on that folder."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tagwave/out/{name}-{source}"


def checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
