"""Session settings and the shared folder jobs write their tables to.

Jobs that write tables or keep streaming progress put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so every
executor and a restarted driver see the same files. A local session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "urbanlens") -> SparkSession:
    """A local session configured the way the analyses expect (UTC, AQE on, no UI)."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session is local, a new folder is made and set
    as the checkpoint folder; a cluster session without it is an error,
    because machine-local folders are not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="urbanlens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, for results that several steps read.

    Later steps neither repeat its scans nor depend on the executors that made
    it. ``spark.cleaner.referenceTracking.cleanCheckpoints`` removes the files once unused.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared folder."""
    root = shared_root(spark)
    path = os.path.join(root, "urbanlens-runs", job, uuid.uuid4().hex)
    local = _strip_scheme(path)
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path
