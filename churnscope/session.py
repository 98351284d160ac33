"""Session helpers.

``local_session`` builds a single-machine session with settings that suit the
library (adaptive execution, UTC session time, no web UI).  On a cluster, use
the cluster's session; the jobs only read ``spark.checkpoint.dir`` from it.
"""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "churnscope",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, saved models and job state.

    This is ``spark.checkpoint.dir``.  On a cluster it must be set: job state has
    to live where every executor and a restarted driver can reach it.  Only a
    local-mode session, where driver and executors share one machine, gets a
    fresh temporary folder when none is set.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        d = tempfile.mkdtemp(prefix="churnscope-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Delete ``path``, a folder from :func:`new_job_dir` that has been written, when the application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python on the executors (Pandas UDFs, ``mapInPandas``) need the
    package there.  When it is not installed on the workers, a zip of it is built
    on the driver and distributed with ``addPyFile``.
    """
    # jobs may start side by side, and one file name can be added only once
    with _SHIPPING:
        app = spark.sparkContext.applicationId
        if app in _SHIPPED:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        parent = os.path.dirname(root)
        target = os.path.join(tempfile.mkdtemp(prefix="churnscope-code-"), "churnscope.zip")
        with zipfile.ZipFile(target, "w") as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, parent))
        spark.sparkContext.addPyFile(target)
        _SHIPPED.add(app)
