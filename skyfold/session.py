"""Session settings and the shared working folder of a run.

Hour texts and dates are UTC throughout. Jobs that write intermediate or
output tables put them under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach, so a lost
executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Hour tables pack millions of rows into a hundred megabytes of files, so tasks are cut by less.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
}


#: Rows dealt out by place and day compress better, so tasks for them take fewer bytes, not more rows.
DAY_TASK_SIZE = "16m"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates of hours are UTC dates.

    Reply bodies are read as the service's clients read them: of a repeated JSON
    key the last value counts. Scans and shuffles are cut into tasks of a bounded size,
    whatever number of shuffle partitions the session has, so that larger tables bring
    more tasks and not larger ones; Spark joins small ones again.
    """
    for name, value in TASK_SIZES.items():
        spark.conf.set(name, value)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def use_day_tasks(spark: SparkSession) -> None:
    """Size tasks for a report that deals its rows out by place and day, until the next :func:`use_utc`."""
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", DAY_TASK_SIZE)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local-mode session without one gets a private folder of its own,
    which is then registered as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_CONF} must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="skyfold-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def folders_open_together(spark: SparkSession, most: int = 100) -> Iterator[None]:
    """Let a task of a partitioned write fill up to ``most`` folders side by side.

    Otherwise Spark first sorts all rows of the task by folder, which takes memory and
    then disk for as many rows as a file of the input has in one piece.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    Jobs that run Python on executors (the forecast fetch, the name
    normaliser) call this. A cluster that installs the package on its
    executors, or passes it with ``--py-files``, needs nothing; otherwise a
    zip of the package is written under the shared checkpoint folder, or beside
    the driver if that folder isn't a mounted one, and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_skyfold_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = shared_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        # Spark itself sends the archive from here to the executors.
        local = tempfile.mkdtemp(prefix="skyfold-")
    folder = os.path.join(local, f"pyfiles-{uuid.uuid4().hex[:12]}")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "skyfold.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._skyfold_shipped = True
