"""Where jobs put the folders they own.

Jobs that write intermediate or output folders without an explicit target put
them under the session's checkpoint folder, which on a cluster is a shared
file system path named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


#: Bytes of input files, or of shuffled rows, for one task of a job that moves whole records.
TASK_BYTES = 16 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder must be set (``spark.checkpoint.dir``); only a
    local-mode session without one gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        # A single-machine session has no shared folder; a local one will do.
        root = tempfile.mkdtemp(prefix="logsift-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise ValueError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared path "
            "or pass an explicit target folder"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute a DataFrame once and cut its lineage.

    The rows are written to the session's checkpoint folder, which survives
    the loss of executors, so later branches that reuse a small intermediate
    read it back instead of recomputing its whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run a block with one session setting, then put back what was there before."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Run a block with tasks that read about ``TASK_BYTES`` each.

    Tasks hold the payloads that they deal out or sort, which take many times
    the room of the compressed bytes read.
    """
    size = f"{TASK_BYTES}b"
    with setting(spark, "spark.sql.files.maxPartitionBytes", size), setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", size):
        yield
