"""Where jobs keep intermediate and output folders.

Jobs that write files take explicit paths. When a caller wants the library to choose a folder
(as the registered queries do), it is placed under the session's ``spark.checkpoint.dir``: the
shared folder the cluster names for checkpoints, visible to the driver and every executor. A
session that names none gets an error, since a local folder would lose files on a cluster.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Size estimates from here on (100 PB) stand for inputs of unknown size.
UNKNOWN_BYTES = 10**17


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints of this session."""
    context = _context(spark)
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def default_parallelism(spark: SparkSession) -> int:
    """The cluster's task slots (the shuffle partition setting when they are not visible)."""
    context = _context(spark)
    if context is not None:
        return context.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's estimate of the size of ``df``, found without running a job.

    None when it has no estimate: for rows that don't come from files (it then assumes a size
    beyond any real table) and for remote sessions.
    """
    plan = getattr(df, "_jdf", None)
    if plan is None:
        return None
    size = plan.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if size < UNKNOWN_BYTES else None


def task_count(df: DataFrame, bytes_per_task: int) -> int:
    """How many tasks should share work on ``df`` that its number of input splits says little about.

    One for each ``bytes_per_task`` of the optimizer's size estimate, and never fewer than twice the
    cluster's cores or ``spark.sql.shuffle.partitions``. No job runs to find out.
    """
    return max(
        2 * default_parallelism(df.sparkSession),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        (estimated_bytes(df) or 0) // bytes_per_task,
    )


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job; nothing exists there yet."""
    stamp = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    return f"{shared_root(spark)}/ledgerflow/{name}/{stamp}"


def epoch_millis() -> int:
    """The current time in epoch milliseconds, used to name run folders."""
    return int(time.time() * 1000)
