"""Where jobs put the tables they write.

Jobs that write outputs (exports, ingest, streaming sinks and checkpoints) take an
explicit output folder. When a caller does not give one, a fresh folder is made
under the cluster's shared checkpoint folder, read from the session setting
``spark.checkpoint.dir`` -- a location every executor can reach, unlike a local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext, or None for a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = _context(spark)
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    raise ValueError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/transitlens/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder named by the
    session setting ``spark.checkpoint.dir`` when the context has no folder yet."""
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(spark))
