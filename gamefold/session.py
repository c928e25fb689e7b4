"""Where jobs keep what they write.

Jobs that persist tables, stream checkpoints or landed copies put them under
the shared folder the cluster names in ``spark.checkpoint.dir``.  The folder is
read from the session; this module never invents one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def job_dir(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A folder for one job's outputs under the shared folder.

    Jobs that keep state between runs (stored tables, stream checkpoints) pass
    their input folder as ``source``, so that runs over different inputs never
    share state.
    """
    tail = [hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]] if source else []
    return "/".join([shared_dir(spark), "gamefold", *parts, *tail])
