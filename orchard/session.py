"""Helpers that read (never change) settings of the caller's SparkSession."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming progress and materialised intermediate tables live under it, so
    they survive the loss of any executor.  The setting belongs to the cluster;
    a missing value is an error rather than a silent fall-back to a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def state_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs under the checkpoint root.

    The same job over the same inputs always gets the same folder, so a restart
    resumes where it stopped; different inputs never share progress.
    """
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/orchard/{job}/{digest}"


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder name under the checkpoint root that no other run of the job uses."""
    return f"{checkpoint_root(spark)}/orchard/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return a DataFrame
    that reads it back, cutting its lineage.

    Used for small intermediate tables that several branches of a plan read, so
    their (possibly long) upstream is not recomputed per branch.  The session's
    checkpoint directory is taken from ``spark.checkpoint.dir`` when it is unset.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
