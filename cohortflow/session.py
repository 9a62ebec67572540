"""Shared storage for job outputs, snapshots and checkpoints.

Jobs never invent machine-local paths on a cluster. Intermediate copies go
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage that every executor and the driver can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, made active for ``DataFrame.checkpoint``.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh folder of its own, since all its
    executors share the one machine; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "reachable by every executor")
        configured = tempfile.mkdtemp(prefix="cohortflow-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and read it from there.

    Used for results that several later steps read, such as the feature
    tuples (read by the vocabulary and by the vectors) and the vectors (read
    by the scaler's fit and by its transform): without it each reader would
    recompute the whole cohort and feature plan. The stored copy sits on
    shared storage, so losing an executor does not lose it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
