"""A keyed result table that streaming micro-batches upsert into.

Each micro-batch writes only the rows it changed, into its own folder
``batch=<id>`` under the table path. Reading keeps, for every key, the row
of the newest batch. Upserts therefore never rewrite earlier data, and a
micro-batch that Structured Streaming replays after a failure overwrites its
own folder with the same rows, so replays neither lose nor double-apply
anything.

``compact`` writes the current rows as one snapshot under the hidden folder
``_compacted/upto=<id>``; reads then take that snapshot plus only the
batches after it, so the cost of a read stops growing with the number of
micro-batches. Superseded batch folders are left for the table's owner to
expire.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch"
COMPACTED = "_compacted"


def batch_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH_COL}={batch_id}")


def upsert(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's changed rows; a replay of the batch replaces them."""
    rows.write.mode("overwrite").parquet(batch_path(path, batch_id))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the sub-folders named ``<prefix>=<n>`` of ``folder``."""
    hpath, fs = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            out.append(int(name.split("=", 1)[1]))
    return out


def batches(spark: SparkSession, path: str) -> set[int]:
    """Numbers of the batches that were written to their end."""
    def complete(number: int) -> bool:
        marker, fs = _hadoop_fs(spark, os.path.join(batch_path(path, number), "_SUCCESS"))
        return fs.exists(marker)

    return set(filter(complete, _ids(spark, path, BATCH_COL)))


def replace_all(rows: DataFrame, path: str) -> None:
    """Store a whole table as a new version, which ``read_newest`` then reads alone."""
    version = 1 + max(_ids(rows.sparkSession, path, BATCH_COL), default=-1)
    rows.write.parquet(batch_path(path, version))


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version that was written to its end."""
    return spark.read.parquet(batch_path(path, max(batches(spark, path))))


def latest_compaction(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Batch id covered by the newest compacted snapshot (of batches ``before`` one, if given), if there is one."""
    ids = [n for n in _ids(spark, os.path.join(path, COMPACTED), "upto") if before is None or n < before]
    return max(ids) if ids else None


def _versions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Rows of the snapshot (as version ``upto``) and of every later batch."""
    base = latest_compaction(spark, path, before)
    rows = spark.read.option("basePath", path).parquet(path)
    if before is not None:
        rows = rows.where(F.col(BATCH_COL) < before)
    if base is None:
        return rows
    snapshot = spark.read.parquet(os.path.join(path, COMPACTED, f"upto={base}"))
    snapshot = snapshot.withColumn(BATCH_COL, F.lit(base).cast(rows.schema[BATCH_COL].dataType))
    return rows.where(F.col(BATCH_COL) > base).unionByName(snapshot)


def read_latest(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Current table: per key, the row written by the newest batch, or by the newest ``before`` a batch.

    The pick is ``max_by`` over the batch number, a grouped aggregate that
    runs partially on the map side, so rewriting one hot key many times does
    not pile its versions into one task.
    """
    stored = _versions(spark, path, before)
    values = [c for c in stored.columns if c not in keys and c != BATCH_COL]
    latest = stored.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Write the current rows as a snapshot covering every batch so far.

    Returns the batch id the snapshot covers, or None when the table has no
    batch newer than its last snapshot. Run it between micro-batches (for
    example from a scheduler); a snapshot that already exists is kept.
    """
    ids = _ids(spark, path, BATCH_COL)
    if not ids:
        return None
    upto = max(ids)
    base = latest_compaction(spark, path)
    if base is not None and base >= upto:
        return None
    target = os.path.join(path, COMPACTED, f"upto={upto}")
    read_latest(spark, path, keys).write.mode("errorifexists").parquet(target)
    return upto
