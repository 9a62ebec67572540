"""Intermediate results in the session's shared folder, and stored rows dropped by their place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.session import scratch_dir

#: Most bit maps (of 4 KB, for 32,768 rows each) that are sent to all tasks at once.
MOST_BIT_MAPS = 8192


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    Later steps then read stored rows instead of repeating the work behind
    them, and the loss of an executor loses nothing. The files stay in the
    checkpoint folder until the cluster cleans it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_files(documents: DataFrame) -> DataFrame:
    """``documents`` if it is read straight from files, or else a stored copy.

    :func:`places` then tells its rows apart.
    """
    plan = documents._jdf.queryExecution().analyzed().getClass().getSimpleName()
    return documents if plan == "LogicalRelation" else saved(documents, "documents")


def places(documents: DataFrame) -> list:
    """Columns ``file`` and ``at`` (the place in it, from 0) of the rows of :func:`in_files`."""
    stored = documents.metadataColumn("_metadata")
    return [stored["file_path"].alias("file"), stored["row_index"].alias("at")]


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of :func:`in_files` but for those ``dropped`` (``file, at``), all columns kept.

    Whole documents are never shuffled. The dropped places become bit maps,
    which are sent to the tasks that read the files; if they are too many for
    that, the files are dealt into groups that are read one after another.
    """
    maps = saved(dropped.select("file", F.bitmap_bucket_number(F.col("at") + 1).alias("part"), F.bitmap_bit_position(F.col("at") + 1).alias("bit"))
                 .groupBy("file", "part").agg(F.bitmap_construct_agg("bit").alias("bits")), "dropped-rows")
    groups, files = 1, maps.select("file").distinct().count()
    group = lambda file: F.pmod(F.xxhash64(file), F.lit(groups))
    while groups < files and not maps.groupBy(group("file")).count().where(F.col("count") > MOST_BIT_MAPS).isEmpty():
        groups *= 2

    file, at = places(documents)
    # One struct keeps the document's columns apart from those added here.
    rows = documents.select(F.struct("*").alias("row"), file, at)
    part, bit = F.bitmap_bucket_number(F.col("at") + 1), F.bitmap_bit_position(F.col("at") + 1)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_dropped = F.coalesce(F.call_function("getbit", byte, (bit % 8).cast("int")) == 1, F.lit(False))
    kept = [rows.where(group("file") == k).withColumn("part", part)
            .join(F.broadcast(maps.where(group("file") == k)), ["file", "part"], "left").where(~is_dropped).select("row.*")
            for k in range(groups)]
    return reduce(DataFrame.union, kept)
