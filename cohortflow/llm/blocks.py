"""Groups whose members must all meet, cut into blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved


def meeting_blocks(members: DataFrame, keys: list[str], order: str, size: int) -> DataFrame:
    """Rows of ``members`` with ``left``, ``right`` and ``part``, to be grouped by ``keys``, ``left`` and ``right``.

    A group of up to ``size`` rows is one block. A larger one is cut into parts
    of about that size by a hash of ``order``, and a block is made for each
    pair of parts, so every two members share a block while no block holds
    more than two parts. ``part`` says which part a row comes from. Only the
    numbers of members are gathered by group, never a group itself, so the
    blocks of a large group are spread among tasks. ``keys`` hold no nulls.
    """
    large = saved(members.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > size)
                  .select(*keys, F.ceil(F.col("_n") / size).cast("int").alias("_parts")), "large-groups")
    cut = members.join(large, keys, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1))) \
        .withColumn("part", F.pmod(F.xxhash64(order), "_parts").cast("int")) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return cut.withColumn("left", F.least("part", "_other")).withColumn("right", F.greatest("part", "_other")).drop("_parts", "_other")
