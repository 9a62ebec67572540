"""Shards of near-equal size from fixed virtual slots.

Every record hashes into one of a fixed number of virtual slots. A stored,
versioned map says which shard holds each slot; rebalancing edits the map by
moving whole slots from shards with too many bytes to those with too few, so
most records stay where they are. All row work is DataFrame functions; only
the slot totals, whose number is fixed, are looked at as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved
from cohortflow.session import scratch_dir

SLOTS = 8192
MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(*columns: Column, slots: int = SLOTS) -> Column:
    """Virtual slot of a record."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def rebalanced(shard_of: list[int], weights: list[int], shards: int) -> list[int]:
    """The map with slots moved from the fullest to the emptiest shard.

    Each move takes the slot whose weight is nearest to half the difference,
    and moving ends when no slot would narrow it.
    """
    shard_of = list(shard_of)
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        held[shard].add(slot)
    totals = [sum(weights[s] for s in own) for own in held]
    while True:
        full, empty = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[full] - totals[empty]
        useful = [s for s in held[full] if 0 < weights[s] < gap]
        if not useful:
            return shard_of
        slot = min(useful, key=lambda s: (abs(2 * weights[s] - gap), s))
        held[full].remove(slot)
        held[empty].add(slot)
        shard_of[slot] = empty
        totals[full] -= weights[slot]
        totals[empty] += weights[slot]


def latest_map(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """Version and shard by slot of the newest map stored at ``path``."""
    stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    version = stored.agg(F.max("version")).first()[0]
    rows = stored.where(F.col("version") == version).orderBy("slot").collect()
    return version, [r.shard for r in rows]


def store_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> DataFrame:
    """Add one version of the slot-to-shard map to ``path`` and return it."""
    rows = [(version, slot, shard) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(MAP_SCHEMA).parquet(path).where(F.col("version") == version)


def shard_documents(documents: DataFrame, shards: int = 8, map_path: str | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    ``size`` is the UTF-8 length of the text plus 1, so an empty or null text
    still counts; ``slot`` is the place in the shard, gapless from 0. Shards
    hold nearly the same total size. Rows that repeat are placed each on
    their own, and a null ``doc_id`` is a value like others. Other columns
    are left out. With ``map_path`` the newest stored map is edited and the
    result stored as its next version; without it a new map is begun.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    placed = saved(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual", slot_of(F.col("doc_id"), F.col("text_crc32"))), "slotted")
    # At most one row for each virtual slot, however many documents there are.
    totals = {r.virtual: (r.bytes, r.rows) for r in placed.groupBy("virtual").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()}
    begun = map_path is not None and _exists(spark, map_path)
    map_path = map_path or scratch_dir(spark, "slot-map")
    version, shard_of = latest_map(spark, map_path) if begun else (-1, [s % shards for s in range(SLOTS)])
    shard_of = rebalanced([s % shards for s in shard_of], [totals.get(s, (0, 0))[0] for s in range(SLOTS)], shards)
    store_map(spark, map_path, version + 1, shard_of)

    # The first place of each virtual slot in its shard.
    filled, starts = [0] * shards, []
    for slot, shard in enumerate(shard_of):
        starts.append((slot, shard, filled[shard]))
        filled[shard] += totals.get(slot, (0, 0))[1]
    starts = spark.createDataFrame(starts, "virtual int, shard int, start long")
    within = F.row_number().over(Window.partitionBy("virtual").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("within", within).join(F.broadcast(starts), "virtual").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)
