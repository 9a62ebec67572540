"""Near-duplicate texts by SimHash, with covering locality-sensitive hashing.

Fingerprints of 64 bits link when they differ in few bits. Every bit gets a
vector over two elements of ``radius + 1`` dimensions, and every non-zero
vector makes one table whose mask holds the bits not orthogonal to it. The
vectors of at most ``radius`` differing bits never span the whole space, so
some mask misses them all: each pair within the radius collides in a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from cohortflow.llm.blocks import meeting_blocks
from cohortflow.llm.components import connected_components
from cohortflow.llm.storage import in_files, places, saved, without

SHINGLE_WORDS, RADIUS, SEED = 4, 4, 42
#: Fingerprints of one bucket that are compared in a task at once.
BLOCK = 4096


def _signed(bits: int) -> int:
    return bits - (1 << 64) * (bits >> 63)


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit number.

    A bit is set if more than half of the shingle hashes have it; a text of
    fewer words is one shingle, and one without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= width:
        return _signed(xxhash.xxh64_intdigest(b" ".join(words), SEED))
    spaced = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = [0, *ends[:-width].tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(spaced[a:b], SEED)
                       for a, b in zip(begins, (ends[width - 1:] - 1).tolist())], dtype="<u8")
    return int(np.packbits(2 * _set_bits(hashes) > len(hashes), bitorder="little").view("<i8")[0])


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits, lowest first."""
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return total


@pandas_udf(LongType())
def fingerprint_of(text: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in text], dtype="int64")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """The masks of all tables, as signed 64-bit numbers."""
    vectors = [1 + bit % ((2 << radius) - 1) for bit in range(64)]
    masks = [sum(1 << bit for bit, v in enumerate(vectors) if (v & table).bit_count() % 2)
             for table in range(1, 2 << radius)]
    return [_signed(m) for m in masks]


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of links that join all (unsigned) fingerprints reachable from each other."""
    rest, one, other = np.arange(1, len(prints)), [], []
    reached = [0]
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        at = reached.pop()
        near = np.bitwise_count(prints[rest] ^ prints[at]) <= radius
        found = rest[near]
        one.append(np.full(len(found), at))
        other.append(found)
        reached.extend(found.tolist())
        rest = rest[~near]
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(one or empty), np.concatenate(other or empty)


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that join the rows of ``distinct`` (``first, print``) within the radius."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for prints, ids in zip(batch["prints"], batch["ids"]):
                one, other = spanning_links(prints.values.to_numpy().view(np.uint64), radius)
                ids = ids.values.to_numpy()
                a.append(ids[one])
                b.append(ids[other])
            yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    tables = F.array(*[F.struct(F.lit(n).alias("table"), F.col("print").bitwiseAND(F.lit(mask)).alias("bits"))
                       for n, mask in enumerate(covering_masks(radius))])
    members = distinct.select("first", "print", F.inline(tables))
    blocks = meeting_blocks(members, ["table", "bits"], "print", BLOCK // 2)
    return blocks.groupBy("table", "bits", "left", "right").agg(F.collect_list(F.struct("print", "first")).alias("m")) \
        .where(F.size("m") > 1).select(F.col("m.print").alias("prints"), F.col("m.first").alias("ids")).mapInArrow(link, "a long, b long")


def with_components(distinct: DataFrame, radius: int) -> DataFrame:
    """Adds ``component_id``, the smallest ``first`` reachable, to rows of ``first, print``."""
    found = connected_components(fingerprint_links(distinct.where("first is not null"), radius))
    return distinct.join(found, F.col("first") == F.col("node"), "left") \
        .withColumn("component_id", F.coalesce("component", "first"))


def near_duplicates(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the
    smallest ``doc_id`` reachable over links of at most ``radius`` differing
    bits. Null and empty texts have fingerprint 0 and link like others.
    Repeated rows each get a row; a row without a ``doc_id`` gets the
    component of its fingerprint, null if no other row has one. Other columns
    are left out.
    """
    prints = saved(documents.select("doc_id", fingerprint_of("text").alias("print")), "fingerprints")
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    component = with_components(distinct, radius).select("print", "component_id")
    return prints.join(component, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Exactly one row of ``documents`` for each group of near-duplicates, all columns kept.

    It is the one with the smallest ``doc_id``; rows without one come last.
    Rows are told apart by their place in the stored files, so a ``doc_id``
    may be missing, repeated or shared by different texts. Only fingerprints
    and places are shuffled, never texts.
    """
    documents = in_files(documents)
    prints = saved(documents.select("doc_id", fingerprint_of("text").alias("print"), *places(documents)), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "at")
    distinct = saved(prints.groupBy("print").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("rows"))
                     .withColumn("first", F.col("print")), "distinct-fingerprints")
    members = saved(with_components(distinct, radius).select("print", "component_id", "best", "rows"), "components")
    groups = members.groupBy("component_id").agg(F.min("best").alias("kept"), F.sum("rows").alias("rows")).where("rows > 1")
    copies = prints.join(members.select("print", "component_id").join(groups, "component_id"), "print") \
        .where("file != kept.file or at != kept.at")
    return without(documents, copies.select("file", "at"))
