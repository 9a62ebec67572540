"""URL rules by host and path: a blocked Bloom filter before an exact join.

A rule lists a canonical URL prefix, ``host/path``. It fits a page whose host
is the rule's host or a subdomain of it and whose path starts with the rule's
path; the longest fitting rule decides. Every page offers the keys a rule
could have (its parent domains with the path cut to each listed length). The
filter keeps the few keys that may be listed, and a hash join with the rules
removes the filter's false positives. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

#: 64-bit words of one filter block, and how many blocks there are for each
#: thousand rules: 16 bits for a rule, which passes about one key in 1,000.
BLOCK_WORDS, BLOCKS_PER_1000 = 4, 64
PROBES = 6


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column, word: int) -> Column:
    """The filter bits that ``key`` sets in one word of its block."""
    bits = F.lit(0).cast("long")
    for probe in range(PROBES):
        place = F.pmod(F.xxhash64(key, F.lit(probe)), F.lit(64 * BLOCK_WORDS))
        bit = F.when(F.floor(place / 64) == word,
                     F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")))
        bits = bits.bitwiseOR(F.coalesce(bit, F.lit(0).cast("long")))
    return bits


def bloom_blocks(keys: DataFrame, n_blocks: int) -> DataFrame:
    """The filter of the column ``key``: one row with its words per block in use."""
    block = F.pmod(F.xxhash64("key"), F.lit(n_blocks)).alias("block")
    return keys.select(block, *[_bits(F.col("key"), w).alias(f"w{w}") for w in range(BLOCK_WORDS)]) \
        .groupBy("block").agg(*[F.bit_or(f"w{w}").alias(f"w{w}") for w in range(BLOCK_WORDS)])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``; rows with a null are
    left out, and of equal rules the one whose verdict sorts first holds. A
    URL that no rule fits, or without ``://``, or null, has a null rule and
    the verdict ``default``, since it is not listed. Repeated pages are each
    judged; columns of ``pages`` other than ``page_id`` and ``url`` are left
    out. Spark chooses each join by the size of the rule and filter tables.
    """
    listed = saved(rules.select("host", "path", "verdict").dropna().groupBy(
        F.concat("host", "path").alias("key"), F.length("path").alias("cut"),
        F.length("host").alias("host_length")).agg(
            F.min("verdict").alias("verdict"), F.max(F.size(F.split("host", r"\."))).alias("labels")), "url-rules")
    n_blocks = max(1, listed.count() * BLOCKS_PER_1000 // 1000)
    blocks = saved(bloom_blocks(listed, n_blocks), "url-bloom")
    cuts = sorted(r.cut for r in listed.select("cut").distinct().collect())
    most_labels = listed.agg(F.max("labels")).first()[0] or 1

    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"),
                          path_of(F.col("url")).alias("path"))
    # Parent domains: the last 1, 2, ... labels of the host, as many as a listed host has.
    labels = F.slice(F.split("host", r"\."), -F.least(F.lit(most_labels), F.size(F.split("host", r"\."))), most_labels)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(
        F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.struct(F.lit(c).alias("cut"), F.substring("path", 1, c).alias("start"))
                                for c in cuts]) if cuts else F.array().cast("array<struct<cut:int,start:string>>"),
                      lambda s: F.length(s["start"]) == s["cut"])
    offered = judged.where("host != ''").select("url", F.explode(domains).alias("domain"), starts.alias("starts")) \
        .select("url", F.length("domain").alias("host_length"), "domain", F.inline("starts")) \
        .select("url", "host_length", "cut", F.concat("domain", "start").alias("key")) \
        .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)))
    possible = offered.join(blocks, "block")
    for w in range(BLOCK_WORDS):
        bits = _bits(F.col("key"), w)
        possible = possible.where(F.col(f"w{w}").bitwiseAND(bits) == bits)
    longest = F.max(F.struct(F.length("key"), F.col("host_length"), F.col("key"), F.col("verdict")))
    found = possible.join(listed, ["key", "cut", "host_length"]).groupBy("url").agg(longest.alias("best")) \
        .select("url", F.col("best.key").alias("rule"), F.col("best.verdict").alias("verdict"))
    return judged.join(found, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
