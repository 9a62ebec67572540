"""Stretches of a text that repeat the same words with a fixed period.

A run repeats its first words at least four times over. So each word of a run
occurs in it four times or more, and a word that is rarer in its segment of
the text belongs to no run: it splits the segment. Splitting goes on within
the parts until nothing is rare, which leaves little of an ordinary text. What
survives is scanned lag by lag. For a lag ``q`` only every ``q``-th place is
tested, by comparing hashes of whole blocks, and only hits are followed word
by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run repeats its period this often, and has this many words at least.
REPEATS, SHORTEST = 4, 6
#: Splits of one segment after which it is scanned as it is; the scan is right for any segment.
DEEPEST = 64
#: Places that are tested at once.
PLACES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
RUN_FIELDS = ("start", "length", "period")
RUN_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in RUN_FIELDS])


def surviving_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches in which every word occurs at least ``REPEATS`` times."""
    stable, open_ = [], [(0, len(words), 0)]
    while open_:
        begin, end, depth = open_.pop()
        if end - begin < SHORTEST:
            continue
        _, own, times = np.unique(words[begin:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(times[own] < REPEATS)
        if not len(rare) or depth == DEEPEST:
            stable.append((begin, end))
            continue
        edges = np.concatenate([[-1], rare, [end - begin]])
        for k in np.flatnonzero(np.diff(edges) > SHORTEST):
            open_.append((begin + int(edges[k]) + 1, begin + int(edges[k + 1]), depth + 1))
    return stable


def runs_of_segment(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs among the (numbered) words.

    A run of period ``q`` has a place divisible by ``q`` from which two
    blocks of ``2 * q`` words, ``q`` apart, are equal. A hit inside a known
    run of a smaller period repeats that run and is passed over.
    """
    n = len(words)
    powers = np.multiply.accumulate(np.full(n, BASE))
    codes = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    reach = np.zeros(n, np.int64)  # where the longest known run over a place ends
    found, lag = [], 1
    while REPEATS * lag <= n:
        upto = lag + max(1, PLACES * lag // n)
        lags = np.arange(lag, min(upto, n // REPEATS + 1))
        tests = (n - 3 * lags) // lags + 1
        q = np.repeat(lags, tests)
        at = q * (np.arange(len(q)) - np.repeat(np.cumsum(tests) - tests, tests))
        same = (prefix[at + 2 * q] - prefix[at]) * powers[q - 1] == prefix[at + 3 * q] - prefix[at + q]
        q, at = q[same], at[same]
        while len(q):
            new = reach[at] < at + 3 * q
            q, at = q[new], at[new]
            if not len(q):
                break
            now, period = at[q == q[0]], int(q[0])
            breaks = np.concatenate([[-1], np.flatnonzero(words[:-period] != words[period:]), [n - period]])
            next_break = np.searchsorted(breaks, now)
            for k in np.unique(next_break).tolist():
                start, end = int(breaks[k - 1]) + 1, int(breaks[k]) + period
                if end - start >= max(SHORTEST, REPEATS * period):
                    found.append((start, end - start, period))
                    np.maximum(reach[start:end], end, out=reach[start:end])
            q, at = q[q > period], at[q > period]
        lag = int(lags[-1]) + 1
    return found


def text_runs(text: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
    """All runs of a text by start and period, and its words without the repeats.

    A word is a repeat if some run holds it after that run's first period.
    """
    words = text.split()
    numbers: dict[bytes, int] = {}
    numbered = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    runs = sorted((begin + start, length, period) for begin, end in surviving_segments(numbered)
                  for start, length, period in runs_of_segment(numbered[begin:end]))
    runs.sort(key=lambda run: (run[0], run[2]))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words)


def longest(runs: str | Column) -> Column:
    """The longest run of an array; the first by start, then by period, of equal ones. Null if there is none."""
    key = lambda r: F.struct(-r["length"], r["start"], r["period"])
    best = F.array_min(F.transform(runs, key))
    return F.when(best.isNotNull(), F.struct(best["start"].alias("start"), (-best["col1"]).alias("length"), best["period"].alias("period")))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every document.

    Words are separated by white space and numbered from 0. ``runs`` holds
    ``start, length, period`` of each stretch that repeats its first
    ``period`` words at least four times and has six words or more, by start;
    ``collapsed`` is the text without the repeats, its words joined by single
    spaces. A null text has no words. Repeated rows each get a row; other
    columns are left out.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_runs(text or b"") for text in batch["text"].cast(pa.binary()).to_pylist()]
            runs = pa.array([[dict(zip(RUN_FIELDS, run)) for run in runs] for runs, _ in found],
                            pa.list_(pa.struct([(name, pa.int64()) for name in RUN_FIELDS])))
            collapsed = pa.array([text for _, text in found], pa.binary()).view(pa.string())
            yield pa.record_batch([batch["doc_id"], runs, collapsed], ["doc_id", "runs", "collapsed"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("runs", T.ArrayType(RUN_TYPE)),
                           T.StructField("collapsed", T.StringType())])
    return documents.select("doc_id", "text").mapInArrow(search, schema)
