"""Collocations: phrases whose words occur together far more often than apart.

A phrase of two or three words scores ``1000000 * a * a / (l * r)``, where
``a`` counts the phrase and ``l`` and ``r`` the two parts it is cut into; the
weakest cut counts. The best phrases of each language are found by
branch-and-bound growth. No extension of a pair can score more than the share
of its first word's occurrences that the pair makes up, so only pairs whose
bound reaches the score of the last place are grown, best bounds first, until
no other pair could still change the result.

Texts are counted where they lie. Each task sends partial counts, and which
pairs to grow is told to the tasks by a bit map of fixed size: a false hit
only counts a phrase that was not needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

LEAST, BEST, COVERED = 10, 2000, 50
#: Bytes of text that a task counts before it sends what it found.
CHUNK = 1 << 23
#: Words, phrases and rows that a task handles at once while it counts a chunk.
STEP = 1 << 16
#: Size of the bit map of phrases to grow, as a power of two.
MAP_BITS = 26
END = b"\xff"  # ends a piece of text; never part of a UTF-8 text
PIECE_END = re.compile(rb"[.,;:!?\x0a-\x0d]")
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)
COUNTS = "lang string, w1 string, w2 string, w3 string, a long"


class Numbered(dict):
    """Numbers words 1, 2, ... as they come; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def parts(text: bytes) -> Iterator[bytes]:
    """The text itself, or if it is longer than ``CHUNK``, parts of it that end with a piece."""
    at = 0
    while len(text) - at > CHUNK and (end := PIECE_END.search(text, at + CHUNK)):
        yield text[at:end.start()]
        at = end.end()
    yield text[at:] if at else text


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Languages and their joined texts, about ``CHUNK`` bytes at once."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            for part in parts(text):
                waiting.setdefault(lang, []).append(part)
                size += len(part) + 1
                if size >= CHUNK:
                    yield from ((key, END.join(texts)) for key, texts in waiting.items())
                    waiting, size = {}, 0
    yield from ((key, END.join(texts)) for key, texts in waiting.items())


def numbered_words(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The words of a text as numbers, with 0 between pieces, and what the numbers mean."""
    vocabulary = Numbered({END: 0})
    text = text.lower().translate(PIECE_ENDS)
    numbers, at = [np.zeros(0, np.int32)], 0
    while at < len(text):
        # The words themselves take many times the room of the text, so they are made in steps that end with a piece.
        end = text.find(END, at + STEP)
        words = text[at:end if end > 0 else len(text)].replace(END, b" \xff ").split()
        numbers.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
        at = end if end > 0 else len(text)
    return np.concatenate(numbers), list(vocabulary)


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(word, 42) for word in words), np.uint64, len(words))


def in_map(keys: np.ndarray, bit_map: np.ndarray) -> np.ndarray:
    keys = keys & np.uint64((1 << MAP_BITS) - 1)
    return (bit_map[keys >> np.uint64(6)] >> (keys & np.uint64(63))) & np.uint64(1) != 0


def in_steps(columns: np.ndarray) -> Iterator[np.ndarray]:
    """The columns of a table, ``STEP`` at a time; at least one part, which may be empty."""
    return (columns[:, at:at + STEP] for at in range(0, max(1, columns.shape[1]), STEP))


def phrase_counts(documents: DataFrame, size: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """How often each phrase of ``size`` words occurs, as ``lang, w1, w2, w3, a``.

    ``documents`` has ``lang`` and ``text``, both without nulls. ``wanted``
    gets the hashes of the words of all phrases, one row for each place in the
    phrase, and says which phrases to count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in chunks(batches):
            words, meaning = numbered_words(text)
            windows = np.stack([words[k:len(words) - size + 1 + k] for k in range(size)]) if len(words) >= size \
                else np.zeros((size, 0), np.int32)
            windows = windows[:, windows.all(axis=0)]
            if wanted:
                hashed = hashes(meaning)
                windows = np.concatenate([some[:, wanted(hashed[some])] for some in in_steps(windows)], axis=1)
            # Phrases are told apart by one number, made word by word.
            keys = windows[0].astype(np.int64)
            for k in range(1, size):
                if k > 1:
                    keys = np.unique(keys, return_inverse=True)[1]
                keys = (keys << 32) | windows[k]
            _, first, times = np.unique(keys, return_index=True, return_counts=True)
            names = pa.array(meaning, pa.binary()).view(pa.string())
            for found in in_steps(np.stack([first, times])):
                places = [names.take(pa.array(windows[k][found[0]])) if k < size else pa.nulls(found.shape[1], pa.string()) for k in range(3)]
                yield pa.record_batch([pa.array([lang] * found.shape[1], pa.string()), *places, pa.array(found[1])],
                                      ["lang", "w1", "w2", "w3", "a"])

    return documents.select("lang", "text").mapInArrow(count, COUNTS).groupBy("lang", "w1", "w2", "w3").agg(F.sum("a").alias("a"))


def bit_map(key: Column, rows: DataFrame) -> np.ndarray:
    """A map of ``2 ** MAP_BITS`` bits with those of all ``key`` hashes set."""
    low = key.bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    bits = rows.select(F.shiftright(low, 6).alias("at"), low.bitwiseAND(F.lit(63)).cast("int").alias("bit")) \
        .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return out


def ratio(a: Column, left: Column, right: Column) -> Column:
    """``1000000 * a * a / (left * right)`` without its fraction, exact for any counts."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide(a).cast("decimal(15,0)") * wide(a).cast("decimal(15,0)"),
                           wide(left) * wide(right))


def scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``lang, w1, w2, a, l, r, score, bound``; no phrase that starts with the pair scores above ``bound``."""
    left = words.select("lang", "w1", F.col("a").alias("l"))
    right = words.select("lang", F.col("w1").alias("w2"), F.col("a").alias("r"))
    return pairs.select("lang", "w1", "w2", "a").join(left, ["lang", "w1"]).join(right, ["lang", "w2"]).select(
        "lang", "w1", "w2", "a", "l", "r", ratio(F.col("a"), F.col("l"), F.col("r")).alias("score"),
        F.expr("1000000 * a div l").alias("bound"))


def scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of phrases of three words, by their weakest cut."""
    front = pairs.select("lang", "w1", "w2", F.col("a").alias("f12"), F.col("l").alias("f1"))
    back = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23"), F.col("r").alias("f3"))
    cut = lambda left, right: F.struct(ratio(F.col("a"), F.col(left), F.col(right)).alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))
    found = triples.join(front, ["lang", "w1", "w2"]).join(back, ["lang", "w2", "w3"]) \
        .withColumn("one", cut("f1", "f23")).withColumn("two", cut("f12", "f3"))
    weakest = F.when(F.col("one.score") <= F.col("two.score"), F.col("one")).otherwise(F.col("two"))
    return found.withColumn("cut", weakest).select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")


def surviving_pairs(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """The ``pairs`` that no phrase of three words covers in half of their occurrences or more."""
    inside = triples.select("lang", F.inline(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))), "a") \
        .groupBy("lang", "w1", "w2").agg(F.max("a").alias("_longer"))
    return pairs.join(inside, ["lang", "w1", "w2"], "left").where(F.coalesce(100 * F.col("_longer") < COVERED * F.col("a"), F.lit(True))) \
        .select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", "l", "r", "score")


def score_at(rows: DataFrame, place: int) -> DataFrame:
    """``lang, last``: the score in this place of each language that has so many rows."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    return rows.select("lang", "score").withColumn("_place", F.row_number().over(order)).where(F.col("_place") == place) \
        .select("lang", F.col("score").alias("last"))


def collocations(documents: DataFrame, best: int = BEST, least: int = LEAST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Pieces of text end at ``. , ; : ! ?`` and line ends, and phrases stay
    within a piece; words are separated by spaces and tabs; A-Z are
    lower-cased. Phrases that occur fewer than ``least`` times take no part,
    nor do pairs that a phrase of three words covers in at least half of
    their occurrences. Equal scores rank by count, then by phrase. ``n`` is the number
    of words in the language. A null language counts as ``und``, a null text
    as empty; repeated rows count each; other columns are left out.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    every_word = saved(phrase_counts(texts, 1), "words")
    words = every_word.where(F.col("a") >= least)
    frequent = bit_map(F.xxhash64("w1"), words)
    pairs = saved(scored_pairs(phrase_counts(texts, 2, lambda h: in_map(h, frequent).all(axis=0)).where(F.col("a") >= least), words), "pairs")

    # Start where the pairs alone would fill twice the places, as some will be covered.
    pending = pairs.select("lang").distinct().join(score_at(pairs, 2 * best), "lang", "left") \
        .select("lang", F.coalesce("last", F.lit(0)).alias("reach"), F.lit(None).cast("long").alias("done"))
    grown: list[DataFrame] = []
    while True:
        reach = saved(pending, "reach")
        frontier = pairs.join(reach, "lang").where("bound >= reach and (done is null or bound < done)")
        to_grow = bit_map(F.shiftleft(F.xxhash64("w1"), 1).bitwiseXOR(F.xxhash64("w2")), frontier)
        near = lambda h: in_map((h[0] << np.uint64(1)) ^ h[1], to_grow) | in_map((h[1] << np.uint64(1)) ^ h[2], to_grow)
        grown.append(saved(phrase_counts(texts, 3, lambda h: in_map(h, frequent).all(axis=0) & near(h)).where(F.col("a") >= least), "triples"))
        triples = reduce(DataFrame.union, grown).distinct()
        settled = pairs.join(reach, "lang").where("bound >= reach")
        phrases = saved(surviving_pairs(settled, triples).union(scored_triples(triples, pairs)
                                                                .select("lang", "phrase", "a", "l", "r", "score")), "phrases")
        pending = reach.join(score_at(phrases, best), "lang", "left") \
            .select("lang", F.coalesce("last", F.lit(0)).alias("last"), "reach") \
            .select("lang", F.least("last", "reach").alias("reach"), F.col("reach").alias("done"))
        if pending.where("reach < done").isEmpty():
            break

    totals = every_word.groupBy("lang").agg(F.sum("a").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best) \
        .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
