"""Documents packed into token sequences: large items matched, small ones best-fit.

Pieces longer than a third of a sequence can share it with at most one other
such piece, so a greedy matching pairs the largest with the largest partner
that fits. Smaller pieces then fill the tightest gap that holds them. Only
the number of pieces of each length matters for that, so the plan is made
from a histogram with one entry per length, and every piece finds its place
in the plan by its rank among the pieces of its length.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

CAPACITY, END_ID = 1024, 2
CACHED_CHUNKS = 600_000
#: How byte-level BPE splits a text into the words that it encodes one by one.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space other than spaces and line breaks.
RARE_GAP = re.compile(r"[^\S \n]")


def byte_characters() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteEncoder(dict):
    """Token ids of a text as little-endian 32-bit bytes, for byte-level BPE.

    Texts are cut before each space. Their chunks, a word with the space
    before it, are encoded once and remembered, which gives the ids of the
    whole text because no token reaches over such a cut.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.uneven = ["  ", " \n", "\n ", *self.specials]
        byte_of = byte_characters()
        ranks = {bytes(map(byte_of.__getitem__, token)): n
                 for token, n in self.whole.get_vocab(with_added_tokens=False).items() if token not in self.specials}
        # The same vocabulary in a library that is much faster for single words.
        self.words = Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        found = self[chunk] = array("I", self.words.encode_ordinary(" " + chunk)).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        # Where a space meets other white space, a token can reach over the cut.
        if any(s in text for s in self.uneven) or text[:1].isspace() or text[-1:].isspace() or RARE_GAP.search(text):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > CACHED_CHUNKS:
            self.clear()
        first, *rest = text.split(" ")
        return array("I", self.words.encode_ordinary(first)).tobytes() + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def pieces_of(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's tokens.

    A document is its text's ids and a closing ``END_ID``. Longer documents
    are cut so that only the first piece may be shorter than ``capacity``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        for batch in batches:
            rows = []
            for k, text in enumerate(batch["text"]):
                ids = encoder.encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
                total = len(ids) // 4
                begin, end = 0, total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    rows.append((k, piece, begin, end - begin, zlib.crc32(ids[4 * begin:4 * end])))
                    begin, end = end, end + capacity
            at, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch([batch["doc_id"].take(pa.array(at)), pa.array(columns[0].astype(np.int32)),
                                   *map(pa.array, columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple]]:
    """Sequences for ``counts`` pieces of each length, as ``(number, runs)``.

    ``runs`` are ``(length, how many)`` in the order in which they stand in
    each of that number of equal sequences.
    """
    left = {n: c for n, c in counts.items() if c}
    open_: dict[int, list] = defaultdict(list)  # gap -> [number, runs]
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            mate = next((m for m in large if left[m] and n + m <= capacity and (m != n or left[n] > 1)), None)
            if mate is None:
                number, runs = left[n], ((n, 1),)
            else:
                number = left[n] // 2 if mate == n else min(left[n], left[mate])
                runs = ((n, 2),) if mate == n else ((n, 1), (mate, 1))
                left[mate] -= number
            left[n] -= number
            open_[capacity - n - (mate or 0)].append((number, runs))
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            gap = next((g for g in range(n, capacity) if open_[g]), capacity)
            fits = gap // n
            number, runs = open_[gap].pop() if gap < capacity else (-(-left[n] // fits), ())
            used = min(number, left[n] // fits)
            if not used:  # the last few pieces share one sequence
                used, fits = 1, left[n]
            if number > used and gap < capacity:
                open_[gap].append((number - used, runs))
            open_[gap - fits * n].append((used, (*runs, (n, fits))))
            left[n] -= used * fits
    return [x for gap in sorted(open_) for x in open_[gap]]


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Adds them to the columns of :func:`pieces_of`. A null text is packed as
    an empty one, repeated rows are packed each on their own, and other
    columns are left out. Sequences are filled without gaps from offset 0.
    """
    spark = documents.sparkSession
    buckets = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = saved(pieces_of(documents, tokenizer, capacity).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)).cast("int")), "pieces")
    # A frequent length spreads over buckets: a rank is that in the bucket
    # plus the pieces of the same length in the buckets before.
    counts = saved(pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    ranked = pieces.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")) - 1) \
        .join(counts.select("length", "bucket", before.alias("before")), ["length", "bucket"])

    # One row per length, at most ``capacity``.
    plan = plan_sequences({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    places, base = defaultdict(list), 0  # by length: pieces before, first sequence, pieces in each, offset
    taken: dict[int, int] = defaultdict(int)
    for number, runs in plan:
        offset = 0
        for n, times in runs:
            places[n].append((taken[n], base, times, offset))
            taken[n] += number * times
            offset += n * times
        base += number
    places = {n: np.array(x).T for n, x in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for n in np.unique(length):
                own = length == n
                earlier, first, times, start = places[n]
                run = np.searchsorted(earlier, rank[own], side="right") - 1
                within = rank[own] - earlier[run]
                sequence[own] = first[run] + within // times[run]
                offset[own] = start[run] + within % times[run] * n
            yield pa.record_batch([*[batch[c] for c in kept], pa.array(sequence), pa.array(offset)],
                                  [*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*kept, (F.col("rank") + F.col("before")).alias("rank")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
