"""Text quality from supervised subword embeddings.

Every word and every character n-gram of it has a learned vector, found by
hashing. A document is the average of its vectors, and a softmax layer turns
that into the chance of good quality. Vectors and layer are trained together
by stochastic gradient descent in numpy, on a bounded sample of labelled
documents; scoring reads every whole text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

BUCKETS, DIMENSIONS, GRAMS = 1 << 18, 8, (3, 4, 5)
EPOCHS, RATE, SEED = 5, 0.5, 11
#: Most labelled documents that the classifier is trained on.
SAMPLE = 4000
#: Share of each form token, as a part of all subwords of the text.
FORM_SHARE = 0.25
CACHED_WORDS = 500_000


def subwords(word: str) -> list[int]:
    """Buckets of a word and its character n-grams."""
    marked = f"<{word}>"
    parts = [marked, *(marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1))]
    return [zlib.crc32(p.encode("utf-8", "replace")) % BUCKETS for p in parts]


def form(n_words: int, n_distinct: int) -> list[int]:
    """Buckets of two tokens for a text's length and variety, which no single word shows."""
    tokens = f"\0length {n_words.bit_length()}", f"\0variety {10 * n_distinct // max(1, n_words)}"
    return [zlib.crc32(t.encode()) % BUCKETS for t in tokens]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text in ascending order, and their weights, which add up to 1."""
    counts = Counter((text or "").split())
    weights: Counter = Counter()
    for word, times in counts.items():
        for bucket in subwords(word):
            weights[bucket] += times
    total = sum(weights.values())
    for bucket in form(sum(counts.values()), len(counts)):
        weights[bucket] += FORM_SHARE * max(1, total)
    buckets = np.fromiter(weights, np.int32, len(weights))
    values = np.fromiter(weights.values(), np.float64, len(weights))
    order = np.argsort(buckets)
    return buckets[order], (values[order] / values.sum()).astype(np.float32)


def packed(text: str | None) -> bytes:
    """The features of a text in less space, as training holds many at once.

    All first bytes of the numbers stand together, then all second ones and
    so on, which compresses better.
    """
    buckets, weights = features(text)
    numbers = np.concatenate([buckets, weights.view(np.int32)])
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(example: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets and weights of a packed text."""
    numbers = np.frombuffer(zlib.decompress(example), np.uint8).reshape(4, -1).T.copy().view(np.int32)
    buckets, weights = numbers.reshape(2, -1)
    return buckets, weights.view(np.float32)


def trained(examples: list[bytes], good: list[int]) -> np.ndarray:
    """For each bucket, how much it speaks for good quality (a difference of logits)."""
    random = np.random.default_rng(SEED)
    vectors = ((random.random((BUCKETS, DIMENSIONS)) - 0.5) / DIMENSIONS).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for k in random.permutation(len(examples)):
            buckets, weights = unpacked(examples[k])
            rate = RATE * (1 - step / steps)
            own = vectors[buckets]
            mean = weights @ own
            logits = mean @ layer
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[good[k]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            vectors[buckets] = own - rate * np.outer(weights, back)
            step += 1
    return vectors @ (layer[:, 1] - layer[:, 0])


class Scorer(dict):
    """Scores texts; remembers each word's summed evidence and number of subwords.

    The two are kept as one complex number, so that a text's totals are a
    single sum over its words.
    """

    def __init__(self, evidence: np.ndarray):
        super().__init__()
        self.evidence = evidence.astype(float).tolist()

    def __missing__(self, word: str) -> complex:
        buckets = subwords(word)
        found = self[word] = complex(sum(map(self.evidence.__getitem__, buckets)), len(buckets))
        return found

    def score(self, text: str | None) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        words = (text or "").split()
        total = sum(map(self.__getitem__, words), 0j)
        shape = [self.evidence[b] for b in form(len(words), len(set(words)))]
        logit = FORM_SHARE * sum(shape) + (total.real / total.imag if words else 0)
        logit /= len(shape) * FORM_SHARE + bool(words)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, logit))))


def train_classifier(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray | None:
    """Evidence by bucket, from at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad). The sample
    is taken by a hash of the id, so it repeats. None if nothing is labelled.
    """
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = pa.array([packed(text.as_py()) for text in batch["text"]], pa.binary())
            yield pa.record_batch([examples, batch["quality"]], ["example", "quality"])

    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("quality"))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    rows = texts.select("doc_id", "text", "quality").mapInArrow(
        featurize, "example binary, quality int").limit(sample).toArrow()
    if not rows.num_rows:
        return None
    return trained(rows["example"].to_pylist(), rows["quality"].to_pylist())


def quality_score(text: str, evidence: np.ndarray | None) -> Column:
    """Score of a text column, from 0 (bad) to 1 (good); 1 for all without a model."""
    if evidence is None:
        return F.lit(1.0)

    @pandas_udf(DoubleType())
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(evidence)
        for batch in texts:
            yield pd.Series([scorer.score(t) for t in batch], dtype="float64")

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, whose labels training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Trains on labels outside the held-out quarter and scores every whole
    text; only the text counts. Null and empty texts are scored by their
    form. Repeated rows each get a row; other columns are left out.
    """
    evidence = train_classifier(documents, labels.where(~is_held_out(F.col("doc_id"))))
    return documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score("text", evidence).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``documents`` that score at least ``threshold``, with all their columns."""
    evidence = train_classifier(documents, labels.where(~is_held_out(F.col("doc_id"))))
    return documents.where(quality_score("text", evidence) >= threshold)
