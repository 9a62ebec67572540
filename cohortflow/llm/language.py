"""Language of texts: first the family, then one against one within it.

A text is a profile of hashed character n-grams. A softmax layer tells
language families apart, which is easy, and gives all its attention to that.
Each two languages of a family, which share much of their spelling, then have
a linear support vector machine of their own, and the language that wins most
of these duels is the answer. All models are trained in numpy on a bounded
sample of labelled texts; prediction reads every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Families of closely related languages; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa"),
    "uralic": ("fi", "et", "hu"),
}
UNKNOWN = "und"
#: Most texts that the models are trained on, dealt evenly among the languages.
SAMPLE = 2000
BITS = 12
#: Characters of a text whose n-grams are counted at once.
PIECE = 1 << 20
LETTERS = re.compile(r"[^\W\d_]+")


def profile(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of hashed 1-, 2- and 3-grams; None without a letter."""
    words = LETTERS.findall((text or "").lower())
    if not words:
        return None
    spaced = f" {' '.join(words)} "
    counts = np.zeros(1 << BITS)
    for at in range(0, len(spaced), PIECE):
        codes = np.frombuffer(spaced[at:at + PIECE + 2].encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        grams = codes[:PIECE]
        for n in range(3):
            if n:
                grams = (grams[:len(codes) - n] << np.uint64(21)) | codes[n:n + len(grams)]
            counts += np.bincount((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS), minlength=1 << BITS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    chances = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return chances / chances.sum(axis=-1, keepdims=True)


def softmax_layer(x: np.ndarray, classes: np.ndarray, n: int, steps: int = 200, rate: float = 20.0) -> np.ndarray:
    """Weights that predict ``classes`` (0 to n - 1), by gradient descent; each class counts the same."""
    wanted = np.eye(n, dtype=np.float32)[classes]
    share = (1 / (n * np.maximum(1, wanted.sum(axis=0))))[classes][:, None]
    weights = np.zeros((x.shape[1], n), np.float32)
    for _ in range(steps):
        weights -= rate * x.T @ ((softmax(x @ weights) - wanted) * share).astype(np.float32)
    return weights


def support_vector_machine(x: np.ndarray, signs: np.ndarray, cost: float = 10.0, passes: int = 20) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by dual coordinate descent."""
    random, weights = np.random.default_rng(7), np.zeros(x.shape[1], np.float32)
    duals, own = np.zeros(len(x)), (x * x).sum(axis=1) + 0.5 / cost
    for _ in range(passes):
        for k in random.permutation(len(x)):
            slope = signs[k] * (x[k] @ weights) - 1 + duals[k] * 0.5 / cost
            new = max(0.0, duals[k] - slope / own[k])
            weights += np.float32((new - duals[k]) * signs[k]) * x[k]
            duals[k] = new
    return weights


@dataclass
class LanguageModel:
    """Families (lists of languages), their softmax layer, and one machine for each pair of a family.

    The columns of ``layers`` are the families, then the pairs. A pair's
    machine is positive for its first language.
    """

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    layers: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is, from 0 to 1; ``und`` and 0 without a letter."""
        found = profile(text)
        if found is None or not self.families:
            return UNKNOWN, 0.0
        evidence = found @ self.layers
        chances = softmax(evidence[:len(self.families)])
        family = int(chances.argmax())
        duels: dict[str, list[float]] = {language: [] for language in self.families[family]}
        for (one, other), margin in zip(self.pairs, evidence[len(self.families):].tolist()):
            if one in duels:
                duels[one].append(margin)
                duels[other].append(-margin)
        best = max(duels, key=lambda language: (sum(m > 0 for m in duels[language]), sum(duels[language])))
        closest = min(duels[best], default=np.inf)
        return best, float(chances[family] / (1 + np.exp(-4 * max(closest, -50.0))))


def family_of(language: str) -> str:
    code = re.split("[-_]", language.lower())[0]
    return next((name for name, members in FAMILIES.items() if code in members), f"only {language}")


def fitted(profiles: np.ndarray, languages: list[str]) -> LanguageModel:
    """The model for labelled profiles; one without languages knows none."""
    names = np.array(languages, dtype=object)
    known = sorted(set(languages))
    groups: dict[str, list[str]] = {}
    for language in known:
        groups.setdefault(family_of(language), []).append(language)
    families = list(groups.values())
    if not families:
        return LanguageModel([], [], np.zeros((1 << BITS, 0), np.float32))
    number = {language: k for k, members in enumerate(families) for language in members}
    layers = [softmax_layer(profiles, np.array([number[name] for name in languages]), len(families))]
    pairs = [pair for members in families for pair in combinations(members, 2)]
    for one, other in pairs:
        duel = (names == one) | (names == other)
        layers.append(support_vector_machine(profiles[duel], np.where(names[duel] == one, 1.0, -1.0))[:, None])
    return LanguageModel(families, pairs, np.concatenate(layers, axis=1))


def train_languages(documents: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on at most ``sample`` rows of ``documents`` (``doc_id, text, lang``).

    Rows without a language or a letter take no part. Each language gives the
    same number of texts, if it has as many; they are taken by a hash of the
    id, so the choice repeats.
    """
    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, profile(text)) for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist())]
            rows = [(lang, found.astype(np.float16).tobytes()) for lang, found in rows if found is not None]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())],
                                  ["lang", "profile"])

    usable = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ids = usable.select("doc_id", "lang")
    languages = ids.select("lang").distinct().limit(sample).count()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ids.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= sample // max(1, languages)) \
        .limit(sample).select(F.col("doc_id").alias("_id")).distinct()
    rows = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"), "left_semi") \
        .select("lang", "text").mapInArrow(profiled, "lang string, profile binary").limit(sample).toArrow()
    order = sorted(zip(rows["lang"].to_pylist(), rows["profile"].to_pylist()))
    profiles = np.frombuffer(b"".join(found for _, found in order), np.float16).reshape(-1, 1 << BITS).astype(np.float32)
    return fitted(profiles, [lang for lang, _ in order])


def language_of(text: str, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct."""
    @pandas_udf("lang_pred string, score double")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(text) for text in batch], columns=["lang_pred", "score"])

    return predicted(text)


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of all ids, whose languages training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    Trains on the texts outside the held-out third that have a language.
    ``lang_pred`` is one of the learned languages, or ``und`` for a null text,
    one without a letter, and where nothing could be learned. Repeated rows
    each get a row; other columns are left out.
    """
    held_out = is_held_out(F.col("doc_id"))
    model = train_languages(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language_of("text", model).alias("_found")) \
        .select("doc_id", "held_out", "_found.*")
