"""Languages, collocations and periodic runs against direct versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import pytest

from cohortflow.llm import language, periodic_runs, phrases

SYLLABLES = {"en": "the ing and ion tha", "de": "ung sch ein der ich", "fr": "eau que les ment oi", "es": "cion los que ado ez"}


def made_up(lang: str, rng: random.Random, words: int = 40) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(k, made_up(lang := rng.choice("en de fr es".split()), rng), lang, lang) for k in range(400)]
    odd = [(1000, None, "en", ""), (1001, "", "en", ""), (1002, "12 !?", "fr", ""), (None, made_up("de", rng), None, "de"),
           (1003, made_up("es", rng) * 3000, None, "es"), rows[0]]
    documents = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, score string")
    found = language.predict_languages(documents).collect()
    assert len(found) == len(rows) + len(odd)
    expected = {row[0]: row[3] or "und" for row in [*rows, *odd]}
    assert all(r.lang_pred == expected[r.doc_id] and 0 <= r.score <= 1 for r in found)
    assert 100 < sum(r.held_out for r in found) < 170


def test_languages_without_examples(spark):
    documents = spark.createDataFrame([(1, "words", None), (2, None, "en")], "doc_id long, text string, lang string")
    for rows in (documents, documents.limit(0)):
        assert {r.lang_pred for r in language.predict_languages(rows).collect()} <= {"und"}
    only = spark.createDataFrame([(k, "words", "xx") for k in range(20)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.predict_languages(only).collect()} == {"xx"}


def direct_collocations(rows, best: int, least: int) -> list[tuple]:
    counts, found = defaultdict(Counter), []
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    for lang, own in counts.items():
        longer = defaultdict(int)
        for phrase, a in own.items():
            if len(phrase) == 3 and a >= least:
                for pair in (phrase[:2], phrase[1:]):
                    longer[pair] = max(longer[pair], a)
        ranked = []
        for phrase, a in own.items():
            if len(phrase) > 1 and a >= least and not (len(phrase) == 2 and 100 * longer[phrase] >= 50 * a):
                cuts = [(10 ** 6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        n = sum(a for phrase, a in own.items() if len(phrase) == 1)
        found += [(lang, k, phrase.decode(), -a, l, r, n, -score) for k, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(found)


def test_words_are_numbered_in_little_memory():
    text = b"Some words, made up for the test; they go on. " * 50_000
    tracemalloc.start()
    numbers, meaning = phrases.numbered_words(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * len(text)
    assert [meaning[n] for n in numbers[:13]] == b"some words \xff made up for the test \xff they go on \xff".split()
    assert len(numbers) == 13 * 50_000 and (numbers.reshape(-1, 13) == numbers[:13]).all()


@pytest.mark.parametrize("best", [3, 12, 2000])
def test_collocations(spark, monkeypatch, best):
    monkeypatch.setattr(phrases, "CHUNK", 500)  # many partial counts, and texts cut at the ends of pieces
    rng = random.Random(best)
    words = ["a", "B", "b", "É", "é", "x y", "q\x00", "#", "new", "york", "city"]
    texts = [" ".join(rng.choice([rng.choice(words), "new york city", "a\tb", ". "]) for _ in range(rng.randint(0, 400))) for _ in range(40)]
    rows = [(k, rng.choice(["en", "fr", None, "und"]), text, "clash") for k, text in enumerate([*texts, None, "", texts[0]])]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string, w1 string")
    found = sorted(tuple(r) for r in phrases.collocations(documents, best=best, least=3).collect())
    assert found == direct_collocations([row[1:3] for row in rows], best, 3)
    assert phrases.collocations(documents.limit(0)).isEmpty()


def direct_runs(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            if len(stretch) >= max(6, 4 * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_periodic_runs_of_random_words():
    rng = random.Random(9)
    for _ in range(3000):
        words: list[str] = []
        while len(words) < rng.choice([5, 12, 40, 80]):
            words += rng.choices("abcdefgh", k=1) if rng.random() < 0.5 else rng.choices("abc", k=rng.randint(1, 4)) * rng.randint(1, 7)
        runs, collapsed = periodic_runs.text_runs(" \n".join(words).encode())
        assert runs == direct_runs(words)
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert collapsed.decode() == " ".join(w for k, w in enumerate(words) if k not in repeats)


def test_periodic_runs_of_documents(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "ho " * 6, "x"), (3, "ho " * 6, "x"), (None, "a b " * 4 + "c", "x"), (4, "ha " * 5, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((r.doc_id or 0, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(documents).collect())
    assert found == [(0, [(0, 8, 2)], "a b c"), (1, [], ""), (2, [], ""), (3, [(0, 6, 1)], "ho"), (3, [(0, 6, 1)], "ho"), (4, [], "ha ha ha ha ha")]
    assert periodic_runs.periodic_runs(documents.limit(0)).isEmpty()


@pytest.mark.parametrize("words", [["a"] * 200_000, [str(k % 7001) for k in range(400_000)], (["ha"] * 6 + list("bcdef")) * 20_000])
def test_long_texts_take_seconds(words):
    begin = time.monotonic()
    runs, _ = periodic_runs.text_runs(" ".join(words).encode())
    assert runs and time.monotonic() - begin < 20
