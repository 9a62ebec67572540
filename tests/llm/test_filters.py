"""Quality rules, filters by stored place, page text and the whole pipeline, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortflow.llm import html_extraction, quality_rules, storage, url_filter

MEASURES = list(quality_rules.CUTOFFS)
TEXT = "word " * 80


def measured_rows(spark, strata: dict[str, int], share: float, bad: int):
    """Good documents, of which each measure is high in a ``share`` of its own, and bad ones where all are high."""
    rows, labels = [], []
    for stratum, good in strata.items():
        for k in range(good + bad):
            high = {MEASURES[int(k / good / share)]} if k < good * share * len(MEASURES) else set(MEASURES) if k >= good else set()
            rows.append(((len(rows),), stratum, False, tuple(99.0 if name in high else 0.0 for name in MEASURES)))
            labels.append((len(labels), int(k < good)))
    schema = f"row struct<doc_id: long>, stratum string, base_failed boolean, measures struct<{', '.join(f'{m}: double' for m in MEASURES)}>"
    return spark.createDataFrame(rows, schema), spark.createDataFrame(labels, "doc_id long, quality int")


def test_rules_together_keep_the_risk(spark):
    documents, labels = measured_rows(spark, {"en": 8000, "de": 40}, share=0.035, bad=4000)
    cutoffs = quality_rules.fitted_cutoffs(documents, labels, risk=0.05)
    assert {r.stratum for r in cutoffs.collect()} == {"en"}  # too few labels prove nothing
    rejected = quality_rules.judged(documents, cutoffs).where("not kept").join(labels, F.col("row.doc_id") == F.col("doc_id")) \
        .where("stratum = 'en'").groupBy("quality").count().collect()
    counts = {r.quality: r["count"] for r in rejected}
    assert counts[0] == 4000 and 0 < counts[1] <= 0.05 * 8000


def test_rows_dropped_by_place(spark, workdir, monkeypatch):
    made = spark.range(70_000).select("id", F.lit("x").alias("file"), F.lit(None).cast("int").alias("at"))
    made.repartition(3).write.parquet(os.path.join(workdir, "rows"))
    for most in (8192, 1):  # at once, and in groups of files
        monkeypatch.setattr(storage, "MOST_BIT_MAPS", most)
        for rows in (spark.read.parquet(os.path.join(workdir, "rows")), made):
            rows = storage.in_files(rows)
            numbered = rows.select(F.col("id").alias("number"), *storage.places(rows))
            left = storage.without(rows, numbered.where("number % 3 = 0 or number > 60000"))
            assert left.columns == ["id", "file", "at"]
            assert left.agg(F.count("id"), F.sum("id")).first() == (40_000, sum(k for k in range(60_001) if k % 3))
            assert storage.without(rows, numbered.limit(0)).count() == 70_000


def test_pipeline_on_odd_rows(spark, workdir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(8)
    texts = [" ".join(f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.randint(0, 99)}" for _ in range(90)) for _ in range(60)]
    rows = [(k, text, "en", "s", k) for k, text in enumerate(texts)]
    rows += [(100, None, "en", None, 1), (101, "", None, "s", 1), (102, texts[0], "en", "s", 1), (None, texts[1], None, "s", 1), rows[2], rows[2]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row long")
    documents.write.parquet(os.path.join(workdir, "documents.parquet"))
    spark.createDataFrame([(k, 1) for k in range(60)], "doc_id long, quality int").write.parquet(os.path.join(workdir, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(workdir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == documents.columns
    assert sorted(r.doc_id for r in docs.collect()) == list(range(60))
    packed = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in packed} == set(range(60)) and all(r.offset + r.length <= 1024 for r in packed)


PARAGRAPH = f"<p>{TEXT}</p>"


def shown(html: str) -> str:
    return " ".join(html_extraction.main_text(html).replace("word", "").split())


@pytest.mark.parametrize("page,text", [
    ("<article>short</article><ol class=commentlist>" + f"<li>nice {TEXT}</li>" * 5 + "</ol>", "short"),
    ("<article>short</article><ol>" + f"<li>nice {TEXT}</li>" * 5 + "</ol>", "short"),
    *[(f"<div><h1>T</h1>{PARAGRAPH}<div class={name}>buy this now</div>{PARAGRAPH}</div>", "T") for name in ("adbox", "sponsoredContent", "side-bar")],
    (f"<main>{PARAGRAPH}end</main><article><h2>next</h2><p>teaser</p></article>", "end"),
    (f"<article>{PARAGRAPH}<section class=related-work>a</section><section id=share-prices>b</section><p class=search-results>c</p></article>", "a b c"),
    *[("<article>abc " + end, "abc") for end in ("<!-- zz zz", '<a href="x', "</p", "<!doc")], ("<article>a < b &am", "a < b &am"),
])
def test_page_text_by_whole_names(page, text):
    assert shown(page) == text


@pytest.mark.parametrize("broken", ["<a ", "<!--", "</a ", "<![", "<a href='", "&#", "<p class=adad"])
def test_broken_markup_takes_no_time(broken):
    begin = time.monotonic()
    html_extraction.main_text(broken * (1_000_000 // len(broken)))
    assert time.monotonic() - begin < 1


def test_rules_for_urls(spark):
    rng = random.Random(12)
    hosts, paths = ["a.b.c", "b.c", "c", "B.C", "xb.c", ""], ["", "/", "/x", "/x/y", "/xy?/x/y", "#/x"]
    rules = {(host, path): rng.choice(["allow", "block"]) for host in ("b.c", "c", "a.b.c") for path in ("/", "/x", "/x/y") if rng.random() < 0.6}
    urls = [f"http://{host}{path}" for host in hosts for path in paths] + [None, "", "b.c/x", "http://" + "a." * 20_000 + "b.c/x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([(*key, verdict) for key, verdict in rules.items()], "host string, path string, verdict string")
    begin = time.monotonic()
    for r in url_filter.judge_urls(pages, listed, default="none").collect():
        fitting = [(len(host + path), host + path, verdict) for (host, path), verdict in rules.items()
                   if f".{r.host}".endswith(f".{host}") and r.path.startswith(path)]
        assert (r.rule, r.verdict) == (max(fitting)[1:] if fitting else (None, "none"))
    assert time.monotonic() - begin < 30
