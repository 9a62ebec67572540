"""Corpus operators against brute force, on small rows made up for the tests.

Each table has nulls, empty texts, repeats and an extra column whose name an
operator could use itself.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from array import array
from itertools import combinations

import numpy as np
import pytest

from cohortflow.llm import (bpe, components, embedding_dedup, html_extraction, packing, quality_classifier, quality_rules,
                            sharding, simhash, url_filter, warc)

WORDS = [f"w{k}" for k in range(300)]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    long = [sentence(rng, n) for n in (60, 90, 700, 3000)]
    near = long[2].replace(" w7 ", " seven ", 1)
    return [None, "", " \n ", "one", "a b c\na b c\na b c", *long, near, long[0], long[0] + " <|endoftext|>\tend", "x  y é&&&\n"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, "en" if k % 2 else None, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "one", "en", "clash")], "doc_id long, text string, lang string, print string")


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<p>a &lt;b&gt;<b>c</b>\n d<p>e", "a <b>c d e"), ("<![odd <p>", ""),
    ("<nav><a>Home</a></nav><article><h1>T</h1><p>one<div class=ad>buy</div><p>two</article><footer>f</footer>", "T one two"),
    ("<div class='page sidebar-left'><main>body<section id=comments><p>nice!</section></main></div>", "body"),
    ("<article></article><div>other</div>", ""),
])
def test_main_text(html, text):
    assert html_extraction.main_text(html) == text


def paragraphs(*sizes):
    return "".join(f"<p>{str(k) * n}</p>" for k, n in enumerate(sizes))


def shown(html):
    """The first character of each word of the main text."""
    return "".join(word[0] for word in html_extraction.main_text(html).split())


@pytest.mark.parametrize("sizes", [(60, 120, 500, 450, 600, 380, 520, 90, 40), (100, 100, 100, 100, 5000, 100, 100, 100, 100)])
def test_short_paragraphs_stay_on_pages_without_article(sizes):
    page = f"<div><a>Home</a></div><div>{paragraphs(*sizes)}</div><div>z</div>"
    assert shown(page) == "012345678"


@pytest.mark.parametrize("page", [
    "<main><p>000</p>{}<article>3</article></main>",
    "<main><article><p>000</p></article><article>{}</article><article>3</article></main>",
    "<article><p>000</p></article><article>{}</article><article>3</article>",
])
def test_nested_and_sibling_articles_stay_together(page):
    assert shown(page.format("<p>" + "1" * 400 + "</p><p>2</p>")) == "0123"


@pytest.mark.parametrize("wrapper", [
    "<div class='elementor-widget-container'>{}</div>", "<article class='post comments-open'>{}</article>",
    "<div class='category-search'><article>{}</article></div>", "<form>{}</form>", "<div class=widget>{}</div>",
])
def test_names_of_a_wrapper_do_not_drop_the_article(wrapper):
    page = "<nav>x</nav>" + wrapper.format(paragraphs(300, 20, 400) + "<div class=ad>y</div>") + "<footer>z</footer>"
    assert shown(page) == "012"


def test_comments_longer_than_the_article_are_left_out():
    assert shown(f"<main><p>{'0' * 200}</p><div class=comments-area>{paragraphs(900, 900)}</div></main>") == "0"


@pytest.mark.parametrize("page", ["<article>{}{}{}</article>", "<div>{}{}{}</div>"])
def test_unnamed_link_lists_inside_the_article_are_left_out(page):
    links = "<div>" + "".join(f"<div><a href=/{k}>x{k}</a></div>" for k in range(6)) + "</div>"
    one, two = paragraphs(300, 30), "<p>2 <a href=/s>3</a></p>"
    assert shown(page.format(one, links, two)) == "0123"


def test_repeated_window_words(spark, documents, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(documents, labels).collect()}
    assert len(got) == len(texts) + 1
    for k, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + d for i, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
        assert (got[k].n_words, got[k].n_repeat_words) == (len(words), len(covered)), k
        assert got[k].kept == (not got[k].base_failed)


def test_binomial_tail(spark):
    from math import comb

    from pyspark.sql import functions as F
    cases = [(10, 0), (200, 3), (900, 20), (500, 60)]
    got = spark.createDataFrame(cases, "n long, k long").select("n", "k", quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.05).alias("p"))
    for n, k, p in got.collect():
        exact = sum(comb(n, i) * 0.05 ** i * 0.95 ** (n - i) for i in range(k + 1)) if k < 0.05 * n else 1
        assert p == pytest.approx(exact, rel=1e-6)


def test_classifier_learns_from_labels_and_keeps_all_rows(spark):
    rng = random.Random(3)
    rows = [(k, sentence(rng, 40) + " spam###" * (8 * (k % 2))) for k in range(240)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1 - k % 2) for k, _ in rows], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs, labels).collect()
    held_out = [r for r in scored if r.held_out]
    assert len(scored) == 241 and len(held_out) > 30
    assert np.mean([r.predicted == 1 - r.doc_id % 2 for r in held_out]) > 0.95
    assert all(r.score == 1 for r in quality_classifier.score_quality(docs, labels.limit(0)).collect())


def test_training_examples_are_held_in_less_space_without_loss(texts):
    for text in texts:
        for kept, whole in zip(quality_classifier.unpacked(quality_classifier.packed(text)), quality_classifier.features(text)):
            assert kept.dtype == whole.dtype and kept.tolist() == whole.tolist()
    assert len(quality_classifier.packed(texts[-5])) < sum(a.nbytes for a in quality_classifier.features(texts[-5]))


def test_classifier_trains_on_four_thousand_documents(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "trained", lambda examples, good: (len(examples), len(good)))
    docs = spark.range(4100).selectExpr("id as doc_id", "concat('text ', id) as text", "cast(id % 2 as int) as quality")
    assert quality_classifier.train_classifier(docs.drop("quality"), docs.drop("text")) == (4000, 4000)


def test_packing_fills_sequences_without_gaps(documents, texts, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    ids = {k: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}
    rows = packing.pack(documents, path).collect()
    for r in rows:
        if r.doc_id is not None:
            part = ids[r.doc_id][r.start:r.start + r.length]
            assert len(part) == r.length and zlib.crc32(array("I", part).tobytes()) == r.ids_crc32
    assert sum(r.length for r in rows if r.doc_id is not None) == sum(map(len, ids.values()))
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024


def test_prefix_encoder_equals_the_tokenizers_library(documents, texts, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    whole, own, rng = Tokenizer.from_file(path), bpe.PrefixEncoder(path), random.Random(2)
    odd = ["".join(rng.choice("abestrh ΣÉé́'1&\n<|>") for _ in range(40)) for _ in range(500)]
    for text in [t or "" for t in texts] + odd + ["ab" * 500]:
        want = whole.encode(text, add_special_tokens=False).ids
        ids = own.encode(text)
        assert array("I", ids).tolist() == want
        assert own.decode(ids) == whole.decode(want, skip_special_tokens=False)
    assert bpe.round_trip(documents, path).count() == len(texts) + 1


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {None: None, "no url": None, "http://A.org/xy?z": "a.org/x", "http://b.a.org/xy": "a.org/x", "http://a.org/y": "org/",
            "http://aa.org?x": None, "http://ba.org/x": "org/", "http://c.net/": None}
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate([*urls, "http://a.org/y"])], "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[k].rule for k in range(9)] == [*urls.values(), "org/"]
    assert [k for k in got if got[k].verdict == "block"] == [k for k in got if got[k].rule == "a.org/x"]


def components_by_hand(ids, linked):
    group = {i: i for i in ids}
    for a, b in linked:
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_every_pair_within_the_radius_shares_a_table():
    masks, rng = [m & (1 << 64) - 1 for m in simhash.covering_masks()], random.Random(1)
    for _ in range(5000):
        change = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not change & m for m in masks)


def test_simhash_groups(documents):
    rows = [r for r in simhash.near_duplicates(documents).collect() if r.doc_id is not None]
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    linked = [(a, b) for a, b in combinations(sorted(prints), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in rows} == components_by_hand(prints, linked)
    assert {(5, 10), (0, 1)} <= set(linked)
    assert simhash.first_of_each_group(documents).columns == documents.columns


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(8)
    one, two, three, four = (sentence(rng, 80) for _ in range(4))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, four), (5, four)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=lambda r: rows.index(tuple(r))) == [(1, one), (2, two), (None, three), (5, four)]


def test_components_of_a_chain_and_a_star(spark):
    linked = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    got = components.connected_components(spark.createDataFrame(linked, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}}


def test_archives_give_back_every_page(spark, workdir):
    same = "<p>" + "x" * 200
    pages = [(5, "http://a/ b", same), (3, None, same), (4, "u", None), (6, "u", ""), (9, "é", "é\r\n\r\n"),
             ((1 << 60) + 1, "u", "large"), (None, "u", same)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), workdir)
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert got[5].record_type == "revisit" and got[5].refers_to == 3 and got[5].payload_bytes == 203
    for page_id, url, html in pages:
        payload = (html or "").encode()
        assert got[page_id].url == url and got[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
        assert page_id == 5 or bytes(got[page_id].payload) == payload


def test_embedding_links(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    points = np.concatenate([base, base[:20] + 0.05 * rng.normal(size=(20, 16)), base[:5]]).astype("float32")
    rows = [(k, k % 2, v.tolist(), "clash") for k, v in enumerate(points)]
    rows += [(90, 0, None, ""), (91, 0, [0.0] * 16, ""), (92, None, rows[0][2], ""), (93, 0, [float("nan")] * 16, ""), (94, 0, [1.0], "")]
    got = embedding_dedup.near_duplicate_embeddings(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, first string"))
    got = {r.vec_id: r for r in got.collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    linked = [(a, b) for a, b in combinations(range(len(points)), 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    assert {k: r.component_id for k, r in got.items()} == components_by_hand(got, linked)
    assert all(r.n_links == sum(k in pair for pair in linked) for k, r in got.items())


def test_shards_are_even_and_rebalancing_edits_the_map(spark, workdir):
    rng = random.Random(1)
    docs = spark.createDataFrame([(k, "x" * rng.randint(0, 500)) for k in range(4000)] + [(None, None)], "doc_id long, text string")
    path = os.path.join(workdir, "map")
    before = sharding.shard_documents(docs, 8, path).collect()
    sizes = [sum(r.size for r in before if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 600 and len(before) == 4001
    for s in range(8):
        slots = sorted(r.slot for r in before if r.shard == s)
        assert slots == list(range(len(slots)))
    after = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 8, path).collect()}
    assert after == {r.doc_id: r.shard for r in before}
    assert sharding.latest_map(spark, path)[0] == 1


def test_empty_tables(spark, documents, tokenizers):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (simhash.near_duplicates(none), sharding.shard_documents(none), quality_rules.quality_verdicts(none, labels),
                   quality_classifier.score_quality(none, labels), packing.pack(none, os.path.join(tokenizers, "byte_bpe_50k.json")),
                   bpe.round_trip(none, os.path.join(tokenizers, "word_bpe_49k.json"))):
        assert result.count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    for result in (html_extraction.extract_main_text(pages), warc.archive_round_trip(pages),
                   url_filter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")),
                   embedding_dedup.near_duplicate_embeddings(vectors)):
        assert result.count() == 0
