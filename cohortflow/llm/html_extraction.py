"""Main text of web pages, from text-to-tag ratios of parser events.

The standard-library parser streams through a page and yields its blocks
(lines). Every block gets the ratio of its text to its tags; a Gaussian
kernel smooths the ratios along the page, and blocks above a threshold form
the content clusters. The clusters decide which element of the page holds the
article, which class names say nothing because the article itself stands under
them, and which lists inside it are mere links. All other blocks of that
element are kept, so a short paragraph inside the article is never lost.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead title tr ul".split())
# Elements that never hold article text.
SKIPPED = frozenset(
    "applet aside audio button canvas datalist dialog fieldset footer iframe math menu nav "
    "noframes noscript object script select style svg template textarea title video".split())
# Words in class, id or role that mark page layout; an <article> or <main>
# inside such an element is still the article.
LAYOUT_WORDS = frozenset(
    "aside banner breadcrumb breadcrumbs complementary contentinfo footer header masthead menu "
    "menubar nav navbar navigation sidebar toolbar topbar".split())
# Words that mark text which is not the page's own article wherever it stands.
FOREIGN_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts advertorial alert captcha comment comments consent "
    "cookie cookies dialog disqus gdpr login modal newsletter notice notices notification pager "
    "pagination paywall popup promo promoted promotion recommended related replies reply respond "
    "search share sharing signup social sponsor sponsored subscribe subscription widget".split())
# Words that say nothing about the text in an element, only about the box around it.
BOX_WORDS = (
    "area article articles bar block body bottom box button buttons center column container content feed form global "
    "google group holder icons inner item items left links list main module outer page panel post posts primary reader "
    "right secondary section side site slot stories this thread title top unit user wrap wrapper zone".split())
#: A longer name is made by a program and says nothing.
LONGEST_NAME = 40
# Elements that group paragraphs.
CONTAINERS = frozenset("article body center div form html main section".split())
# A start tag closes these open elements, up to the first of the given limits.
IMPLIED_END = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
}


def _naming(words: frozenset[str]) -> re.Pattern:
    """Matches names that one of the words makes up, alone or with other such words and words for a box."""
    any_word = "|".join(sorted({*words, *BOX_WORDS}, key=lambda w: (-len(w), w)))
    return re.compile(f"(?:{any_word})*?({'|'.join(sorted(words, key=lambda w: (-len(w), w)))})(?:{any_word})*[0-9]*")


NAMES_FOREIGN, NAMES_LAYOUT = _naming(FOREIGN_WORDS), _naming(LAYOUT_WORDS)


class Element(NamedTuple):
    tag: str
    parent: int
    region: int | None  # the outermost <article> or <main> around it, or itself
    marks: frozenset[tuple[str, bool]]  # words that speak against its text; True: firmly
    skipped: bool


class Line(NamedTuple):
    text: str
    tags: int
    links: int
    linked: int  # characters inside links
    element: int


class Blocks(HTMLParser):
    """Collects blocks as ``[text parts, tags, links, linked characters, element]``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1, None, frozenset(), False)]
        self.open: list[tuple[str, int]] = []  # name, element
        self.blocks: list[list] = []
        self.in_link = False
        self._start_block()

    def _start_block(self):
        self.blocks.append([[], 0, 0, 0, self.open[-1][1] if self.open else 0])

    def handle_starttag(self, tag, attrs):
        block = self.blocks[-1]
        block[1] += 1
        if tag in VOID:
            if tag in ("br", "hr"):
                block[0].append("\n")
            return
        if tag in BLOCKS:
            self._imply_ends(tag)
        at = self.open[-1][1] if self.open else 0
        outer = self.elements[at]
        attrs = dict(attrs)
        skipped = outer.skipped or tag not in ("html", "body") and (tag in SKIPPED or "hidden" in attrs)
        own = self._marks(tag, attrs, outer)
        marks, region = outer.marks | own if own else outer.marks, outer.region
        is_region = tag in ("article", "main") or attrs.get("role") == "main"
        if is_region:
            marks = frozenset(m for m in marks if m[0] not in LAYOUT_WORDS)  # page layout around the article
            region = len(self.elements) if region is None else region
        if tag in BLOCKS or own or is_region or skipped != outer.skipped:
            self.open.append((tag, len(self.elements)))
            self.elements.append(Element(tag, at, region, marks, skipped))
            self._start_block()
        if tag == "a":
            self.in_link = True
            self.blocks[-1][2] += 1

    def _marks(self, tag, attrs, outer) -> set[tuple[str, bool]]:
        """Words in the element's names that speak against its text; firmly, but for a form.

        Only a whole name counts: ``search-box`` does, ``search-results`` may
        be what the article is about.
        """
        if tag in ("html", "body"):
            return set()
        found = {("form", False)} if tag == "form" else set()
        if tag == "header" and outer.region is None:
            found.add(("header", True))
        for name in " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower().split() if attrs else ():
            name = re.sub("[^a-z0-9]+", "", name)
            if len(name) > LONGEST_NAME:
                continue
            match = NAMES_FOREIGN.fullmatch(name)
            if not match and tag not in ("article", "main"):
                match = NAMES_LAYOUT.fullmatch(name)
                if match and outer.region is not None and match[1] in ("banner", "header", "masthead"):
                    match = None  # the head of the article itself
            if match:
                found.add((match[1], True))
        return found

    def _imply_ends(self, tag):
        if self.open and self.open[-1][0] == "p":
            self.open.pop()
        names, limits = IMPLIED_END.get(tag, ((), ()))
        for k in range(len(self.open) - 1, -1, -1) if names else ():
            if self.open[k][0] in limits:
                break
            if self.open[k][0] in names:
                del self.open[k:]
                break

    def handle_endtag(self, tag):
        self.blocks[-1][1] += 1
        if tag == "a":
            self.in_link = False
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                self._start_block()
                return
        if tag in BLOCKS:
            self._start_block()

    def handle_data(self, data):
        self.blocks[-1][0].append(data)
        if self.in_link:
            self.blocks[-1][3] += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Pass over ``<![...>``, which browsers read as a comment."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing along the page; beyond its ends there is no text."""
    reach = max(1, math.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[reach:-reach]


def clusters(lines: list[Line], sigma: float) -> tuple[np.ndarray, float]:
    """Characters of each line that are in a content cluster, and the least ratio of one."""
    sizes = np.array([len(x.text) for x in lines])
    ratios = smoothed(sizes / np.array([max(1, x.tags) for x in lines]), sigma)
    least = min(ratios.mean(), ratios.std() or ratios.mean())
    return sizes * (ratios >= least), least


def without_marked(lines: list[Line], elements: list[Element], sigma: float) -> list[Line]:
    """The lines that no mark speaks against.

    A mark does not count if most of the clustered text stands under it: then
    it names a wrapper of the article. A firm one must have nearly all of it,
    and no <article> or <main> may have text outside the marks.
    """
    for firm, share in ((True, 0.9), (False, 0.5)):
        marks = [{m for m in elements[x.element].marks if m[1] == firm} for x in lines]
        present = set().union(*marks)
        if not present:
            continue
        if not firm or all(elements[x.element].marks or elements[x.element].region is None for x in lines):
            weights, _ = clusters(lines, sigma)
            present = {m for m in present
                       if sum(w for w, under in zip(weights, marks) if m in under) <= share * weights.sum()}
        lines = [x for x, under in zip(lines, marks) if not under & present]
    return lines


def totals(lines: list[Line], elements: list[Element], values: list[tuple[int, ...]]) -> np.ndarray:
    """For each element, the sum of the values of all lines inside it."""
    found = np.zeros((len(elements), len(values[0])), np.int64)
    np.add.at(found, [x.element for x in lines], values)
    sums = found.tolist()
    for e in range(len(elements) - 1, 0, -1):  # inner elements come after outer ones
        outer = sums[elements[e].parent]
        for k, value in enumerate(sums[e]):
            outer[k] += value
    return np.array(sums)


def inside(chosen: np.ndarray, elements: list[Element]) -> list[bool]:
    """For each element, whether it or one around it is chosen."""
    found = chosen.tolist()
    for e in range(1, len(elements)):
        found[e] = found[e] or found[elements[e].parent]
    return found


def in_article(lines: list[Line], elements: list[Element], weights: np.ndarray, least: float) -> list[Line]:
    """The lines of the element that holds the clustered text.

    That is the outermost <article> or <main> with most of it, together with
    its siblings of the same tag, as they are parts of one article. If more
    stands outside of these, and not as items of a list, as readers' comments
    do, it is the innermost container around all clustered lines that are
    dense themselves or a main heading.
    """
    regions: Counter = Counter()
    listed = inside(np.array([e.tag == "li" for e in elements]), elements)
    outside = 0
    for x, weight in zip(lines, weights):
        if elements[x.element].region is not None:
            regions[elements[x.element].region] += weight
        elif not listed[x.element]:
            outside += weight
    if regions and sum(regions.values()) >= outside:
        best = elements[max(regions, key=lambda r: (regions[r], -r))]
        return [x for x in lines if (r := elements[x.element].region) is not None
                and (elements[r].parent, elements[r].tag) == (best.parent, best.tag)]
    core = [bool(weight) and (len(x.text) >= least * max(1, x.tags) or elements[x.element].tag == "h1")
            for x, weight in zip(lines, weights)]
    held = totals(lines, elements, [(c, 1) for c in core])
    at = int(np.flatnonzero(held[:, 0] == sum(core))[-1]) if any(core) else 0
    while at and (elements[at].tag not in CONTAINERS or held[at, 1] == 1):
        at = elements[at].parent
    within = inside(np.arange(len(elements)) == at, elements)
    return [x for x in lines if within[x.element]]


def without_link_lists(lines: list[Line], elements: list[Element], least: float) -> list[Line]:
    """Leaves out elements of three or more links, hardly any other text and a ratio below the clusters'."""
    if sum(x.links for x in lines) < 3:
        return lines
    size, tags, links, linked = totals(lines, elements, [(len(x.text), *x[1:4]) for x in lines]).T
    listed = inside((links >= 3) & (linked >= 0.8 * size) & (size < least * tags), elements)
    return [x for x in lines if not listed[x.element]] or lines


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of one page, blocks joined by single spaces; empty if none."""
    if not html:
        return ""
    parser = Blocks()
    parser.feed(html)
    if re.match("<[a-zA-Z/!?]", parser.rawdata):
        parser.rawdata = ""  # the page ends within a tag or comment
    parser.close()
    elements = parser.elements
    lines = [Line(" ".join("".join(parts).split()), *rest) for parts, *rest in parser.blocks
             if not elements[rest[-1]].skipped]
    lines = without_marked([x for x in lines if x.text], elements, sigma)
    has_region = any(e.region is not None and not e.marks and not e.skipped for e in elements)
    if not lines or has_region and all(elements[x.element].region is None for x in lines):
        return ""
    weights, least = clusters(lines, sigma)
    lines = without_link_lists(in_article(lines, elements, weights, least), elements, least)
    return " ".join(x.text for x in lines)


@pandas_udf(StringType())
def main_text_of(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Reads ``page_id``, ``url`` and ``html``; other columns are left out. A
    page that is null, empty or holds no article has the empty text. Repeated
    rows are extracted each on their own. Needs no shuffle.
    """
    texts = pages.select("page_id", "url", main_text_of("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
