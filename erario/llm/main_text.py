"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with its path of block elements from the root.
Blocks with the same path are judged together. A path scores by its text per
block, its punctuation per block and how little of it is link text. Scores are smoothed over paths
in the same container, lists and tables counted with the text around them, and paths far below the
page's best one are left out. In a marked article all paths are smoothed together, so short text stays and paths of links go.
Menus, forms, adverts and the like that are named as such never compete.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.common import vectorized, with_results

# Comments, whole elements without prose, tags, declarations, and a tag cut off by the end of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|title|iframe)\b[^<>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?/][^<>]*+>"
    r"|<[!?/a-z][^<>]*+\Z", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+)", re.I)

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp
    small span strike strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
# An open element of the first kind ends when one of its kind starts in the same list or table.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
            "th": ("tr", "table"), "option": ("select",)}
BOILERPLATE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement advertising banner sponsor sponsored promo nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager footer masthead sidebar aside widget related recommended share sharing social
    comment comments reply replies disqus cookie cookies consent notice notices alert popup modal overlay newsletter subscribe
    subscription login signup search form toolbar complementary contentinfo skip""".split())
COMMENT_NAMES = frozenset("comment comments reply replies disqus".split())
CONTENT_NAMES = frozenset("article main articlebody".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What an element tells about the text in it; the highest of all open elements counts.
PLAIN, HEADER, CONTENT, ARTICLE, BOILERPLATE = range(5)
# Class names that tell how a page is laid out, not what the element holds.
_LAYOUT = re.compile(r"(?:^|[-_])(?:has|with|without|no|layout|open|closed|enabled|disabled)(?:[-_]|$)|content[-_]sidebar|sidebar[-_]content")
# Parts of running text that have a path of their own.
FLOW_TAGS = frozenset("ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption blockquote pre".split())
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
MIN_SHARE_OF_BEST = 0.05
SMOOTHING = 0.5


def _node(tag: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """An element's name for its path, and what it tells about its text."""
    found = [(m[1].lower(), m[2].strip("\"'")) for m in _NAMES.finditer(attributes)] if attributes else []
    names = " ".join(value for _, value in found)
    # Ids of headings and sections are often made from their titles, which can be about anything.
    titled = tag in HEADINGS or tag == "section"
    told = " ".join(v for key, v in found if key != "id" or not titled or tag == "section" and v.lower() in COMMENT_NAMES)
    whole = re.sub(r"([a-z])([A-Z])", r"\1-\2", told).lower().split()
    parts = {part for name in whole if not _LAYOUT.search(name) for part in re.split(r"[^a-z]+", name)}
    if tag in ("html", "body"):
        kind = PLAIN
    elif tag == "article" and (COMMENT_NAMES.intersection(whole) or in_article and parts & BOILERPLATE_NAMES):
        kind = BOILERPLATE
    elif tag == "article" or "articlebody" in told.lower() and not parts & BOILERPLATE_NAMES:
        kind = ARTICLE
    elif tag == "main":
        kind = CONTENT
    elif tag in BOILERPLATE_TAGS or parts & BOILERPLATE_NAMES:
        kind = BOILERPLATE
    elif parts & CONTENT_NAMES:
        kind = CONTENT
    else:
        kind = HEADER if tag == "header" or "header" in parts else PLAIN
    return f"{tag}.{names}" if names else tag, kind


class _Page:
    """Blocks of a page in order: (path, kind, text, characters of link text).

    Paths are numbers; ``tags`` has the last element of each, ``containers`` the path whose running text it belongs to:
    its parent's, or that of what holds its list, table or figure. So a page's depth has no limit.
    """

    def __init__(self, source: str):
        self.blocks: list[tuple[int, int, str, int]] = []
        self.paths: dict[tuple[int, str], int] = {}
        self.tags, self.containers = [""], [0]
        self.open: list[tuple[str, int, int]] = [("", 0, PLAIN)]
        self.counts: Counter[str] = Counter()
        self.text: list[str] = []
        self.links, self.in_link = 0, False
        at = 0
        for m in _MARKUP.finditer(source):
            self._add(source[at:m.start()])
            at = m.end()
            if m["tag"]:
                self._tag(m["tag"].lower(), bool(m["end"]), m["attributes"])
        self._add(source[at:])
        self._end_block()

    def _add(self, part: str) -> None:
        if part:
            part = html.unescape(part)
            self.text.append(part)
            self.links += len(part) * self.in_link

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, path, kind = self.open[-1]
            self.blocks.append((path, BOILERPLATE if kind == HEADER else kind, text, self.links))
        self.text, self.links = [], 0

    def _push(self, tag: str, attributes: str) -> None:
        _, parent, outer = self.open[-1]
        name, kind = _node(tag, attributes, outer == ARTICLE)
        path = self.paths.setdefault((parent, name), len(self.tags))
        if path == len(self.tags):
            self.tags.append(tag)
            self.containers.append(self.containers[parent] if tag in FLOW_TAGS and self.tags[parent] in FLOW_TAGS else parent)
        self.open.append((tag, path, max(outer, kind)))
        self.counts[tag] += 1

    def _pop(self, start: int) -> None:
        for tag, _, _ in self.open[start:]:
            self.counts[tag] -= 1
        del self.open[start:]

    def _tag(self, tag: str, end: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not end
        if tag in INLINE:
            return
        if tag in EMPTY:
            self.text.append(" ")
            return
        self._end_block()
        self.in_link = False
        if end:
            if self.counts[tag]:
                self._pop(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k][0] == tag))
            return
        if self.open[-1][0] == "p":
            self._pop(len(self.open) - 1)
        elif tag in SIBLINGS:
            kin = next((pair for pair in (("dt", "dd"), ("td", "th")) if tag in pair), (tag,))
            if any(self.counts[k] for k in kin):
                near = next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k][0] in (*kin, *SIBLINGS[tag]))
                if self.open[near][0] in kin:
                    self._pop(near)
        self._push(tag, attributes)


def main_text(source: str | None) -> str:
    """The page's main text: its blocks in order, one per line.

    Character references are decoded and white space inside a block becomes one space. If the page marks
    an article or other content, only the paths in it compete.
    """
    page = _Page(source or "")
    blocks = [b for b in page.blocks if b[1] != BOILERPLATE]
    if any(kind for _, kind, _, _ in blocks):
        blocks = [b for b in blocks if b[1]]
    totals: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, _, text, links in blocks:
        total = totals[path]
        total[0] += 1
        total[1] += len(text)
        total[2] += len(PUNCTUATION.findall(text))
        total[3] += min(links, len(text))
    # A heading is often a link to its own page.
    prose = {path: 1.0 if page.tags[path] in HEADINGS else 1 - links / chars for path, (_, chars, _, links) in totals.items()}
    ratio = {path: chars / n * (1 + marks / n) * prose[path] for path, (n, chars, marks, _) in totals.items()}
    # All text of articles is smoothed together, other text by container.
    group = {path: -1 if kind == ARTICLE else page.containers[path] for path, kind, _, _ in blocks}
    around: dict[int, float] = defaultdict(float)
    for path in totals:
        around[group[path]] = max(around[group[path]], ratio[path])
    score = {path: (1 - SMOOTHING) * ratio[path] + SMOOTHING * around[group[path]] * prose[path] for path in totals}
    least = MIN_SHARE_OF_BEST * max(score.values(), default=0.0)
    return "\n".join(text for path, _, text, _ in blocks if score[path] > 0 and score[path] >= least)


def extract_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the column ``source``.

    A null or empty page, or one without main text, gives an empty text. Other columns stay, but for one named ``text``.
    """
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"text": [main_text(page) for page in batch]}, dtype=object)

    result = vectorized(extract, "struct<text: string>")(F.col(source))
    return with_results(pages, result, ["text"]).drop(*({source} - {"text"}))
