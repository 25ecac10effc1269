"""Extracts the main text of web pages from the ratio of text to tags.

A streaming parser turns a page into lines, one per block of text. Lines of
running text have much text per tag, menus and link lists little. The ratios are
smoothed with a Gaussian, so a short paragraph between long ones counts as text,
and the lines above the page's threshold show which element holds the content.
That element is kept whole, but for parts whose markup says that they are no
content (menus, adverts, forms, comments and so on).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tasks import shards
from tidemark.sources.tables import spread

# Elements that never hold main text.
_ASIDE = frozenset("head nav footer aside script style noscript template button select textarea label legend datalist iframe "
                   "object svg canvas audio video menu dialog".split())
# Elements that part blocks of text.
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section "
                    "summary table tbody td tfoot th thead title tr ul".split())
# Blocks that hold one line; browsers close them without an end tag.
_LINES = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 hr option caption title summary".split())
# Parts of the text around them, never the container of a page's content.
_PARTS = _LINES | frozenset("ul ol dl table tbody thead tfoot tr td th pre blockquote figure figcaption details address "
                            "fieldset center".split())
# The open elements that a start tag ends, and those that it looks past to find them.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"},
         "th": {"td", "th"}, "tr": {"tr"}}
_PASSED = frozenset("p div address h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
# Words in a class or id that mark adverts, notices, menus, side columns and reader comments.
_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies "
                   "consent gdpr notice banner popup modal overlay newsletter subscribe signup login nav navbar "
                   "navigation menu breadcrumb breadcrumbs pagination pager sidebar aside related recommended share "
                   "sharing social comment comments disqus reply replies respond footer widget toolbar".split())
# Words that mark a wrapper of content, unless a word of the same name says otherwise.
_WRAPPERS = frozenset("article post entry story content".split())
# Words that turn such a name into a state of the element: with-sidebar, comments-open, no-ads.
_STATES = frozenset("with without has have no not is open opened closed enabled disabled allowed".split())
# First words of the names of articles that are reader comments. Other names say nothing about an article.
_REMARKS = frozenset("comment comments reply replies".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Standard deviation of the smoothing, in lines.
SIGMA = 1.0


class _Element(NamedTuple):
    """An open element.

    ``outer`` is the number of the outermost article or main around it, 0 for
    none. ``inline`` says that it is left out of a line that goes on after it.
    """

    tag: str
    number: int
    aside: bool
    named: bool
    outer: int
    inline: bool


class _Line(NamedTuple):
    """A block of text: per piece the number of its element, the text and whether it is outside links."""

    pieces: list[tuple[int, str, bool]]
    tags: int


class _Page(HTMLParser):
    """Collects the lines of a page and the elements around them.

    Elements are numbered in page order, so a parent has a smaller number than what it holds.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open = [_Element("", 0, False, False, 0, False)]
        self.tag, self.parent, self.outer = [""], [0], [0]
        self.named: set[int] = set()  # clutter by a word in the class or id, and forms
        self.held = Counter()  # open elements by tag
        self.pieces: list[tuple[int, str, bool]] = []
        self.tags = 0
        self.link = False

    def end_line(self) -> None:
        if self.pieces or self.tags:
            self.lines.append(_Line(self.pieces, self.tags))
        self.pieces, self.tags = [], 0

    def _count(self, tag: str) -> None:
        """Ends the line at a block and counts the tag, unless the line goes on after what is left out."""
        if not self.open[-1].inline:
            if tag in _BLOCKS:
                self.end_line()
                self.link = False
            self.tags += 1

    def _end_implied(self, tag: str) -> None:
        """Closes the elements that browsers close when ``tag`` starts."""
        ended = _ENDS.get(tag, ())
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth].tag
            if name in ended or name == "p":
                self._cut(depth)
                if name != "p":
                    return
            elif name in _ASIDE or name in _BLOCKS and not (ended and name in _PASSED or tag == "tr" and name in ("td", "th")):
                return

    def _cut(self, depth: int) -> None:
        self.held.subtract(element.tag for element in self.open[depth:])
        del self.open[depth:]

    def parse_html_declaration(self, i: int) -> int:
        # Browsers take a marked section of any other kind for a comment.
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_implied(tag)
        self._count(tag)
        if tag == "body":
            self._close("head")
        around = self.open[-1]
        if tag == "br":
            self.pieces.append((around.number, " ", False))
        elif tag == "a":
            self.link = any(name == "href" for name, _ in attrs)
        if tag in _VOID:
            return
        given = dict(attrs)
        aside = (tag in _ASIDE or tag == "header" and not around.outer or "hidden" in given
                 or tag not in ("html", "body") and (given.get("role") or "").lower() in _ROLES)
        named = _is_named(tag, given)
        # Inline elements matter only where text is left out.
        if not (tag in _BLOCKS or aside or named or around.aside or around.named):
            return
        number = len(self.tag)
        outer = around.outer or (number if tag in ("article", "main") else 0)
        self.tag.append(tag)
        self.parent.append(around.number)
        self.outer.append(outer)
        if named:
            self.named.add(number)
        self.held[tag] += 1
        self.open.append(_Element(tag, number, aside or around.aside, named or around.named, outer,
                                  around.inline or (aside or named) and tag not in _BLOCKS and "-" not in tag))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _BLOCKS and tag not in _VOID:
            self._end(tag)

    def _close(self, tag: str) -> None:
        if self.held[tag] > 0:
            depth = len(self.open) - 1
            while self.open[depth].tag != tag:
                depth -= 1
            self._cut(depth)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        self._close(tag)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag)
        self._count(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].aside:
            self.pieces.append((self.open[-1].number, data, not self.link))

    def clutter(self) -> set[int]:
        """Elements left out for their names, with all that they hold.

        A named element is a wrapper and stays if it holds the main part, or an
        article with more text than the page has outside named elements. A form
        stays if it holds more text than the rest of the page: it is wrapped around
        the page, or was never closed.
        """
        named = set(self.named)
        if not named:
            return named
        own = [0] * len(self.tag)
        for line in self.lines:
            for number, text, outside_links in line.pieces:
                own[number] += len(text.strip()) if outside_links else 0
        forms = {number for number in named if self.tag[number] == "form"}
        if forms:
            held = self.sums(own, named - forms)
            named -= {number for number in forms if 2 * held[number] > held[0]}
        if any(self.outer):
            held = self.sums(own, named)
            for number, tag in enumerate(self.tag):
                if tag == "main" or tag == "article" and held[number] > held[0]:
                    while number:
                        named.discard(number)
                        number = self.parent[number]
        return self.inside(named)

    def sums(self, own: list[int], apart: Container[int] = ()) -> list[int]:
        """Per element, its own number and those of all that it holds, but for elements set ``apart``."""
        held = list(own)
        for number in range(len(held) - 1, 0, -1):
            if number not in apart:
                held[self.parent[number]] += held[number]
        return held

    def inside(self, elements: set[int]) -> set[int]:
        """The elements and all that they hold."""
        found = set(elements)
        if found:
            for number, parent in enumerate(self.parent):
                if parent in found:
                    found.add(number)
        return found


def _is_named(tag: str, given: dict[str, str | None]) -> bool:
    """Whether a class or the id of an element says that it is clutter."""
    if tag in ("html", "body", "main"):
        return False
    if tag == "form":
        return True
    clutter = wrapper = remark = False
    for name in f"{given.get('class') or ''} {given.get('id') or ''}".split():
        found = [word.lower() for word in _NAME.findall(name)]
        if _NAMES.isdisjoint(found):
            wrapper |= not _WRAPPERS.isdisjoint(found[:1])
        elif _STATES.isdisjoint(found) and (tag != "article" or found[0] in _REMARKS):
            clutter, remark = True, remark or found[0] in _REMARKS
    return clutter and (remark or not wrapper)


def smooth(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian smoothing; lines past either end count as the nearest one."""
    reach = max(round(3 * sigma), 1)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def _content(page: _Page, lines: list[tuple[str, int, int, int]], dense: list[int]) -> int:
    """The element that holds all dense lines and what stands around them, other than lists of links."""
    chosen = dense[0]
    for number in dense:
        while chosen != number:
            chosen, number = (page.parent[chosen], number) if chosen > number else (chosen, page.parent[number])
    while page.tag[chosen] in _PARTS:
        chosen = page.parent[chosen]
    letters, plain = [0] * len(page.tag), [0] * len(page.tag)
    for text, outside_links, _, number in lines:
        letters[number] += len(text)
        plain[number] += outside_links
    letters, plain = page.sums(letters), page.sums(plain)
    around = chosen
    while around:
        around = page.parent[around]
        if 2 * (plain[around] - plain[chosen]) > letters[around] - letters[chosen] > 0:
            chosen = around
    return chosen


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, joined by newlines; empty if there is none.

    Character references are decoded and white space inside a block becomes one
    space. Where the page marks an article or its main part, only that counts,
    unless more running text lies outside. Faulty markup is read as browsers do.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_line()
    clutter = page.clutter()
    lines = []  # text, letters outside links, tags, element
    for pieces, tags in page.lines:
        kept = [p for p in pieces if p[0] not in clutter] if clutter else pieces
        text = " ".join("".join([p[1] for p in kept]).split())
        if text or tags:
            plain = sum(len(p[1]) for p in kept if p[2]) if text else 0
            lines.append((text, plain, tags, kept[0][0] if text else 0))
    if not any(text for text, *_ in lines):
        return ""
    ratios = smooth(np.array([plain / max(tags, 1) for _, plain, tags, _ in lines]))
    # The smoothed ratios fall into two clusters, parted by how far they spread.
    high = ratios >= min(ratios.std(), ratios.max())
    dense = [line[3] for above, line in zip(high.tolist(), lines) if above and line[0]]
    marked = {page.outer[n] for n in dense} - {0}
    # Dense text outside the marked articles, if it is more, means that they are teasers or remarks.
    weights = [(plain if page.outer[n] else -plain) for above, (text, plain, _, n) in zip(high.tolist(), lines) if above and text]
    if any(page.outer) and sum(weights) < 0:
        marked, dense = set(), [n for n in dense if not page.outer[n]]
        lines = [line for line in lines if not page.outer[line[3]]]
    if marked:
        return "\n".join(text for text, _, _, n in lines if text and page.outer[n] in marked)
    content = page.inside({_content(page, lines, dense)})
    return "\n".join(text for text, _, _, n in lines if text and n in content)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with ``html_col`` replaced by the page's main text in ``out_col``.

    A null or empty page has an empty text. A column that already has the new
    name is replaced.
    """
    pages = pages.drop(*({out_col} - {html_col}))
    kept = [c for c in pages.columns if c != html_col]
    rows = spread(pages).select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{html_col}`"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, html_col):
            texts = [main_text(page.as_py()) for page in batch.column(html_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())],
                                             [*kept, out_col])

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(run, ", ".join(filter(None, [schema, f"`{out_col}` string"])))
