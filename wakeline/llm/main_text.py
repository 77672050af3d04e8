"""Main text of web pages, from the density of text between tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.reports import read_table

#: Elements whose text is never part of the article.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside form button select option textarea label "
    "iframe object svg canvas dialog menu audio video map".split()
)
#: Elements that end a line: their text is a block of its own.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html li main ol p pre section summary table tbody td tfoot th thead tr ul br header".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class or id name that mark a part beside the article.
_BESIDE = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|comments?|"
    r"disqus|replies|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|related)(?:$|[_-])",
    re.IGNORECASE,
)
_REPLIES = re.compile(r"(?:^|[_-])(?:comments?|disqus|replies)(?:$|[_-])", re.IGNORECASE)
#: Words for any kind of block: it is beside the article only if it consists of links.
_BLOCK = re.compile(r"(?:^|[_-])(?:side|social|widget)(?:$|[_-])", re.IGNORECASE)
#: Names that tell what an element has, or what it is about, but not what it is.
_ABOUT = re.compile(r"(?:has|no|with|without|hide|category|tag|type)[_-]|.*[_-](?:open|closed|enabled|disabled)$", re.IGNORECASE)
#: Text is a list of links, not prose, if more of it than this is in links.
LINK_SHARE = 0.25
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())
#: Elements whose end tag may be left out: the next start tag of the second set closes them.
_IMPLIED_END = {"p": BLOCKS - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Elements that group lines.
_GROUPS = frozenset("article center div dl fieldset main ol section table td th ul".split())
SMOOTHING = 1.0
#: Dense and sparse lines are clearly apart when their characters for every tag differ by this factor.
APART = 4.0


@dataclass
class _Line:
    text: str
    #: Tags since the line before.
    tags: int
    #: Number of the outermost article element around the line, 0 outside any.
    region: int
    #: Number of the innermost grouping element around it, 0 for the page.
    group: int
    heading: bool
    #: Characters in links.
    linked: int


@dataclass
class _Marked:
    """An element whose class or id may put it beside the article."""

    number: int
    outer: _Marked | None
    #: Its name says that it is beside the article, and that it holds readers' replies.
    beside: bool
    replies: bool
    #: Characters inside, those that no marked element further inside holds, and those in links.
    size: int = 0
    own: int = 0
    linked: int = 0
    articles: int = 0

    def is_prose(self) -> bool:
        return self.linked <= LINK_SHARE * self.size


def _marks(given: dict[str, str]) -> tuple[bool, bool, bool]:
    """Whether a class or id name says beside the article, replies, or any kind of block."""
    names = [n for n in f"{given.get('class', '')} {given.get('id', '')}".split() if not _ABOUT.match(n)]
    return tuple(any(map(words.search, names)) for words in (_BESIDE, _REPLIES, _BLOCK))


class _Lines(HTMLParser):
    """Turns parser events into lines.

    ``unlike_named`` has the numbers of marked elements to treat the other way than
    their names say: those beside the article are shown, others hidden.
    """

    def __init__(self, unlike_named: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.unlike_named = unlike_named
        self.open_tags: Counter[str] = Counter()
        self.in_articles = self.linked = 0
        self.open: list[tuple[str, bool, bool, int, _Marked | None]] = []
        self.hidden = self.never = self.articles = self.region = self.tags = self.group = self.shown = 0
        self.heading = False
        self.inside: _Marked | None = None
        self.marked: list[_Marked] = []
        self.parents = [0]
        self.text: list[str] = []
        self.lines: list[_Line] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(_Line(text, self.tags, self.region if self.articles else 0, self.group, self.heading, self.linked))
            self.tags = 0
        self.text = []
        self.linked = 0
        self.heading = False

    def leave(self) -> None:
        tag, hidden, never, self.group, outer = self.open.pop()
        self.open_tags[tag] -= 1
        self.hidden -= hidden
        self.never -= never
        if self.inside is not outer:
            if outer:
                outer.size += self.inside.size
                outer.linked += self.inside.linked
                outer.articles += self.inside.articles
            self.inside = outer
        self.articles -= tag in ("article", "main")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        while self.open and tag in _IMPLIED_END.get(self.open[-1][0], ()):
            self.end_line()
            self.leave()
        if tag in BLOCKS:
            self.end_line()
        self.tags += not self.hidden
        if tag in VOID:
            return
        given = {k: v or "" for k, v in attrs}
        beside, replies, block = _marks(given) if tag not in ("html", "body", "main") else (False, False, False)
        marked = beside or block
        page_header = tag == "header" and not self.articles
        never = bool(tag in SKIPPED or page_header or "hidden" in given or given.get("role", "").lower() in _ROLES)
        hidden = never or (marked and beside != (len(self.marked) in self.unlike_named))
        if hidden and not self.hidden:
            self.end_line()
        self.open.append((tag, hidden, never, self.group, self.inside))
        self.open_tags[tag] += 1
        self.hidden += hidden
        self.never += never
        if marked:
            self.inside = _Marked(len(self.marked), self.inside, beside, replies)
            self.marked.append(self.inside)
        if tag in _GROUPS:
            self.parents.append(self.group)
            self.group = len(self.parents) - 1
        self.heading = self.heading or tag in ("h1", "h2")
        if tag in ("article", "main"):
            if self.inside and not self.never:
                self.inside.articles += 1
            self.region += not self.articles
            self.articles += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += not self.hidden
        if self.open_tags[tag]:
            while self.open[-1][0] != tag:
                self.leave()
            self.leave()

    def handle_data(self, data: str) -> None:
        size = len(data.strip())
        linked = size if self.open_tags["a"] else 0
        if not self.hidden:
            self.text.append(data)
            self.linked += linked
            self.in_articles += size if self.articles else 0
        if not self.never:
            if self.inside:
                self.inside.size += size
                self.inside.linked += linked
                self.inside.own += size
            else:
                self.shown += size

    def finish(self) -> None:
        self.close()
        self.end_line()
        while self.open:
            self.leave()

    def misnamed(self) -> frozenset[int]:
        """Marked elements that are not what their names say.

        Blocks of any kind that consist of links are beside the article. An element
        named as beside it holds the article, as in ``<div class="right-sidebar">``
        around a whole page, if no text is in an article element elsewhere, and it
        contains such an element or over half of the page's text in prose. Replies
        are only shown if next to nothing else is there.
        """
        found: set[int] = set()
        everything = self.shown + sum(m.own for m in self.marked)
        written = self.shown + sum(m.own for m in self.marked if not m.replies)
        for m in self.marked:
            if not m.beside:
                if not m.is_prose() and not m.articles:
                    found.add(m.number)
            elif not self.in_articles and not (m.outer and m.outer.beside and m.outer.number not in found):
                if m.size > 20 * (everything - m.size) if m.replies else m.articles or (2 * m.size > written and m.is_prose()):
                    found.add(m.number)
        return frozenset(found)


def _beside_dense(lines: list[_Line], parents: list[int], dense: np.ndarray) -> np.ndarray:
    """Which lines stand in a grouping element that directly holds dense lines.

    An element with a single line is a paragraph of the element around it. The
    page itself holds only the lines outside all other elements.
    """
    count = np.bincount([line.group for line in lines], minlength=len(parents))
    for k in range(len(parents) - 1, 0, -1):
        count[parents[k]] += count[k]
    home = list(range(len(parents)))
    for k in range(1, len(parents)):
        if count[k] == 1:
            home[k] = home[parents[k]]
    groups = np.array([home[line.group] for line in lines])
    holds = np.zeros(len(parents), bool)
    holds[groups[dense]] = True
    for k in range(1, len(parents)):
        holds[k] |= parents[k] > 0 and holds[parents[k]]
    return holds[groups]


def content_lines(lines: list[_Line], parents: list[int]) -> list[str]:
    """The lines of the page's content region.

    Each line's characters for every tag are smoothed with a Gaussian over its
    neighbours and split by two-means into dense and sparse lines. The article
    element with the most dense text, or the page outside any, holds the content.
    An article counts whole, and so do others next to it unless they consist of
    links, as teasers do. Elsewhere, lines before the first dense line and
    after the last are left out if dense and sparse lines are clearly apart and
    the line is in another element than dense ones. A heading right before the
    content stays, with what follows it. ``parents`` has the element around each grouping element.
    """
    if not lines:
        return []
    ratio = np.log1p([len(line.text) / max(line.tags, 1) for line in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), kernel / kernel.sum(), mode="valid")
    threshold = smooth.mean()
    for _ in range(20):
        dense = smooth >= threshold
        if dense.all():
            break
        threshold = (smooth[dense].mean() + smooth[~dense].mean()) / 2
    dense = smooth >= min(threshold, smooth.max())
    regions = np.array([line.region for line in lines])
    weight = np.bincount(regions, [len(line.text) * d for line, d in zip(lines, dense)])
    best = int(weight.argmax())
    kept = regions == best
    if best:
        size, linked = (np.bincount(regions, [v(line) for line in lines]) for v in (lambda x: len(x.text), lambda x: x.linked))
        prose = linked <= LINK_SHARE * size
        prose[0] = False
        kept |= prose[regions]
    if best == 0 and not dense.all() and smooth[dense].mean() - smooth[~dense].mean() > np.log(APART):
        core = np.flatnonzero(kept & dense)
        content = _beside_dense(lines, parents, kept & dense)
        content[core[0] : core[-1] + 1] = True
        first = at = int(np.flatnonzero(kept & content)[0])
        while at and lines[at - 1].group == lines[first - 1].group:
            at -= 1
            if lines[at].heading:
                content[at:first] = True
        kept &= content
    return [line.text for line, k in zip(lines, kept) if k]


def extract(html: str) -> str:
    """The main text of one page, blocks joined by one space."""
    parser = _Lines()
    parser.feed(html)
    parser.finish()
    if misnamed := parser.misnamed():
        parser = _Lines(misnamed)
        parser.feed(html)
        parser.finish()
    return " ".join(content_lines(parser.lines, parser.parents))


def main_text(html: Column) -> Column:
    """The main text of a page; empty for a null page."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "") for page in pages], pa.string())

    return extracted(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))
