"""Main text of web pages by composite text density.

Elements that never belong to an article (menus, scripts, adverts, comments, ...) are left out
first, by tag, role and class; one that holds most of the page's text outside links, and the
article's heading if there is one, is a wrapper with a misleading name and stays.  For every node that remains, the characters per
tag are computed and lowered by the share of text that stands in links.  The node whose
children have the largest sum of densities holds the article.  The lowest density on the
path from the body to that node is the threshold for neighbours of it to belong as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.llm.common import read_table

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre "
    "search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that a start tag of the same group ends when they were left open.
_ENDED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
    "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
# An open element of these keeps an inner list or table from ending an outer row or item.
_SCOPES = frozenset("ul ol menu dl table select".split())
_LEFT_OUT_TAGS = frozenset(
    "aside audio button canvas dialog footer head iframe menu nav noscript object script "
    "search select style svg template textarea video".split()
)
_LEFT_OUT_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disclaimer disqus footer gdpr login menu modal nav navbar "
    "navigation newsletter notice paywall popup promo promotion recommended related respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_HEADINGS = frozenset(("header", "masthead"))
# Readers' texts can be longer than the article; they stay only if it is inside them.
_READERS = frozenset("comment comments disqus respond".split())
_TITLES = frozenset(("h1", "h2"))
_ARTICLE_TAGS = frozenset(("article", "main"))
_NAME = re.compile(r"[a-z]+")


class _Page(HTMLParser):
    """The page's nodes in document order, and its text with the node each part lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags = ["#page"]
        self.parents = [-1]
        self.flow: list[tuple[int, str | None]] = []
        # Nodes to leave out unless they hold most of the text, and whether readers wrote them.
        self.doubtful: dict[int, bool] = {}
        self._open = [0]
        self._count = Counter()
        self._skipped: list[str] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...`` means nothing in a page and is read as a comment."""
        return self.parse_bogus_comment(i)

    def _doubt(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool | None:
        """Whether readers wrote the element, if its tag, role or names speak against it; else None."""
        if tag in ("html", "body", *_ARTICLE_TAGS):
            return None
        inside = any(self._count[t] for t in _ARTICLE_TAGS)
        found = tag == "form" or (tag == "header" and not inside)
        for name, value in attrs:
            value = (value or "").lower()
            if name == "role" and value in _LEFT_OUT_ROLES:
                found = True
            if name in ("class", "id"):
                words = set(_NAME.findall(value))
                if words & _READERS:
                    return True
                if words & _LEFT_OUT_NAMES or (not inside and words & _HEADINGS):
                    found = True
        return False if found else None

    @staticmethod
    def _hidden(attrs: list[tuple[str, str | None]]) -> bool:
        for name, value in attrs:
            value = (value or "").lower()
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return True
            if name == "style" and "display:none" in value.replace(" ", ""):
                return True
        return False

    def _end(self, at: int) -> None:
        """End the open element at this depth and all inside it."""
        for node in self._open[at:]:
            self._count[self.tags[node]] -= 1
        del self._open[at:]

    def _close(self, names: tuple[str, ...], scopes: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``names`` and all inside it."""
        if not any(self._count[name] for name in names):
            return
        for at in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[at]]
            if tag in names:
                self._end(at)
                self._break()
                return
            if tag in scopes:
                return

    def _break(self) -> None:
        self.flow.append((self._open[-1], None))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped:
            if tag == self._skipped[0] and tag not in _VOID:
                self._skipped.append(tag)
            return
        if tag in _BLOCKS:
            self._close(("p",), _SCOPES)
        if tag in _ENDED_BY:
            self._close(_ENDED_BY[tag], _SCOPES)
        if tag not in _VOID and (tag in _LEFT_OUT_TAGS or self._hidden(attrs)):
            self._skipped.append(tag)
            self._break()
            return
        if tag in _BLOCKS:
            self._break()
        if tag == "br":
            self.flow.append((self._open[-1], " "))
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        if tag not in _VOID:
            doubt = self._doubt(tag, attrs)
            if doubt is not None:
                self.doubtful[len(self.tags) - 1] = doubt
                self._break()
            self._open.append(len(self.tags) - 1)
            self._count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only void elements end by themselves; a slash in other tags means nothing.
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style"):
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped:
            if tag == self._skipped[0]:
                self._skipped.pop()
            elif tag in ("body", "html") and self._skipped[0] not in ("script", "style"):
                self._skipped.clear()
            return
        if tag in _BLOCKS:
            self._close((tag,))
        elif self._count[tag]:
            for at in range(len(self._open) - 1, 0, -1):
                if self.tags[self._open[at]] == tag:
                    ended = self._open[at]
                    self._end(at)
                    if ended in self.doubtful:
                        self._break()
                    break
                if self.tags[self._open[at]] in _BLOCKS:
                    break

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self.flow.append((self._open[-1], data))


def _totals(page: _Page) -> list[list[int]]:
    """Characters, characters in links, tags and links of each node with all inside it."""
    size = len(page.tags)
    chars, linked, tags, links = [0] * size, [0] * size, [1] * size, [0] * size
    in_link = [False] * size
    for node in range(1, size):
        in_link[node] = page.tags[node] == "a" or in_link[page.parents[node]]
        links[node] = int(page.tags[node] == "a")
    for node, text in page.flow:
        if text:
            count = len("".join(text.split()))
            chars[node] += count
            linked[node] += count * in_link[node]
    totals = [chars, linked, tags, links]
    for node in range(size - 1, 0, -1):
        for values in totals:
            values[page.parents[node]] += values[node]
    return totals


def _leave_out(page: _Page) -> None:
    """Remove the text of doubtful elements, but for those that hold most of the page's text."""
    chars, linked, _, _ = _totals(page)
    most = (chars[0] - linked[0]) / 2
    size = len(page.tags)
    article = [tag in _ARTICLE_TAGS or tag == "h1" for tag in page.tags]
    for node in range(size - 1, 0, -1):
        article[page.parents[node]] |= article[node]
    gone = [False] * size
    for node in range(1, size):
        gone[node] = gone[page.parents[node]]
        readers = page.doubtful.get(node)
        if readers is not None:
            # An advert can be longer than a short article beside it.
            holds_it = article[node] or not (readers or article[0])
            gone[node] |= chars[node] - linked[node] <= most or not holds_it
    page.flow = [(node, None if gone[node] else text) for node, text in page.flow]


def _densities(page: _Page) -> tuple[list[float], list[float], list[int]]:
    """Each node's composite density, the sum of its children's, and its characters."""
    chars, linked, tags, links = _totals(page)
    size = len(page.tags)
    share = linked[0] / max(chars[0], 1)
    density, sums = [0.0] * size, [0.0] * size
    for node in range(size - 1, -1, -1):
        c, lc = chars[node], linked[node]
        if c:
            base = log(c / max(c - lc, 1) * lc + share * c + e)
            ratio = c / max(lc, 1) * tags[node] / max(links[node], 1)
            density[node] = c / tags[node] * max(log(ratio) / log(base + 1), 0)
        if node:
            sums[page.parents[node]] += density[node]
    return density, sums, chars


def _whole_tags(html: str) -> str:
    """The page without a comment or tag that never ends and so hides all that follows."""
    comment = html.find("<!--", html.rfind("-->") + 1)
    if comment >= 0:
        html = html[:comment]
    end = html.rfind(">") + 1
    return html[:end] + html[end:].partition("<")[0]


def extract_main_text(html: str | None) -> str:
    """The article of a page: one line for each block, white space inside it as one space."""
    page = _Page()
    page.feed(_whole_tags(html or ""))
    page.close()
    _leave_out(page)
    density, sums, chars = _densities(page)
    if not chars[0]:
        return ""
    best = max(range(len(sums)), key=lambda node: (sums[node], -node))
    if not sums[best]:
        best = 0
    path = [best]
    while path[-1] > 0:
        path.append(page.parents[path[-1]])
    article = next((node for node in path if page.tags[node] in _ARTICLE_TAGS), None)
    chosen = {best if article is None else article}
    if article is None and best:
        threshold = min(density[node] for node in path[:-1])
        chosen |= {
            node
            for node in range(1, len(page.tags))
            if page.parents[node] == page.parents[best]
            and (density[node] >= threshold or page.tags[node] in _TITLES)
        }

    inside = [False] * len(page.tags)
    for node, parent in enumerate(page.parents):
        inside[node] = node in chosen or (node > 0 and inside[parent])
    blocks, parts = [], []
    for node, text in [*page.flow, (0, None)]:
        if text is None:
            blocks.append(" ".join("".join(parts).split()))
            parts = []
        elif inside[node]:
            parts.append(text)
    return "\n".join(block for block in blocks if block)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but the markup, with ``main_text`` in its place (an older column
    of that name is replaced).

    A page without markup or text gives an empty string.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "main_text")]
    return pages.select(*kept, _main_text(F.col(html_col)).alias("main_text"))


@F.arrow_udf(StringType())
def _main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([extract_main_text(html.as_py()) for html in batch], pa.string())


def run_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all pages."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_pages(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
