"""Main text of web pages, by comparing each page with its neighbour on the same host.

Pages are put in order of host and URL path, so that each stands beside the page with the
nearest path, which mostly comes from the same template.  Their lines are aligned by a
longest common subsequence; lines that both have are the template's and go.

Two things differ from page to page without being main text, or are alike although they
are: menus and adverts made for one page, and sentences that two articles share.  So
elements that are menus, adverts and the like by their tag, class, id or role go in any
case, and lines inside an article element are never taken for template.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr img".split())
#: Elements that never hold main text.
_DROPPED = frozenset("head title script style noscript template nav footer aside form button select textarea iframe object "
                     "svg canvas audio video dialog menu".split())
_ARTICLE = frozenset(["article", "main"])
#: Words of a class, id or role that mark what surrounds the main text.
_MARKED = frozenset("ad ads advert advertisement advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb "
                    "breadcrumbs sidebar footer header masthead cookie cookies consent notice popup modal overlay newsletter "
                    "subscribe share sharing social related comment comments disqus contentinfo complementary search login".split())
#: Elements that end where the next one of their kind begins, and the elements that hold them.
_ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDERS = frozenset("ul ol dl table".split())
_SPACE = re.compile(r"\s+")


class _Lines(HTMLParser):
    """Collects the text of each block, with whether it stands inside an article.

    What an element drops is "all" of it, or, where only its names mark it, all but the articles in it:
    such names may describe the layout around the main text.  These articles are "spared" for now.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, what is dropped, inside an article
        self.lines: list[tuple[str, bool]] = []
        self.spared: set[int] = set()
        self.text: list[str] = []

    def end_line(self) -> None:
        line = _SPACE.sub(" ", "".join(self.text)).strip()
        if line:
            if self.open and self.open[-1][1] == "spared":
                self.spared.add(len(self.lines))
            self.lines.append((line, bool(self.open) and self.open[-1][2]))
        self.text = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag == "body":  # what the head left open ends here
            self.end_line()
            self.open = []
        if tag not in _INLINE and tag != "br":
            self.end_line()
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
        for at in range(len(self.open) - 1, -1, -1) if tag in _ITEMS else ():
            if self.open[at][0] in _ITEMS[tag]:
                del self.open[at:]
                break
            if self.open[at][0] in _HOLDERS:
                break
        if tag in _VOID:
            return
        _, dropped, article = self.open[-1] if self.open else ("", "", False)
        names = {word for name, value in attrs if name in ("class", "id", "role") and value for word in re.split(r"[\s_-]+", value.lower())}
        marked = bool(names & _MARKED)
        if dropped == "all" or tag in _DROPPED or tag == "header" and not article:
            now = "all"
        elif marked and tag not in ("body", "html", *_ARTICLE):
            now = "marked"
        else:
            now = "spared" if dropped == "marked" and tag in _ARTICLE and not marked else dropped
        if tag not in _INLINE or now != dropped:
            self.open.append((tag, now, article or tag in _ARTICLE))

    def handle_endtag(self, tag):
        if tag not in _INLINE and tag not in _VOID:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data):
        if not self.open or self.open[-1][1] in ("", "spared"):
            self.text.append(data)


def text_lines(html: str | None) -> list[tuple[str, bool]]:
    """The lines of a page that may be main text, and whether an article holds them.

    Articles in elements marked as surroundings count only where the page has no other.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    if any(article and at not in parser.spared for at, (_, article) in enumerate(parser.lines)):
        return [line for at, line in enumerate(parser.lines) if at not in parser.spared]
    return parser.lines


def common_lines(first: list[str], second: list[str]) -> set[int]:
    """Positions in ``first`` of a longest common subsequence with ``second``.

    Each row of the alignment is one whole number, whose bits stand for the lines of
    ``second``, so long pages take little time and memory.
    """
    places: dict[str, int] = {}
    for at, line in enumerate(second):
        places[line] = places.get(line, 0) | 1 << at
    full = (1 << len(second)) - 1
    state, rows = full, []
    for line in first:
        hit = state & places.get(line, 0)
        state = (state + hit | state - hit) & full
        rows.append(state)
    found, i, j = set(), len(first), len(second)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if not i or rows[i - 1] >> j - 1 & 1:
                found.add(i)
                j -= 1
    return found


def _main_text(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]]) -> str:
    around = [at for at, (_, article) in enumerate(lines) if not article]
    shared = common_lines([lines[at][0] for at in around], [line for line, article in neighbour if not article]) if around else set()
    template = {around[at] for at in shared}
    return "\n\n".join(line for at, (line, _) in enumerate(lines) if at not in template)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Takes ``page_id`` (long), ``url`` and ``html``.  Character references are decoded, white space
    inside a block becomes one blank, and blocks are joined by an empty line in page order.

    Every row gets a row.  A null or empty page has an empty text.  Pages without a host, and
    the only page of a host, have no neighbour and lose only what their markup tells.  Of
    equal paths, the smaller URL and then page_id comes first.  Copies and near copies in a row, and
    pages of one URL, form a group.  Its pages are compared with the last page of the group before
    it, or with the first of the group after it where the one before is of another host or in
    another task.
    """
    address = r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)"
    ordered = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                            F.lower(F.regexp_extract("url", address, 1)).alias("host"), F.regexp_extract("url", address, 2).alias("path"))
               .repartitionByRange("host", "path", "url", "page_id").sortWithinPartitions("host", "path", "url", "page_id"))

    def extract(batches):
        def rows():
            for batch in batches:
                for at in range(batch.num_rows):
                    page_id, url, html, host = (batch.column(i)[at].as_py() for i in range(4))
                    yield page_id, url, host or None, text_lines(html)

        def compared():
            before, group = None, []  # a page of the last group; the pages of this one while they wait for a neighbour
            first = last = None
            for page in rows():
                if first is not None and not _copies(first, page):
                    for waiting in group:
                        yield waiting, page[3] if _same_host(waiting, page) else []
                    group, before, first = [], last, None
                first, last = first or page, page
                if before is not None and _same_host(before, page):
                    yield page, before[3]
                else:
                    group.append(page if page[3] != first[3] else (*page[:3], first[3]))
            for waiting in group:
                yield waiting, []

        kept: tuple[list, list, list] = ([], [], [])
        size = 0
        for (page_id, url, _, lines), neighbour in compared():
            text = _main_text(lines, neighbour)
            for column, value in zip(kept, (page_id, url, text)):
                column.append(value)
            size += len(text)
            if size > 1 << 22:
                yield _batch(kept)
                kept, size = ([], [], []), 0
        yield _batch(kept)

    found = ordered.select("page_id", "url", "html", "host").mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def _same_host(one: tuple, other: tuple) -> bool:
    return one[2] is not None and one[2] == other[2]


def _copies(one: tuple, other: tuple) -> bool:
    """On the same host, and of one address or with at least 80 % of their text in common."""
    if not _same_host(one, other):
        return False
    if one[1] == other[1] or one[3] == other[3]:
        return True
    first, second = (Counter(line for line, _ in page[3]) for page in (one, other))
    size = lambda lines: sum(len(line) * n for line, n in lines.items())
    return size(first & second) >= 0.8 * max(size(first), size(second))


def _batch(columns: tuple[list, list, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                                      ["page_id", "url", "text"])
