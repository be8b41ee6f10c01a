"""Main text of web pages: markup structure, and differences between neighbouring pages of a host.

Pages are sorted by host and URL path.  Each page is compared with its neighbours
in that order: their text lines are aligned by longest common subsequence, and what
a site repeats from page to page is deleted, as it is not the page's own text.

Outside articles the nearest neighbour decides, the one whose path has the longest
common start (of two as close, the earlier): lines that both have are deleted.
Inside ``article`` and ``main`` elements one neighbour is too little evidence, as
articles quote each other.  A line there goes only if most neighbours have it, and
at least three.  Neighbours that have most of the article are copies of it and say
nothing against its lines.

Elements that name their own purpose are taken at their word.  Menus, headers,
footers, sidebars, notices, adverts, forms, comments, scripts and styles go
whether or not a neighbour has them.

Sorting by URL splits a large host over many tasks.  A page at the edge of a task
is compared with the neighbours it has there.

Defined results: a null or empty page has empty text; a page without a neighbour
of its host keeps its lines, or those of its articles if they hold most of its text; when all lines are shared the pages are copies of one
another and keep them; text after markup that never ends is dropped with it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearskit.llm.url_filter import split_url

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea|select|option|button|object|svg|math|canvas|audio|video|title)"
    r"(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^<>]*>", re.S | re.I)
_BREAKS = frozenset("p div h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table tr caption section article main header footer nav aside form "
                    "blockquote pre figure figcaption hr address fieldset details summary body head html".split())
_CONTAINERS = frozenset("div section article main header footer nav aside form ul ol table figure details fieldset head".split())
# Elements, roles and class words that stand for page furniture.
_FURNITURE = frozenset("nav aside footer form head fieldset".split())
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
_CLASSES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                     "disclaimer footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo "
                     "related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

NEIGHBOURS = 4  # pages compared on either side
ENOUGH = 3  # neighbours that must have a line before it goes from an article

Line = tuple[str, bool]  # the text, and whether it stands in an article or main element


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FURNITURE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("article", "main"):
        return False
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            words = re.split(r"[-_]+", name)
            if words[0] not in ("has", "with", "no") and (words[0] in _CLASSES or words[-1] in _CLASSES) or name in _ROLES:
                return True
    return False


def page_lines(page: str | None) -> list[Line]:
    """The text blocks of a page outside its furniture, in order."""
    lines: list[Line] = []
    parts: list[str] = []
    open_: list[tuple[str, bool, bool]] = []  # containers: tag, in furniture, in an article
    furniture = article = False

    def close_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            lines.append((text, article))
        parts.clear()

    at, page = 0, page or ""
    for match in _MARKUP.finditer(page):
        if match.start() > at and not furniture:
            parts.append(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag in _BREAKS:
            close_line()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if tag == "body" and not match[2]:
            open_, furniture, article = [], False, False
        elif tag in _CONTAINERS and match[2]:
            place = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if place is not None:
                del open_[place:]
                _, furniture, article = open_[-1] if open_ else ("", False, False)
        elif tag in _CONTAINERS and not match[4].endswith("/"):
            furniture = furniture or _is_furniture(tag, match[4], article)
            article = article or tag in ("article", "main")
            open_.append((tag, furniture, article))
    if not furniture:
        parts.append(page[at:])
    close_line()
    return lines


def common_lines(left: list[str], right: list[str]) -> set[int]:
    """Places in ``left`` of a longest common subsequence with ``right``.

    Rows of the table are bit sets held in integers.  Only every n-th row is
    kept, n being the root of their number, and the rows between are made again
    on the way back, so memory grows with the root of the lines only.
    """
    begin, end = 0, 0
    while begin < min(len(left), len(right)) and left[begin] == right[begin]:
        begin += 1
    while end < min(len(left), len(right)) - begin and left[-1 - end] == right[-1 - end]:
        end += 1
    found = {*range(begin), *range(len(left) - end, len(left))}
    there = set(right[begin:len(right) - end])
    rows = [i for i in range(begin, len(left) - end) if left[i] in there]
    here = {left[i] for i in rows}
    columns = [line for line in right[begin:len(right) - end] if line in here]
    places: dict[str, int] = {}
    for j, line in enumerate(columns):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(columns)) - 1

    def below(row: int, line: str) -> int:
        hit = row & places[line]
        return ((row + hit) | (row - hit)) & full

    step = isqrt(len(rows)) + 1
    kept, row = [], full
    for i, place in enumerate(rows):
        if i % step == 0:
            kept.append(row)
        row = below(row, left[place])
    # A zero bit j in a row says that column j makes the subsequence longer by one.
    j = len(columns)
    for block in range(len(kept) - 1, -1, -1):
        table = [kept[block]]
        for place in rows[block * step:(block + 1) * step]:
            table.append(below(table[-1], left[place]))
        for i in range(len(table) - 2, -1, -1):
            mask = (1 << j) - 1
            if (~table[i + 1] & mask).bit_count() > (~table[i] & mask).bit_count():
                found.add(rows[block * step + i])
                # The match is at the last column that still counts in this row.
                j = (~table[i + 1] & mask).bit_length() - 1
    return found


def own_text(lines: list[Line], neighbours: list[list[Line]]) -> str:
    """The page's text without what its neighbours, nearest first, show to belong to the site."""
    def size(places: set[int]) -> int:
        return sum(len(lines[i][0]) for i in places)

    whole = set(range(len(lines)))
    inside = {i for i in whole if lines[i][1]}
    if not neighbours:
        kept = inside if 2 * size(inside) > size(whole) else whole
        return "\n".join(lines[i][0] for i in sorted(kept or whole))
    texts = [t for t, _ in lines]
    kept = whole
    votes = dict.fromkeys(inside, 0)
    for nth, other in enumerate(neighbours if inside else neighbours[:1]):
        shared = common_lines(texts, [t for t, _ in other])
        if nth == 0:
            kept = whole - (shared - inside)
        if 2 * size(inside & shared) <= size(inside):
            for i in inside & shared:
                votes[i] += 1
    kept = {i for i in kept if votes.get(i, 0) < ENOUGH or 2 * votes[i] <= len(neighbours)}
    return "\n".join(lines[i][0] for i in sorted(kept or whole))


def _closeness(a: tuple, b: tuple) -> int:
    """Length of the common start of two paths."""
    return next((i for i, (x, y) in enumerate(zip(a[1], b[1])) if x != y), min(len(a[1]), len(b[1])))


def _with_neighbours(pages: Iterator[tuple | None]) -> Iterator[tuple[tuple, list[list[Line]]] | None]:
    """Each page with the lines of its neighbours, nearest first; None, which ends a batch, is passed on.

    Neighbours are of the same host and differ from the page.  Of equal pages in a
    row one is remembered, so a page after many copies still has others before it.
    """
    before: list[tuple] = []
    waiting: list[tuple] = []

    def next_page() -> tuple[tuple, list[list[Line]]]:
        page = waiting.pop(0)
        near = [p for p in (*reversed(before), *waiting) if p[0] == page[0] and p[2] != page[2]]
        near.sort(key=lambda p: -_closeness(page, p))
        if not before or before[-1][0] != page[0] or before[-1][2] != page[2]:
            before.append(page)
            del before[:-NEIGHBOURS - 1]
        return page, [p[2] for p in near]

    for page in pages:
        if page is None:
            yield None
            continue
        waiting.append(page)
        if len(waiting) > NEIGHBOURS:
            yield next_page()
    while waiting:
        yield next_page()
    yield None


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for found in _with_neighbours(_pages(batches)):
            if found is not None:
                (_, _, lines, page_id, url), near = found
                done.append((page_id, url, own_text(lines, near)))
            elif done:
                ids, urls, texts = zip(*done, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())],
                                                 names=["page_id", "url", "text"])
                done = []

    host, path = split_url(F.col("url"))
    order = ["host", "path", "page_id"]
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"), path.alias("path"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(run, "page_id long, url string, text string"))


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple | None]:
    """Pages as (host, path, lines, page_id, url), and None after each batch."""
    for batch in batches:
        columns = [batch.column(c) for c in ("host", "path", "html", "page_id", "url")]
        for i in range(batch.num_rows):
            host, path, page, page_id, url = (c[i].as_py() for c in columns)
            yield host, path, page_lines(page), page_id, url
        yield None
