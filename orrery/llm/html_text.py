"""Main text of web pages, by comparing each page with its nearest neighbour on the site.

Pages of a host are ordered by the path of their address and each is paired with
the one whose path is most like its own.  Their text lines are aligned by longest
common subsequence; what both pages share is the site's frame and is deleted.
Elements that declare themselves as a menu, notice, advert and so on align with
their like on the other page whatever words they carry, and stay where it has
none.  Shared lines inside a marked article and shared long passages may be
quotations: they are put back unless a third page has them, too.
Copies of a page show nothing about the frame and are passed over.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.llm.url_filter import url_host, url_path

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|iframe|object|title|select|textarea)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)

#: Elements that never close.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that the next one of their kind closes.
_SELF_ENDING = frozenset("dd dt li option p td th tr".split())
#: Elements that hold the article.
_ARTICLE = frozenset(("article", "main"))
#: Elements that declare themselves as frame.  A form may wrap a whole page, so it does not.
_FRAME = frozenset("aside button dialog footer head header menu nav".split())
#: Frame elements that inside an article hold its own title and notes.
_ARTICLE_PARTS = frozenset(("footer", "header"))
#: Whole class names, ids and roles that say the same of any other element.
_FRAME_NAMES = frozenset(
    "ad ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper ads adsbygoogle advert advertisement adverts banner breadcrumb "
    "breadcrumbs comments complementary consent contentinfo cookie-banner cookie-bar cookie-consent cookie-notice cookies "
    "disqus-thread footer gdpr header main-menu main-nav masthead menu nav navbar navigation newsletter newsletter-signup "
    "page-footer page-header pagination popup promo related related-articles related-posts search search-form share "
    "share-buttons sharing sidebar site-footer site-header site-nav social social-links social-share sponsor sponsored "
    "subscribe toolbar widget".split())


class Line(NamedTuple):
    """One line of a page: its text, whether it lies in a marked article, and the frame element around it.

    All lines in a row within one kind of frame element count as one.
    """

    text: str
    in_article: bool
    frame: str | None

    @property
    def key(self) -> str:
        return f"<{self.frame}>" if self.frame else self.text


def _frame_name(tag: str, attributes: str) -> str | None:
    if tag in _FRAME:
        return tag
    if not attributes or tag in _ARTICLE or tag in ("html", "body"):
        return None
    if _HIDDEN.search(attributes):
        return "hidden"
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").lower().replace("_", "-").split():
            if name in _FRAME_NAMES:
                return name
    return None


class _Frame:
    """A frame element, the one around it, and whether it holds the marked article."""

    def __init__(self, name: str, outer: _Frame | None):
        self.name, self.outer, self.holds_article = name, outer, False


def _outermost(frame: _Frame | None) -> str | None:
    """Name of the outermost frame element that does not hold the marked article."""
    if frame is None or frame.holds_article:
        return None
    while frame.outer and not frame.outer.holds_article:
        frame = frame.outer
    return frame.name


def page_lines(page: str) -> list[Line]:
    """Text lines of a page in order: a line ends where a block element starts or ends.

    Of several articles, as in lists of teasers, the one with the most text is the
    marked one; an element around it is no frame, whatever it is called.
    """
    found: list[tuple[str, int, _Frame | None]] = []
    run: list[str] = []
    around_article: list[_Frame | None] = [None]
    open_elements: list[tuple[str, int, _Frame | None]] = [("", 0, None)]
    at = 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            found.append((text, *open_elements[-1][1:]))

    def close(tag: str) -> None:
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth][0] == tag:
                del open_elements[depth:]
                return

    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            run.append(page[at:mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        article = open_elements[-1][1]
        frame = None if mark[2] or article and tag in _ARTICLE_PARTS else _frame_name(tag, mark[4])
        if tag not in _INLINE or frame:
            end_line()
        if mark[2]:
            if any(element[0] == tag and element[2] for element in open_elements):
                end_line()
            close(tag)
        elif tag not in _VOID:
            if tag in _SELF_ENDING and any(e[0] == tag for e in open_elements[_block_start(open_elements):]):
                close(tag)
            _, article, around = open_elements[-1]
            if tag in _ARTICLE and not article:
                article = len(around_article)
                around_article.append(around)
            open_elements.append((tag, article, _Frame(frame, around) if frame else around))
    run.append(page[at:])
    end_line()
    return _resolve(found, around_article)


def _resolve(found: list[tuple[str, int, _Frame | None]], around_article: list[_Frame | None]) -> list[Line]:
    sizes = [0] * len(around_article)
    for text, article, _ in found:
        sizes[article] += len(text) if article else 0
    holder = around_article[sizes.index(max(sizes))]
    while holder:
        holder.holds_article = True
        holder = holder.outer
    lines: list[Line] = []
    for text, article, frame in found:
        line = Line(text, article > 0, _outermost(frame))
        if line.frame and lines and lines[-1][1:] == line[1:]:
            line = line._replace(text=f"{lines.pop().text} {text}")
        lines.append(line)
    return lines


def _block_start(open_elements: list[tuple]) -> int:
    """Where the innermost element begins that a line or table cell cannot outlive."""
    for depth in range(len(open_elements) - 1, 0, -1):
        if open_elements[depth][0] not in _SELF_ENDING and open_elements[depth][0] not in _INLINE:
            return depth
    return 0


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` that belong to a longest common subsequence with ``other``.

    Each step takes in one line of ``own`` for all lines of ``other`` at once: bit
    j of the state is clear where line j adds one to the length reached.
    """
    places: dict[str, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    mine = [i for i, line in enumerate(own) if line in places]
    full = (1 << len(other)) - 1
    states = [full]
    for i in mine:
        state = states[-1]
        hit = state & places[own[i]]
        states.append((state + hit | state - hit) & full)
    shared: set[int] = set()
    i, j = len(mine), len(other)
    while i and j:
        if states[i] >> j - 1 & 1:
            j -= 1
        elif states[i - 1] >> j - 1 & 1:
            i, j = i - 1, j - 1
            shared.add(mine[i])
        else:
            i -= 1
    return shared


#: Characters from which a line is a passage of text, and not an entry of a menu.
PASSAGE_CHARS = 100
#: Share of their text that copies have in common.
COPY_SHARE = 0.9


def _size(counts: Counter) -> int:
    return sum((len(text) + 1) * n for text, n in counts.items())


def are_copies(page: list[Line], other: list[Line]) -> bool:
    """Whether two pages have equal or nearly equal text.

    Short lines in common are left out, as a site's menu may outweigh its stories;
    lines that differ are compared by their words.
    """
    own, others = (Counter(line.text for line in lines if not line.frame) for lines in (page, other))
    shared = own & others
    own, others = own - shared, others - shared
    passages = _size(Counter({text: n for text, n in shared.items() if len(text) >= PASSAGE_CHARS}))
    sizes = passages + _size(own), passages + _size(others)
    if min(sizes) < COPY_SHARE * max(sizes):
        return False
    words, other_words = (Counter(" ".join(rest.elements()).split()) for rest in (own, others))
    return passages + _size(words & other_words) >= COPY_SHARE * max(sizes)


def main_text(lines: list[Line], neighbours: list[list[Line]]) -> str:
    """Text of a page without the lines it shares with its nearest neighbour.

    Neighbours that are copies of the page or of a nearer one are passed over.  A
    shared line in a marked article or of ``PASSAGE_CHARS`` goes only if two of the
    neighbours have it: two pages may quote the same, but three repeat a notice.
    Declared frame elements go where a neighbour has their like.  With nothing to
    compare, they all go and everything else stays.
    """
    compared: list[list[Line]] = []
    for neighbour in neighbours:
        if not any(are_copies(page, neighbour) for page in (lines, *compared)):
            compared.append(neighbour)
    if not compared:
        return " ".join(line.text for line in lines if not line.frame)
    own = [line.key for line in lines]
    shared = [shared_lines(own, [line.key for line in neighbour]) for neighbour in compared]
    pages_with = Counter(i for places in shared for i in places)

    def is_frame(i: int, line: Line) -> bool:
        if line.frame:
            return pages_with[i] > 0
        if line.in_article or len(line.text) >= PASSAGE_CHARS:
            return pages_with[i] > 1
        return i in shared[0]

    return " ".join(line.text for i, line in enumerate(lines) if not is_frame(i, line))


#: Runs of copies on either side whose first pages a page is compared with.
REACH = 2


class _Page(NamedTuple):
    id: object
    url: str | None
    host: str
    path: str
    lines: list[Line]


def _run_texts(runs: list[list[_Page]], at: int) -> Iterator[tuple]:
    """Texts of a run of copies, compared with the runs around it; only its first page is kept for the others."""
    around = [run[0] for run in runs[max(0, at - REACH):at] + runs[at + 1:at + 1 + REACH]]
    for page in runs[at]:
        yield page.id, page.url, main_text(page.lines, _nearest(page, around))
    del runs[at][1:]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come sorted by host and path; copies in a row form a run, however long, which is compared as one."""
    def texts() -> Iterator[tuple]:
        runs: list[list[_Page]] = []
        done = 0
        for batch in batches:
            for row in zip(*batch.columns):
                *keys, source = (value.as_py() for value in row)
                page = _Page(*keys, page_lines(source or ""))
                if runs and runs[-1][0].host != page.host:
                    for at in range(done, len(runs)):
                        yield from _run_texts(runs, at)
                    runs, done = [], 0
                if runs and page.lines == runs[-1][0].lines:
                    page = page._replace(lines=runs[-1][0].lines)  # equal pages are held once
                elif not runs or not are_copies(runs[-1][0].lines, page.lines):
                    runs.append([])
                runs[-1].append(page)
                if len(runs) - done > REACH:
                    yield from _run_texts(runs, done)
                    done += 1
                    if done > REACH:
                        del runs[0]
                        done -= 1
        for at in range(done, len(runs)):
            yield from _run_texts(runs, at)

    held: list[tuple] = []
    size = 0
    for row in texts():
        held.append(row)
        size += len(row[2])
        if size > BATCH_CHARS:
            yield _batch(held)
            held, size = [], 0
    if held:
        yield _batch(held)


#: Characters of text handed back to Spark at once.
BATCH_CHARS = 4_000_000


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["id", "url", "text"])


def _nearest(page: _Page, others: list[_Page]) -> list[list[Line]]:
    """Lines of other pages, the one with the longest common path first."""
    return [other.lines for other in sorted(others, key=lambda other: -len(os.path.commonprefix([other.path, page.path])))]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url and ``text``.

    White space inside a line becomes one space, lines are joined by one space,
    and character references are decoded.  A null or empty page has an empty
    text.  Pages without a host are compared among themselves; the only page of
    a host loses just what declares itself as frame.  Repeated rows are copies
    of each other and keep their text.  Other columns are not read.

    Pages are dealt out by ranges of host and path, so a large host is spread
    over many tasks.  Pages are compared within their range: those at its ends with
    pages on one side, and a range that holds only copies of one page, with none.
    """
    id_type = pages.schema[id_col].dataType
    url = F.col(url_col)
    ordered = pages.select(F.col(id_col).alias("id"), url.alias("url"), url_host(url).alias("host"),
                           url_path(url).alias("path"), F.col(html_col).alias("html"))
    texts = (ordered.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
             .mapInArrow(_extract, T.StructType([T.StructField("id", id_type), T.StructField("url", T.StringType()),
                                                 T.StructField("text", T.StringType())])))
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
