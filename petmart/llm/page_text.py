"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read as text blocks.  A small linear classifier turns each block's place in
the page (its elements and their class names), length and share of link text into a
cost for calling it content and one for calling it boilerplate.  These costs are the
capacities from and to the two terminals of a graph.  Neighbouring blocks, and blocks
under the same parent element, are joined by smoothness edges, so a doubtful block goes
with its surroundings.  The maximum flow gives the labelling with the least total cost.

Defined results for odd input: a null or empty page has an empty text; broken or cut-off
markup is read as far as it goes; rows that repeat an id are read row by row.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm.batches import slices, texts_of
from petmart.sources.inputs import read_input

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that stand inside a line of text; every other one ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
UNREAD = frozenset("head script style noscript template iframe object svg math canvas audio video select button textarea datalist".split())
# What an element says about the text in it, as log-odds for content.
ELEMENT = {
    "article": 4.0, "main": 3.0, "p": 1.5, "blockquote": 1.0, "pre": 1.0, "h1": 1.0, "h2": 0.5, "h3": 0.5,
    "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "dialog": -9.0, "menu": -9.0, "header": -5.0,
}
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pagination|pager|popup|promo\w*|recommend\w*|related|replies|respond|"
    r"share|sharing|sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar|widget|legal|copyright|disclaimer)(?=$|[\s_-])",
    re.I,
)
CONTENT_NAME = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?=$|[\s_-])", re.I)
NAMED_BOILERPLATE, NAMED_CONTENT = -9.0, 1.5
BIAS, PER_WORD, MOST_WORDS, LINKS = -1.5, 0.05, 40, -4.0
NEIGHBOUR, SAME_PARENT = 0.4, 0.6


class _Blocks(HTMLParser):
    """Splits a page into (text, log-odds for content, parent number)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, int]] = []
        self.open: list[tuple[str, float, int]] = [("", 0.0, 0)]  # element, evidence so far, number
        self.count = self.unread = self.links = self.link_chars = 0
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, evidence, parent = next(x for x in reversed(self.open) if x[0] not in INLINE)
            words = min(text.count(" ") + 1, MOST_WORDS)
            share = min(1.0, self.link_chars / len(text))
            self.blocks.append((text, BIAS + evidence + PER_WORD * words + LINKS * share, parent))
        self.text, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        names = [x[0] for x in self.open]
        if tag == "body" and self.unread:  # a head that was never closed
            self._close_to(1)
        elif tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and tag in names:
            last = len(names) - 1 - names[::-1].index(tag)
            inside = {"p": INLINE, "li": INLINE | {"p"}}.get(tag, INLINE | {"p", "td", "th"})
            if all(x in inside for x in names[last + 1 :]):  # a new one ends the last
                self._close_to(last)
        _, evidence, _ = self.open[-1]
        inside = {x[0] for x in self.open}
        if tag != "header" or not inside & {"article", "main"}:
            evidence += ELEMENT.get(tag, 0.0)
        said = dict(attrs)
        name = f"{said.get('class') or ''} {said.get('id') or ''} {said.get('role') or ''}"
        if tag not in ("html", "body") and not name.isspace():
            if BOILERPLATE_NAME.search(name) and tag not in ("article", "main"):
                evidence += NAMED_BOILERPLATE
            elif CONTENT_NAME.search(name):
                evidence += NAMED_CONTENT
        if "hidden" in said or re.search(r"display\s*:\s*none", said.get("style") or "", re.I):
            evidence += NAMED_BOILERPLATE
        self.count += 1
        self.open.append((tag, evidence, self.count))
        self.unread += tag in UNREAD
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML has no self-closing elements beyond the void ones

    def _close_to(self, depth: int) -> None:
        for tag, _, _ in self.open[depth:]:
            self.unread -= tag in UNREAD
            self.links -= tag == "a"
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._close_to(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE or self.open[depth][0] in ("article", "main", "table") and tag == "p":
                return  # a stray end tag closes nothing around it

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.text.append(data)
            if self.links:
                self.link_chars += len(data.strip())


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels with the least total cost: a node against its gain's sign costs |gain|, a parted edge its weight.

    Maximum flow by shortest augmenting paths in layers; True is the side of positive gains.
    """
    n = len(gains)
    source, sink = n, n + 1
    to, room, out = [], [], [[] for _ in range(n + 2)]

    def join(a: int, b: int, forth: float, back: float) -> None:
        for x, y, capacity in ((a, b, forth), (b, a, back)):
            out[x].append(len(to))
            to.append(y)
            room.append(capacity)

    for i, gain in enumerate(gains):
        join(source, i, gain, 0.0) if gain > 0 else join(i, sink, -gain, 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            x = queue.popleft()
            for e in out[x]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[x] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        untried, path, x = [0] * (n + 2), [], source
        while True:
            if x == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                first = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                x = to[path[first] ^ 1]
                del path[first:]
            while untried[x] < len(out[x]):
                e = out[x][untried[x]]
                if room[e] > 1e-9 and level.get(to[e]) == level[x] + 1:
                    path.append(e)
                    x = to[e]
                    break
                untried[x] += 1
            else:
                if not path:
                    break
                x = to[path.pop() ^ 1]
                untried[x] += 1


def main_text(html: str) -> str:
    """The main text of one page, its blocks joined by one space."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    edges, last = [], {}
    for i, (_, _, parent) in enumerate(page.blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOUR))
        if parent in last:
            edges.append((last[parent], i, SAME_PARENT))
        last[parent] = i
    kept = minimum_cut([gain for _, gain, _ in page.blocks], edges)
    return " ".join(text for (text, _, _), keep in zip(page.blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """page_id, url, text and n_chars of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html) for html in texts_of(part, "html")]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_input(spark, folder, "pages"))
