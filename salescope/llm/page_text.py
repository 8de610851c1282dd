"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text at its block-level tags.  A classifier weighs what speaks
for and against each block being part of the article; these costs are the capacities
between the block and two terminals.  Edges between blocks that follow each other, or share
a container, make it costly to label neighbours differently.  The minimum cut then
separates the article from menus, notices, adverts, comments and other boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import read_table

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p
    pre section summary table tbody td template tfoot th thead title tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Content of these is never text of the page.
SKIPPED_TAGS = frozenset("""button canvas datalist head iframe noscript object script select style svg template
    textarea title video audio""".split())
# An opening tag of the key closes an open element of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}

# Evidence for the article (positive) or against it (negative), as log odds.
TAG_EVIDENCE = {"article": 5.0, "main": 4.0, "nav": -9.0, "aside": -9.0, "footer": -9.0, "form": -9.0,
                "header": -9.0, "menu": -9.0, "dialog": -9.0, "address": -1.0}
BOILERPLATE_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    byline comment comments consent cookie cookies copyright discussion disqus footer form gdpr header login masthead
    menu meta modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup
    promo promotion promoted recommended related replies reply respond search share sharing sidebar signup skip
    social sponsor sponsored subscribe tags toolbar topbar trending widget widgets""".split())
ARTICLE_NAMES = frozenset("article articlebody body content entry main post story text".split())
BOILERPLATE_NAME_EVIDENCE = -9.0
ARTICLE_NAME_EVIDENCE = 3.0
HIDDEN_EVIDENCE = -9.0
LINK_EVIDENCE = -5.0
WORDS_EVIDENCE, MOST_WORDS_EVIDENCE = 0.1, 2.0
SENTENCE_EVIDENCE = 0.7
PRIOR = -1.0
# Cost of separating two blocks that follow each other, by whether they share a container.
SAME_CONTAINER, NEXT_CONTAINER = 1.5, 0.25
# Capacities up to this are rounding errors.
_NONE = 1e-9

_NAME_WORDS = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Block(NamedTuple):
    text: str
    evidence: float
    container: int


def _evidence_of(tag: str, attributes: list[tuple[str, str | None]]) -> float:
    evidence = TAG_EVIDENCE.get(tag, 0.0)
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop") and value and tag not in ("body", "html"):
            words = set(_NAME_WORDS.findall(_CAMEL.sub(" ", value).lower()))
            if words & BOILERPLATE_NAMES:
                evidence += BOILERPLATE_NAME_EVIDENCE
            elif words & ARTICLE_NAMES:
                evidence += ARTICLE_NAME_EVIDENCE
        elif name == "hidden" or name == "style" and value and re.search(r"display\s*:\s*none", value):
            evidence += HIDDEN_EVIDENCE
    return evidence


class _BlockReader(HTMLParser):
    """Collects the blocks of one page; tags may be left open or closed out of order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, float, int]] = [("", 0.0, 0)]     # tag, evidence so far, container
        self.n_open: Counter[str] = Counter()
        self.skipped = self.links = self.numbers = self.linked = 0
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.count(" ") + 1
            evidence = PRIOR + self.open[-1][1] + min(MOST_WORDS_EVIDENCE, WORDS_EVIDENCE * words)
            evidence += LINK_EVIDENCE * min(1.0, self.linked / len(text))
            if text[-1] in ".!?\"'”»…":
                evidence += SENTENCE_EVIDENCE
            self.blocks.append(Block(text, evidence, self.open[-1][2]))
        self.parts, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def _pop(self, at: int) -> None:
        for tag, _, _ in self.open[at:]:
            self.n_open[tag] -= 1
            self.skipped -= tag in SKIPPED_TAGS
            self.links -= tag == "a"
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            closed = CLOSES.get(tag, {"p"})
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in closed:
                    self._pop(at)
                    break
                if self.open[at][0] in BLOCK_TAGS:
                    break
            if tag == "body":
                self._pop(1)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        self.numbers += 1
        container = self.numbers if tag in BLOCK_TAGS and tag != "p" else self.open[-1][2]
        self.open.append((tag, self.open[-1][1] + _evidence_of(tag, attrs), container))
        self.n_open[tag] += 1
        self.skipped += tag in SKIPPED_TAGS
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1) if self.n_open[tag] else ():
            if self.open[at][0] == tag:
                self._pop(at)
                break
            # A stray closing tag of an inline element doesn't close the blocks around it.
            if tag not in BLOCK_TAGS and self.open[at][0] in BLOCK_TAGS:
                break

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    reader = _BlockReader()
    reader.feed(html)
    reader.close()
    return reader.blocks


def _levels(room: list[float], around: list[dict[int, float]]) -> list[int]:
    """Steps over edges with capacity left from the nearest node with flow to send; -1: out of reach."""
    level = [0 if x > _NONE else -1 for x in room]
    reached = [i for i, x in enumerate(level) if x == 0]
    for i in reached:
        for j, capacity in around[i].items():
            if level[j] < 0 and capacity > _NONE:
                level[j] = level[i] + 1
                reached.append(j)
    return level


def _send(start: int, room: list[float], around: list[dict[int, float]], level: list[int],
          near: list[list[int]], tried: list[int]) -> None:
    """Send flow from one node along rising levels until it has none left or no way remains.

    ``tried`` counts the neighbours of each node that lead nowhere any more.
    """
    path = [start]
    while room[start] > _NONE:
        i = path[-1]
        if room[i] < -_NONE:
            steps = list(zip(path, path[1:]))
            flow = min(room[start], -room[i], *(around[a][b] for a, b in steps))
            room[start] -= flow
            room[i] += flow
            for a, b in steps:
                around[a][b] -= flow
                around[b][a] += flow
            # Go on from the first edge that is full now.
            full = next((at for at, (a, b) in enumerate(steps) if around[a][b] <= _NONE), len(steps))
            del path[full + 1:]
            continue
        while tried[i] < len(near[i]):
            j = near[i][tried[i]]
            if level[j] == level[i] + 1 and around[i][j] > _NONE:
                path.append(j)
                break
            tried[i] += 1
        else:
            path.pop()
            if not path:
                return
            tried[path[-1]] += 1


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the first terminal's side of a minimum cut.

    ``gains`` are the nodes' net capacities to the first terminal (negative: to the second),
    ``edges`` undirected capacities between nodes.  Each pass fills all ways that lead
    straight away from the nodes with flow to send, so a few passes do for long pages.
    """
    room = list(gains)
    around: list[dict[int, float]] = [{} for _ in gains]
    for i, j, capacity in edges:
        around[i][j] = around[i].get(j, 0.0) + capacity
        around[j][i] = around[j].get(i, 0.0) + capacity
    near = [list(nodes) for nodes in around]
    while True:
        level = _levels(room, around)
        if not any(x >= 0 and r < -_NONE for x, r in zip(level, room)):
            return [x >= 0 for x in level]
        tried = [0] * len(room)
        for start, x in enumerate(level):
            if x == 0:
                _send(start, room, around, level, near, tried)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if there is none."""
    blocks = page_blocks(html or "")
    edges = []
    latest: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            near = blocks[i - 1].container == block.container
            edges.append((i - 1, i, SAME_CONTAINER if near else NEXT_CONTAINER))
        if latest.get(block.container, i - 1) != i - 1:
            edges.append((latest[block.container], i, SAME_CONTAINER / 2))
        latest[block.container] = i
    # The costs of both labels differ by the log odds: log(1 + e^x) - log(1 + e^-x) = x.
    kept = minimum_cut([max(-20.0, min(20.0, b.evidence)) for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the html column by ``text`` and ``n_chars`` (its code points).

    Null and empty pages, and pages without an article, get an empty text.  Other columns
    stay, but for columns already named text or n_chars.
    """
    pages = pages.drop("text", "n_chars")
    rest = [c for c in pages.columns if c != html_column]
    # Arrow functions can't take columns with dots in their names, so all travel under plain ones.
    plain = [f"given_{i}" for i in range(len(rest))]
    pages = pages.select(*(F.col(f"`{name}`") for name in [*rest, html_column])).toDF(*plain, "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(rest))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*plain, "text", "n_chars"])

    schema = pages.select(*plain, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.mapInArrow(run, schema).toDF(*rest, "text", "n_chars")


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: main text of every page of the pages table."""
    pages = read_table(spark, base_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))
