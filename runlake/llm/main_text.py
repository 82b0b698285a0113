"""Main text of web pages by minimum-cut labelling.

A page is split into text blocks.  A linear classifier over each block's tags, class names,
length and links gives it a cost for either label; these are its capacities to the source
(content) and the sink (boilerplate).  Neighbouring blocks, and more so blocks under one
parent, are tied by edges that cost something to cut.  The minimum cut labels all blocks at
once, so that a short paragraph among others stays and a long advert does not.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# A tag's attributes.  Quotes count only after an equals sign, and outside them the next "<" starts a new tag.
_ATTRIBUTES = r"(?:[^<>=]|=\s*+(?:\"[^\"]*\"|'[^']*'|))*+"
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){_ATTRIBUTES}(?<=/)>"
                     r"|<(script|style|template|noscript|svg|textarea|select|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
                     rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>|<[!?][^<>]*>", re.S | re.I)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Tags that run within a line of text; every other tag starts a new block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An open tag of these ends at the next one of its kind.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
# Any other tag or text ends an open head.
_WITHIN_HEAD = frozenset("head title base link meta".split())

# What tags and words in class names, ids and roles say about the text inside: above zero for content.
_TAG_WORTH = {"article": 6.0, "main": 5.0, "head": -30.0, "title": -30.0, "nav": -12.0, "menu": -12.0, "footer": -12.0, "aside": -12.0,
              "header": -8.0, "form": -12.0, "button": -12.0, "dialog": -12.0, "h1": 2.0, "p": 1.0, "blockquote": 1.0, "pre": 1.0}
_WORD_WORTH = {
    **dict.fromkeys("article content post entry story main body text".split(), 2.0),
    **dict.fromkeys("ad ads advert adverts advertisement banner sponsor sponsored promo promotion popup modal cookie cookies consent "
                    "notice notices gdpr newsletter subscribe signup comment comments reply replies disqus respond sidebar widget related "
                    "recommended share sharing social nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer header "
                    "masthead copyright legal login search toolbar tags contentinfo complementary".split(), -12.0),
}
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A run of text between block tags."""

    text: str
    worth: float  # what its tags and their names say
    parent: int
    linked: int  # characters within links


@dataclass
class _Region:
    """The blocks within a tag whose names speak of boilerplate."""

    worth: float
    start: int
    end: int | None = None


@dataclass
class _Open:
    tag: str
    number: int
    worth: float
    region: _Region | None = None


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    linked: int = 0


def _names_worth(attributes: str) -> float:
    words = {w for groups in _NAMED.findall(attributes) for w in _WORD.findall("".join(groups).lower())}
    marks = [_WORD_WORTH[w] for w in words if w in _WORD_WORTH]
    return min(marks) if marks and min(marks) < 0 else max(marks, default=0.0)


def _count_regions(blocks: list[Block], regions: list[_Region]) -> None:
    """Lowers the worth of the blocks in each region, unless its tag is a wrapper.

    A wrapper holds most of the page's plain text, and hardly any text marked as content lies
    outside it: there, a name like has-sidebar tells of the layout.  Long comments below a
    marked article are no wrapper.
    """
    plain = [0, *accumulate(len(b.text) - min(b.linked, len(b.text)) if b.worth >= 0 else 0 for b in blocks)]
    wide = [r for r in regions if 2 * (plain[r.end] - plain[r.start]) > plain[-1]]

    def lower(chosen: list[_Region]) -> None:
        steps = [0.0] * (len(blocks) + 1)
        for region in chosen:
            steps[region.start] += region.worth
            steps[region.end] -= region.worth
        for block, worth in zip(blocks, accumulate(steps), strict=False):
            block.worth += worth

    lower([r for r in regions if 2 * (plain[r.end] - plain[r.start]) <= plain[-1]])
    marked = [0, *accumulate(len(b.text) if b.worth > 2 else 0 for b in blocks)]
    lower([r for r in wide if 10 * (marked[-1] - marked[r.end] + marked[r.start]) > plain[r.end] - plain[r.start]])


def text_blocks(source: str) -> list[Block]:
    """The page's blocks in order, character references decoded and white space turned into single spaces."""
    page, stack, links, count = _Page(), [_Open("", 0, 0.0)], 0, 0
    regions: list[_Region] = []

    def close() -> None:
        if page.text:
            text = " ".join(html.unescape("".join(page.text)).split())
            if text:
                if stack[-1].tag == "head":
                    leave(len(stack) - 1)
                page.blocks.append(Block(text, stack[-1].worth, stack[-1].number, page.linked))
            page.text.clear()
            page.linked = 0

    def leave(depth: int) -> None:
        for left in stack[depth:]:
            if left.region:
                left.region.end = len(page.blocks)
        del stack[depth:]

    last = 0
    for m in _MARKUP.finditer(source):
        if m.start() > last:
            page.text.append(source[last:m.start()])
            page.linked += links and m.start() - last
        last = m.end()
        if not m[3]:
            continue
        tag, ends = m[3].lower(), bool(m[2])
        if tag in _INLINE:
            links = (0 if ends else 1) if tag == "a" else links
            if tag == "br":
                page.text.append(" ")
            continue
        close()
        if ends:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                leave(depth)
        elif tag not in _VOID:
            if tag not in _WITHIN_HEAD and (head := next((i for i, o in enumerate(stack[:4]) if o.tag == "head"), 0)):
                leave(head)
            if tag in _SELF_CLOSING and stack[-1].tag == tag:
                leave(len(stack) - 1)
            count += 1
            named = _names_worth(m[4]) if m[4] and tag not in ("html", "body") else 0.0
            region = _Region(named, len(page.blocks)) if named < 0 else None
            if region:
                regions.append(region)
            stack.append(_Open(tag, count, stack[-1].worth + _TAG_WORTH.get(tag, 0.0) + max(named, 0.0), region))
        links = 0
    if last < len(source):
        page.text.append(source[last:])
    close()
    leave(1)
    _count_regions(page.blocks, regions)
    return page.blocks


def label_costs(block: Block) -> float:
    """The classifier: how much dearer it is to call the block boilerplate than content."""
    size, linked = len(block.text), min(1.0, block.linked / len(block.text))
    return block.worth + min(2.0, size / 100) - 0.5 - 4.0 * linked


def content_side(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The minimum cut: True for the nodes on the source's side.

    A positive cost is the node's capacity from the source, a negative one that to the sink.
    Nodes whose own capacity outweighs all their edges are settled beforehand, which does not
    change the cut; flow is then sent along shortest paths among the rest.
    """
    costs, near = list(costs), [{} for _ in costs]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    side: list[bool | None] = [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        node = waiting.popleft()
        if side[node] is None and abs(costs[node]) >= sum(near[node].values()):
            side[node] = costs[node] >= 0
            for other, weight in near[node].items():
                costs[other] += weight if side[node] else -weight
                del near[other][node]
                waiting.append(other)
            near[node] = {}
    free = [i for i, s in enumerate(side) if s is None]
    while free:
        # Shortest path from any node with source capacity left to any with sink capacity left.
        reached = {i: i for i in free if costs[i] > 1e-9}
        queue, end = deque(reached), None
        while queue:
            node = queue.popleft()
            if costs[node] < -1e-9:
                end = node
                break
            for other, room in near[node].items():
                if room > 1e-9 and other not in reached:
                    reached[other] = node
                    queue.append(other)
        if end is None:
            for i in free:
                side[i] = i in reached
            break
        path = [end]
        while reached[path[-1]] != path[-1]:
            path.append(reached[path[-1]])
        flow = min(costs[path[-1]], -costs[end], *(near[b][a] for a, b in zip(path, path[1:], strict=False)))
        costs[path[-1]] -= flow
        costs[end] += flow
        for a, b in zip(path, path[1:], strict=False):
            near[b][a] -= flow
            near[a][b] += flow
    return [bool(s) for s in side]


def main_text(source: str | None, next_to: float = 0.3, same_parent: float = 0.7) -> str:
    """The page's content blocks, one per line; empty if it has none."""
    blocks = text_blocks(source or "")
    edges = [(i, i + 1, next_to + same_parent * (a.parent == b.parent))
             for i, (a, b) in enumerate(zip(blocks, blocks[1:], strict=False))]
    last_under: dict[int, int] = {}
    for i, block in enumerate(blocks):  # blocks of one parent that others lie between
        if (before := last_under.get(block.parent, i - 1)) < i - 1:
            edges.append((before, i, same_parent))
        last_under[block.parent] = i
    kept = content_side([label_costs(b) for b in blocks], edges)
    if not any(kept):  # a short page may hold nothing that looks like an article
        kept = [b.worth >= 0 and 2 * b.linked < len(b.text) for b in blocks]
    return "\n".join(b.text for b, k in zip(blocks, kept, strict=True) if k)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and ``text`` of every page.

    Null and empty pages have an empty text.  A page on which nothing looks like an article gives
    the text that is neither linked nor marked as anything else.
    Other columns are ignored; repeated rows are extracted each time.  An empty table gives an empty result.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(body_col).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(body.as_py()) for body in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "url", "text"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, url string, text string").withColumnsRenamed(
        {"id": id_col, "url": url_col})
