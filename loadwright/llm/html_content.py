"""Main text of web pages by inference on the tree of page elements.

Every block element is either main text or not.  Its own features (tag, class and id
words, amount of text, share of links) speak for one or the other, and so do its parent
and children: potentials on each parent-child edge, learned from labelled pages, say how
often the two agree.  Messages passed from the leaves to the root and back give every
element's exact marginal probability; elements above one half are kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.labelled_pages import PAGES

#: What is never text, to its end tag or else to the end of the page.
RAW = r"<(script|style|template|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
#: The same for elements that hold other ones, if an end tag comes before the next of their kind ...
HIDDEN = r"<(noscript|svg)\b[^>]*+>(?:(?!</?\2\b).)*+</\2\s*>"
#: ... and, for controls, before the text around them goes on.  Without such an end the start tag alone is skipped.
CONTROL = (
    r"<(button|select)\b[^>]*+>(?:(?!</?\3\b|<(?:p|h[1-6]|article|main|section)\b"
    r"|</(?:nav|ul|ol|li|p|section|article|aside|header|footer|main|form|table|body)\b).)*+</\3\s*>"
)
TAG = r"<(?P<ends>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<names>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|{RAW}|{HIDDEN}|{CONTROL}|{TAG}|<[!?/][^>]*+(?:>|\Z)|<[a-z][^>]*\Z", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"(class|id|role|keep)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]{2,}")
#: Elements inside a line of text; all others start and end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr input".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text of their own, whose end may be missing.
UNSEEN = {"head", "noscript", "svg", "button", "select"}
#: An element that the start of another one closes, where it is still open.
CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
INSIDE_PARAGRAPH = INLINE | {"area", "embed", "map", "object", "param", "source", "track"}


class PageTree:
    """Block elements of a page in page order, with the text blocks that lie directly in them."""

    def __init__(self, html: str):
        self.tags, self.parents, self.names, self.marks = ["#page"], [-1], [""], [None]
        self.text, self.linked = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        stack, parts, in_link, done = [0], [], False, 0

        def close_block() -> None:
            if parts:
                words = " ".join(unescape("".join(parts)).split())
                if words:
                    self.blocks.append((stack[-1], words))
                    self.text[stack[-1]] += len(words)
                parts.clear()

        def pop_to(place: int) -> None:
            close_block()
            del stack[place:]

        for match in MARKUP.finditer(html):
            if match.start() > done:
                piece = html[done : match.start()]
                parts.append(piece)
                if in_link:
                    self.linked[stack[-1]] += len(piece)
            done = match.end()
            if match["tag"] is None:
                continue
            tag, ends = match["tag"].lower(), bool(match["ends"])
            if tag in UNSEEN:
                continue
            if tag in INLINE:
                if tag == "a":
                    in_link = not ends
                elif tag == "br":
                    parts.append(" ")
                continue
            if ends:
                place = next((i for i in range(len(stack) - 1, 0, -1) if self.tags[stack[i]] == tag), None)
                if place:
                    pop_to(place)
                continue
            close_block()
            if tag in EMPTY:
                continue
            if tag not in INSIDE_PARAGRAPH and self.tags[stack[-1]] == "p":
                stack.pop()
            while self.tags[stack[-1]] in CLOSED_BY_SIBLING.get(tag, ()):
                stack.pop()
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(match["names"])} if match["names"] else {}
            self.parents.append(stack[-1])
            self.marks.append(names.pop("keep", None) or self.marks[stack[-1]])
            self.tags.append(tag)
            self.names.append(" ".join(names.values()).lower())
            self.text.append(0)
            self.linked.append(0)
            stack.append(len(self.tags) - 1)
        if done < len(html):
            parts.append(html[done:])
        close_block()

    def features(self) -> list[list[str]]:
        """Per element: its tag, its class and id words, and size and link share of its own text."""
        found = []
        for tag, names, text, linked in zip(self.tags, self.names, self.text, self.linked, strict=True):
            row = [f"tag {tag}", *(f"name {word}" for word in set(NAME_WORD.findall(names)))]
            if text:
                row += [f"size {min(2, text // 40)}", f"links {min(2, 3 * linked // text)}"]
            found.append(row)
        return found


class ContentModel:
    """Log potentials of elements and of parent-child edges, counted on labelled pages."""

    def __init__(self, pages: Iterable[str] = PAGES):
        counts, totals, edges = (Counter(), Counter()), [0, 0], np.ones((2, 2))
        for page in pages:
            tree = PageTree(page)
            labels = [int(mark == "1") for mark in tree.marks]
            for label, parent, row in zip(labels, tree.parents, tree.features(), strict=True):
                counts[label].update(row)
                totals[label] += 1
                if parent >= 0:
                    edges[labels[parent], label] += 1
        known = counts[0].keys() | counts[1].keys()
        self.support = {x: math.log((counts[1][x] + 0.02) / (totals[1] + 1)) - math.log((counts[0][x] + 0.02) / (totals[0] + 1)) for x in known}
        self.edges = (edges / edges.sum(axis=1, keepdims=True)).tolist()

    def marginals(self, tree: PageTree) -> list[float]:
        """Each element's probability of being main text, by one pass of messages up the tree and one down."""
        (oo, om), (mo, mm) = self.edges  # from a parent that is other or main to a child that is other or main
        own = [min(max(sum(self.support.get(x, 0.0) for x in row), -12.0), 12.0) for row in tree.features()]
        ratio = [math.exp(x) for x in own]  # main against other, with all that lies below
        upward = [1.0] * len(ratio)
        for i in range(len(ratio) - 1, 0, -1):
            upward[i] = (mo + mm * ratio[i]) / (oo + om * ratio[i])
            parent = tree.parents[i]
            ratio[parent] = min(max(ratio[parent] * upward[i], 1e-100), 1e100)
        belief = ratio[:]
        belief[0] = ratio[0] * 0.1
        for i in range(1, len(ratio)):
            above = belief[tree.parents[i]] / upward[i]
            belief[i] = min(max(ratio[i] * (om + mm * above) / (oo + mo * above), 1e-100), 1e100)
        return [x / (1 + x) for x in belief]

    def extract(self, html: str | None) -> str:
        """The main text: its blocks in page order with white space evened out, joined by two line breaks."""
        if not html:
            return ""
        tree = PageTree(html)
        main = self.marginals(tree)
        return "\n\n".join(text for element, text in tree.blocks if main[element] > 0.5)


def extract_content(pages: DataFrame, labelled: Iterable[str] = PAGES) -> DataFrame:
    """The main text of every row of `pages` (page_id, url, html): page_id, url, text.

    A null or empty page, or one without main text, gives an empty text.  Repeated rows
    stay; other columns are ignored.
    """
    model = ContentModel(labelled)

    def extract(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = pa.array([model.extract(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string")
