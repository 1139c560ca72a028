"""The visible text of HTML pages, laid out like a browser would.

A tree builder closes elements whose end tags are implied and leaves out what
isn't shown. The tree is then rendered as plain text: blocks stand on lines of
their own with blank lines around paragraphs, list items get their marks and
indents, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Generator, Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe noembed noframes xmp".split())
HIDDEN = RAW - {"textarea", "xmp"} | set("head datalist object audio video canvas svg".split())
#: What can stand in a head; any other tag, and any text, ends it.
IN_HEAD = set("base link meta title style script noscript noframes template".split())
#: Blocks with a blank line around them, and those that only begin a line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | set(
    "html body div section article aside nav header footer main address li dt dd tr td th thead tbody tfoot caption "
    "form fieldset legend figcaption details summary option center".split()
)
#: An opening tag closes these elements, if one is open within the nearest of the scope that follows.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
#: So many lists, quotes and tables within each other are set in; deeper ones keep their lines and marks.
DEEPEST_INDENT = 50
_PIECES = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)", re.S)
_TAG_ENDS = {True: re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>"), False: re.compile("[^>]*+>")}
_ATTRIBUTE = re.compile(r"([^\s/>=][^\s/>=]*)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]*))?")
_MAY_HIDE = re.compile("hidden|style", re.I)
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)


def attribute_values(attributes: str) -> dict[str, str]:
    """The attributes of a tag by their lower-cased names; the first of a name counts."""
    values: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), unescape(value[1:-1] if value[:1] in ("'", '"') else value))
    return values


def unseen(attributes: str) -> bool:
    """Whether a tag's attributes hide its element on the screen."""
    if not _MAY_HIDE.search(attributes):
        return False
    values = attribute_values(attributes)
    found = sorted(_STYLE.findall(values.get("style", "")), key=lambda rule: bool(rule[2]))
    style = {name.lower(): value.lower() for name, value, _ in found}
    return "hidden" in values or style.get("display") == "none" or style.get("visibility") == "hidden"


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag, self.attributes, self.children = tag, attributes, []


def parse(html: str) -> Element:
    """The tree of what a page shows. Children are elements and texts.

    Works through the page once. If a quote within a tag is never closed, quotes
    mean nothing from there on; a tag that never ends is text.
    """
    root = Element("html")
    stack, at, quotes = [root], 0, True
    places: dict[str, list[int]] = defaultdict(list)  # where each tag's open elements are in the stack

    def pop(height: int) -> None:
        while len(stack) > height:
            places[stack.pop().tag].pop()

    def close(tags: set[str], scope: set[str]) -> None:
        nearest = max((places[tag][-1] for tag in tags if places[tag]), default=0)
        if nearest and all(places[tag][-1] <= nearest for tag in scope if places[tag]):
            pop(nearest)

    def end_head() -> None:
        if stack[-1].tag == "head":
            pop(len(stack) - 1)

    while at < len(html):
        piece = _PIECES.search(html, at)
        tag_end = None
        if piece and piece[2]:
            tag_end = _TAG_ENDS[quotes].match(html, piece.end())
            if not tag_end:
                quotes = False
                tag_end = _TAG_ENDS[quotes].match(html, piece.end())
            if not tag_end:
                piece = None
        text = html[at : piece.start() if piece else len(html)]
        if text:
            if text.strip():
                end_head()
            stack[-1].children.append(unescape(text))
        if not piece:
            break
        at = piece.end()
        if not tag_end:
            continue
        end, tag, attributes = piece[1], piece[2].lower(), tag_end[0][:-1]
        at = tag_end.end()
        if end:
            close({tag}, {"table"} if tag not in ("table", "body", "html") else set())
            continue
        if tag not in IN_HEAD:
            end_head()
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            close({"p"}, BLOCKS - {"p"})
        element = Element(tag, attributes)
        if tag in RAW:
            closing = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            element.children.append(html[at : closing.start() if closing else len(html)])
            at = closing.end() if closing else len(html)
        if tag not in HIDDEN and not unseen(attributes):
            stack[-1].children.append(element)
        if tag not in VOID and tag not in RAW and not attributes.endswith("/"):
            places[tag].append(len(stack))
            stack.append(element)
    return root


class _Lines:
    """Text under construction: lines, and how many line breaks must come before the next word.

    ``feeds`` counts the line feeds of preformatted text since its last line with characters.
    """

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []  # the pieces of the last line
        self.breaks = self.feeds = 0
        self.begun = False

    def end_line(self, breaks: int = 1) -> None:
        self.breaks, self.feeds = max(self.breaks, breaks), 0

    def feed(self, times: int = 1) -> None:
        for _ in range(times):
            self.lines.append("".join(self.line))
            self.line = []

    def write(self, text: str) -> None:
        if not text:
            return
        if self.breaks and self.begun:
            self.feed(self.breaks if self.line else self.breaks - 1)
        self.breaks, self.begun = 0, True
        self.line.append(text)

    def words(self, text: str) -> None:
        found = text.split()
        spaced = not self.line or self.line[-1][-1] == " "
        if found:
            glued = self.breaks or spaced or not text[0].isspace()
            self.write(("" if glued else " ") + " ".join(found) + (" " if text[-1].isspace() else ""))
        elif text and not self.breaks and not spaced:
            self.line.append(" ")

    def preformatted(self, text: str) -> None:
        """Text with its own line feeds and spaces; line feeds at either end of a block don't show."""
        for i, line in enumerate(text.split("\n")):
            self.feeds += i > 0
            if line:
                if not self.breaks and self.begun:
                    self.feed(self.feeds)
                self.write(line)
                self.feeds = 0

    def block(self, lines: list[str], first: str = "", rest: str = "") -> None:
        for i, line in enumerate(lines):
            self.end_line()
            self.write((rest if i else first) + line if line or not i else " ")

    def finished(self) -> list[str]:
        lines = [line.rstrip() for line in [*self.lines, "".join(self.line)]]
        while lines and not lines[-1]:
            lines.pop()
        return lines


#: A step of rendering: yields the steps within it and gets their results, so that no page is too deep.
Step = Generator["Step", "list[str] | None", "list[str] | None"]


def _run(step: Step) -> list[str] | None:
    steps, result = [step], None
    while steps:
        try:
            steps.append(steps[-1].send(result))
            result = None
        except StopIteration as end:
            steps.pop()
            result = end.value
    return result


def _table(table: Element, pre: bool, depth: int) -> Step:
    """The rows of a table, its cells aligned; cells of several lines stay side by side."""
    rows, captions, groups = [], [], [table]
    while groups:
        group = groups.pop(0)
        for child in group.children:
            if isinstance(child, str):
                captions += [child.strip()] if child.strip() else []
            elif child.tag == "tr":
                row = []
                for cell in child.children:
                    if isinstance(cell, Element):
                        row.append((yield _lines(cell, pre, depth)))
                    elif cell.strip():
                        row.append(cell.split("\n"))
                rows.append(row)
            elif child.tag in ("thead", "tbody", "tfoot", "colgroup"):
                groups.append(child)
            else:
                captions += yield _lines(child, pre, depth)
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            widths += [0] * (i + 1 - len(widths))
            widths[i] = max(widths[i], *map(len, cell), 0) if cell else widths[i]
    lines = captions
    for row in rows:
        for k in range(max((len(cell) for cell in row), default=0)):
            parts = [(cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(row, widths)]
            lines.append("  ".join(parts).rstrip())
    return lines


def _walk(element: Element, out: _Lines, pre: bool, depth: int) -> Step:
    pre = pre or element.tag == "pre"
    start = attribute_values(element.attributes).get("start", "") if element.tag == "ol" else ""
    number = int(m[0]) if (m := re.match(r"\s*[0-9]{1,9}", start)) else 1
    for child in element.children:
        if isinstance(child, str):
            (out.preformatted if pre else out.words)(child)
            continue
        tag = child.tag
        if tag == "br" and pre:
            out.preformatted("\n")
            continue
        if tag == "br":
            out.feed()
            continue
        breaks = 2 if tag in SPACED else 1 if tag in BLOCKS else 0
        if breaks:
            out.end_line(breaks)
        first = rest = "  " if tag in ("dd", "blockquote") else ""
        if tag == "li":
            first = f"{number}. " if element.tag == "ol" else "- "
            rest = " " * len(first)
            number += 1
        if depth == DEEPEST_INDENT and (first or tag == "table"):
            out.write(first.lstrip())
            yield _walk(child, out, pre, depth)
        elif tag == "table":
            out.block((yield _table(child, pre, depth + 1)))
        elif first:
            lines = yield _lines(child, pre, depth + 1)
            out.block(lines or [""] * (tag == "li"), first, rest)
        else:
            yield _walk(child, out, pre, depth)
        if breaks:
            out.end_line(breaks)


def _lines(element: Element, pre: bool = False, depth: int = 0) -> Step:
    """The lines of text that an element shows; ``pre`` if it stands in preformatted text."""
    out = _Lines()
    yield _walk(element, out, pre, depth)
    return out.finished()


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for null, and for a page that shows none."""
    return "\n".join(_run(_lines(parse(html or ""))))


def render_pages(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` of every row of ``pages`` (``page_id``, ``html``); other columns are ignored."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(visible_text, na_action=None)

    return pages.select("page_id", F.pandas_udf(texts, "string")(F.coalesce("html", F.lit(""))).alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return render_pages(read_table(spark, tables_dir, "pages"))
