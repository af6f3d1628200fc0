"""Text of web pages as a browser would lay it out: blocks, lists and tables."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript datalist object iframe audio video canvas".split())
#: Elements that are unseen only within another: descriptions of drawings and sources of formulas.
UNSEEN_IN = {"desc": "svg", "metadata": "svg", "defs": "svg", "annotation": "math", "annotation-xml": "math"}
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = PARAGRAPHS | frozenset("address article aside body details dd div dt fieldset figcaption footer form header hr html legend li main nav section summary tr".split())
#: Elements with lines of their own that may be within a paragraph: form text and labels of drawings.
LINES = frozenset("optgroup option select text textarea".split())

#: A start tag ends these open elements, if they were opened within the nearest element of the last set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select", "optgroup"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
#: Elements that an end tag from within does not close from outside.
FENCES = frozenset({"td", "th", "table"})

#: Deeper elements are not nested but follow each other, so that no page is too deep to lay out.
DEEPEST = 150
#: Columns of a table are at most this wide. A longer cell only moves what follows it in its row.
WIDEST = 250
#: The most columns and rows that a cell may reach over, as browsers have it.
MOST_ACROSS, MOST_DOWN = 1000, 65534

NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    __slots__ = ("across", "children", "down", "tag")

    def __init__(self, tag: str, across: int = 1, down: int = 1):
        self.tag, self.across, self.down, self.children = tag, across, down, []


class Open(NamedTuple):
    """An element whose end is still to come."""

    tag: str
    within: Element | None  # what takes its content; none if the element is not shown
    hidden: bool  # it keeps its place, but its text is not seen


def span(value: str | None, most: int) -> int:
    """Over how many columns or rows a cell reaches; 0 stands for all that follow."""
    number = int(value) if value and value.strip().isdecimal() else 1
    return min(number or most, most)


class TreeBuilder(HTMLParser):
    """Builds the tree of what a page shows and adds the end tags that its author left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [Open("html", self.root, False)]
        self.count = Counter()  # open elements by tag

    def leave(self, first: int) -> None:
        for x in self.open[first:]:
            self.count[x.tag] -= 1
        tag, within, _ = self.open[first]
        del self.open[first:]
        if within is not None and within is self.open[-1].within:
            within.children.append(Element(tag))  # the line break after an element that is not nested

    def end(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        """Closes the innermost of these elements unless one of ``within`` is further in."""
        if not any(self.count[x] for x in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self.leave(k)
                return
            if self.open[k].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS:
            self.end(*ENDS[tag])
        elif tag in BLOCKS:
            self.end({"p"}, FENCES)
        if tag in BLOCKS and self.open[-1].tag == "head":
            self.leave(len(self.open) - 1)
        outer, values = self.open[-1], dict(attrs)
        style = values.get("style") or ""
        unseen = tag in UNSEEN or (tag in UNSEEN_IN and self.count[UNSEEN_IN[tag]] > 0)
        within = outer.within
        if unseen or "hidden" in values or NOT_SHOWN.search(style):
            within = None
        elif within is not None:
            element = Element(tag, span(values.get("colspan"), MOST_ACROSS), span(values.get("rowspan"), MOST_DOWN))
            within.children.append(element)
            within = element if len(self.open) <= DEEPEST else within
        if tag not in VOID:
            found = VISIBILITY.search(style)
            self.open.append(Open(tag, within, found[1].lower() in ("hidden", "collapse") if found else outer.hidden))
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self.end({tag}, FENCES - {tag} if tag not in ("tr", "tbody", "thead", "tfoot", "table") else frozenset({"table"}) - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].within is not None and not self.open[-1].hidden:
            self.open[-1].within.children.append(data)


class Cell(NamedTuple):
    column: int
    across: int
    lines: list[str]


def placed(rows: list[list[Element]]) -> list[list[Cell]]:
    """Puts the cells of each row into the columns that cells from above leave free."""
    taken: dict[int, int] = {}
    found = []
    for row in rows:
        below = {k: n - 1 for k, n in taken.items() if n > 1}
        column, cells = 0, []
        for x in row:
            while column in taken:
                column += 1
            cells.append(Cell(column, x.across, laid_out(x).split("\n")))
            if x.down > 1:
                below |= dict.fromkeys(range(column, column + x.across), x.down - 1)
            column += x.across
        taken = below
        found.append(cells)
    return found


def column_starts(rows: list[list[Cell]]) -> list[int]:
    """Where each column begins; a cell over several columns widens the last of them if it must."""
    widths = [0] * max((x.column + x.across for row in rows for x in row), default=0)
    for x in sorted((x for row in rows for x in row), key=lambda x: x.across):
        inner = sum(w + 2 for w in widths[x.column : x.column + x.across - 1] if w)
        last = x.column + x.across - 1
        widths[last] = max(widths[last], min(WIDEST, max(map(len, x.lines)) - inner))
    return [0, *accumulate(w + 2 if w else 0 for w in widths)]


class Layout:
    """Writes visible text with single spaces in lines and breaks between blocks."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.mark = 0, False, "", ""

    def text(self, text: str, kept: bool) -> None:
        if not kept:
            text = SPACE.sub(" ", text)
            if text in ("", " "):
                self.space |= text == " "
                return
            self.space |= text[0] == " "
        if self.breaks or not self.parts or self.mark:
            self.parts += ["\n" * self.breaks if self.parts else "", self.mark or self.indent]
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text.replace("\n", f"\n{self.indent}") if kept else text.strip(" "))
        self.breaks, self.space, self.mark = 0, not kept and text[-1] == " ", ""

    def gap(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def children(self, element: Element, kept: bool) -> None:
        number = 0
        for child in element.children:
            if isinstance(child, str):
                self.text(child, kept)
            else:
                number += child.tag == "li"
                self.element(child, kept, f"{number}. " if element.tag == "ol" else "- ")

    def element(self, element: Element, kept: bool, mark: str) -> None:
        tag = element.tag
        if tag == "br":
            self.breaks, self.space = self.breaks + 1, False
        elif tag == "table":
            self.gap(2)
            self.table(element)
            self.gap(2)
        elif tag == "li":
            self.gap(1)
            outer = self.indent
            self.mark, self.indent = outer + mark, outer + " " * len(mark)
            self.children(element, kept)
            self.indent, self.mark = outer, ""
            self.gap(1)
        elif tag in BLOCKS:
            lines = 2 if tag in PARAGRAPHS and not (tag in ("ul", "ol") and self.indent) else 1
            self.gap(lines)
            self.children(element, kept or tag == "pre")
            self.gap(lines)
        elif tag in LINES:
            self.gap(1)
            self.children(element, kept or tag == "textarea")
            self.gap(1)
        else:
            self.children(element, kept)

    def table(self, table: Element) -> None:
        """Lays out the cells of each row side by side, and what else is in the table before them."""
        rows: list[list[Element]] = []
        waiting = [table]
        while waiting:
            element = waiting.pop()
            if element.tag == "tr":
                for child in element.children:
                    if isinstance(child, str):
                        self.text(child, False)
                rows.append([x for x in element.children if isinstance(x, Element)])
                continue
            inner = []
            for child in element.children:
                if isinstance(child, str):
                    self.text(child, False)
                elif child.tag in ("tr", "thead", "tbody", "tfoot"):
                    inner.append(child)
                else:
                    self.element(child, False, "- ")
                    self.gap(1)
            waiting += reversed(inner)
        cells = placed(rows)
        starts = column_starts(cells)
        for row in cells:
            for k in range(max((len(x.lines) for x in row), default=0)):
                line = ""
                for x in row:
                    if k < len(x.lines) and x.lines[k]:
                        line = f"{line}  " if line and len(line) + 2 > starts[x.column] else line.ljust(starts[x.column])
                        line += x.lines[k]
                if line:
                    self.gap(1)
                    self.text(line, True)


def laid_out(element: Element) -> str:
    layout = Layout()
    layout.children(element, element.tag == "pre")
    return "".join(layout.parts)


def visible_text(html: str | None) -> str:
    """All text of a page that a reader would see."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return laid_out(builder.root)


def extract(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the visible text of each page's whole ``html``.

    A null or empty page has an empty text. A column named ``text`` is replaced, repeated rows
    are laid out each, and an empty table gives an empty result.
    """

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([visible_text(x.as_py()) for x in column], pa.string())

    return pages.withColumn("text", texts(F.col("html")))
