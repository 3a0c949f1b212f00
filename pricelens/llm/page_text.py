"""The visible text of web pages, laid out as a reader sees it.

A page is parsed into a tree with the tags that HTML lets authors leave out, and
the tree is rendered: hidden elements give nothing, blocks stand on lines of
their own with blank lines between paragraphs, list items carry their marks, and
the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.llm.columns import map_batches, texts

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object svg audio video canvas datalist".split())
# Blocks with a blank line around them, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | frozenset("html body div article section nav header footer main aside address form fieldset li dt dd "
                            "tr caption figcaption details summary legend option center".split())
# An opening tag ends these open elements, up to the named boundary.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
    **{t: ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
}
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
# The tree is no deeper than this: what deeper elements show is put into the one at this
# depth, on lines of its own for blocks.
MOST_DEPTH = 200
# The most columns and rows that browsers let a cell span.
_SPANS = {"colspan": 1_000, "rowspan": 65_534}
# Cells further to the right span one column each.
_MOST_COLUMNS = 10_000


class Element:
    __slots__ = ("tag", "hidden", "start", "children", "has_cells", "columns", "rows")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag = tag
        self.hidden = tag in HIDDEN or "hidden" in attributes or bool(_UNSEEN.search(attributes.get("style") or ""))
        start = attributes.get("start") or ""
        self.start = int(start) if re.fullmatch(r"-?\d{1,9}", start, re.A) else 1
        self.children: list[Element | str] = []
        self.has_cells = False  # of the table around it
        self.columns, self.rows = (
            min(most, max(1, int(n))) if re.fullmatch(r"\d{1,9}", n := attributes.get(name) or "", re.A) else 1
            for name, most in _SPANS.items()) if tag in ("td", "th") else (1, 1)


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing what its author left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.counts: Counter[str] = Counter()  # of open elements, by tag

    def _end(self, k: int) -> None:
        """End the open elements from the kth on."""
        self.counts.subtract(e.tag for e in self.open[k:])
        del self.open[k:]

    def _close(self, tags: set[str], boundary: set[str]) -> None:
        """End the outermost open element of ``tags`` inside the boundary, and all within it."""
        found = None
        if not any(self.counts[t] for t in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in boundary:
                break
            if self.open[k].tag in tags:
                found = k
        if found:
            self._end(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in _ENDS:
            self._close(*_ENDS[tag])
        elif tag in BLOCKS:
            self._close({"p"}, {"td", "th", "li", "table"})
            if self.open[-1].tag == "head":
                self._end(len(self.open) - 1)
        if tag in ("td", "th") and self.open[-1].tag in ("table", "tbody", "thead", "tfoot"):
            self.handle_starttag("tr", [])
        if tag in ("tr", "td", "th"):
            for around in reversed(self.open):
                if around.tag == "table" or around.has_cells:
                    break
                around.has_cells = True
        element = Element(tag, dict(attrs))
        around = self.open[-1]
        if len(self.open) < MOST_DEPTH or tag in VOID:
            around.children.append(element)
        else:
            if tag in BLOCKS:
                around.children.append(Element("br", {}))
            if not element.hidden:
                element.children = around.children
        if tag not in VOID:
            self.open.append(element)
            self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.counts[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                self._end(k)
                return
            if self.open[k].tag in ("table", "td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return  # a stray end tag inside a cell doesn't end what is around the table

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


class Lines:
    """Collects text into lines, with the blank lines that blocks ask for."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.blank = False

    def text(self, text: str, keep_space: bool) -> None:
        if keep_space:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self.line += first
            for part in rest:
                self.end_line(True)
                self.line = part
            return
        text = _SPACE.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.removeprefix(" ")
        self.line += text

    def end_line(self, even_empty: bool = False) -> None:
        line, self.line = self.line.rstrip(), ""
        if line or even_empty:
            if self.blank and self.lines and self.lines[-1]:
                self.lines.append("")
            self.blank = False
            self.lines.append(line)


def _width(text: str) -> int:
    """Columns that a text takes: wide characters take two, combining ones none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def _sort_out(part: Element, row: list[Element] | None, rows: list[list[Element]], others: list[Element | str]) -> None:
    """Add a table's cells to their rows, also those inside a form or the like, and all else to ``others``."""
    for child in part.children:
        if isinstance(child, str):
            others.append(child)
        elif child.hidden:
            continue
        elif child.tag in ("td", "th"):
            if row is None:
                row = []
                rows.append(row)
            row.append(child)
            others.append(" ")
        elif child.tag == "tr":
            rows.append([])
            _sort_out(child, rows[-1], rows, others)
            others.append(" ")
        elif child.tag in ("thead", "tbody", "tfoot") or child.has_cells and child.tag != "table":
            _sort_out(child, row, rows, others)
        else:
            others.append(child)


def _render_table(table: Element, out: Lines) -> None:
    rows: list[list[Element]] = []
    others: list[Element | str] = []
    _sort_out(table, None, rows, others)
    for part in others:  # captions, and text that stands outside any cell
        _render(part, out, False)
    out.end_line()
    # Each cell with its first column.  Columns that a cell above reaches down to are passed over.
    placed: list[list[tuple[int, Element, list[str]]]] = []
    reached: dict[int, int] = {}
    for number, row in enumerate(rows):
        placed.append([])
        column = 0
        for cell in row:
            while reached.get(column, 0) > number:
                column += 1
            cell.columns = min(cell.columns, max(1, _MOST_COLUMNS - column))
            placed[-1].append((column, cell, render(cell).split("\n")))
            if cell.rows > 1:
                reached.update((column + k, number + cell.rows) for k in range(cell.columns))
            column += cell.columns
    widths = [0] * max((c + cell.columns for row in placed for c, cell, _ in row), default=0)
    spread = lambda c, cell: sum(widths[c:c + cell.columns]) + 2 * (cell.columns - 1)
    for column, cell, lines in sorted((x for row in placed for x in row), key=lambda x: x[1].columns):
        widths[column + cell.columns - 1] += max(0, max(map(_width, lines)) - spread(column, cell))
    at = [0, *accumulate(w + 2 for w in widths)]
    for row in placed:
        for k in range(max((len(lines) for _, _, lines in row), default=0)):
            line, end = "", 0
            for column, _, lines in row:
                text = lines[k] if k < len(lines) else ""
                line += " " * (at[column] - end) + text
                end = at[column] + _width(text)
            out.line = line
            out.end_line()


def _render(node: Element | str, out: Lines, keep_space: bool) -> None:
    if isinstance(node, str):
        out.text(node, keep_space)
        return
    if node.hidden:
        return
    tag = node.tag
    if tag == "br":
        out.end_line(True)
        return
    if tag in BLOCKS:
        out.end_line()
        out.blank |= tag in SPACED
    if tag == "table":
        _render_table(node, out)
    elif tag in ("ul", "ol"):
        number = node.start
        for child in node.children:
            if isinstance(child, Element) and child.tag == "li" and not child.hidden:
                mark = f"{number}. " if tag == "ol" else "- "
                number += 1
                inner = render(child)
                out.end_line()
                for k, line in enumerate(inner.split("\n") if inner else []):
                    out.line = (mark if k == 0 else " " * len(mark)) + line if line else ""
                    out.end_line(True)
            else:
                _render(child, out, keep_space)
    else:
        for child in node.children:
            _render(child, out, keep_space or tag in ("pre", "textarea"))
    if tag in ("td", "th"):
        out.text(" ", False)
    if tag in BLOCKS:
        out.end_line()
        out.blank |= tag in SPACED


def render(element: Element) -> str:
    """The text of what is in an element."""
    out = Lines()
    for child in element.children:
        _render(child, out, False)
    out.end_line()
    return "\n".join(out.lines).strip("\n")


def visible_text(html: str) -> str:
    """The text that a page shows."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: the id column and ``text``, all the text that the page shows.

    A null or empty page, and one that shows nothing, gives an empty text.  Rows with
    null or equal ids are read like any other; other columns are ignored.
    """
    def step(batch: pa.RecordBatch) -> dict:
        return {id_col: batch.column(0), "text": pa.array(map(visible_text, texts(batch.column(1))), pa.string())}

    id_type = pages.schema[id_col].dataType.simpleString()
    return map_batches(pages.select(id_col, html_col), f"`{id_col}` {id_type}, text string", lambda: step)
