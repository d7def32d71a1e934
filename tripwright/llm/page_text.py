"""Text of web pages as a reader sees it: a tree with implied tags, visibility rules and a simple layout.

Headings and paragraphs are set apart by an empty line and other blocks by a new line.  List
items get a mark and an indent, and table cells are padded so that columns line up.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.session import ship_package

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head title script style template noscript iframe object audio video canvas datalist".split())
#: Within an svg, text shows only inside the first and never inside the second.
SVG_TEXT, SVG_UNSEEN = {"text", "foreignobject"}, set("clippath defs desc marker mask metadata pattern symbol".split())
#: What can stand in a head; anything else begins the body.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = APART | set("address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html legend li main menu nav section summary".split())
CELLS, ROWS = {"td", "th"}, {"thead", "tbody", "tfoot"}
#: An opening tag ends these open elements, unless one of the others lies between.
IMPLIED_ENDS = (
    {tag: ({"p"}, CELLS | {"button", "caption"}) for tag in BLOCKS - {"body", "html", "caption", "legend"}}
    | {"li": ({"li", "p"}, CELLS | {"ul", "ol", "menu"})}
    | {tag: ({"dd", "dt", "p"}, CELLS | {"dl"}) for tag in ("dd", "dt")}
    | {tag: (CELLS | {"caption"}, {"table"}) for tag in CELLS}
    | {"tr": (CELLS | {"tr", "caption"}, {"table"})}
    | {tag: (CELLS | ROWS | {"tr", "caption"}, {"table"}) for tag in ROWS}
    | {"body": ({"head"}, set()), "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"})}
)
BLANKS = re.compile("[ \t\n\r\f]+")
SEEN_BY = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)", re.I)
NESTED_CSS = re.compile(r"/\*.*?\*/|@[^{};]*\{(?:[^{}]*\{[^{}]*\})*[^{}]*\}", re.S)
CSS_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
WIDEST_PADDED, DEEPEST_INDENT, WIDEST_SPAN = 40, 20, 50
TAG_START = re.compile(r"<[a-zA-Z/!?]")
#: Wrapped rows take at most so many characters for each one of their text.
MOST_PADDING = 50
WRAPPED = re.compile(rf"(?! )(?:.{{1,{WIDEST_PADDED}}}(?= |$)|.{{{WIDEST_PADDED}}})")


class Element:
    __slots__ = ("tag", "children", "given", "visible")

    def __init__(self, tag: str, given: dict[str, str | None] | None = None, visible: bool = True):
        self.tag, self.given, self.visible, self.children = tag, given or {}, visible, []

    def number(self, name: str, default: int) -> int:
        """An attribute that is a whole number."""
        text = self.given.get(name) or ""
        return int(text) if text.isascii() and text.isdigit() and len(text) < 10 else default


class TreeBuilder(HTMLParser):
    """Builds the tree of visible elements and texts; what is not shown is left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open, self.counts = [self.root], Counter()
        self.unseen_from = 0
        #: (display or visibility, selector) to its last rule: (number of the rule, value).
        self.rules: dict[tuple[str, str], tuple[int, str]] = {}

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![CDATA[`` are comments up to the next ``>``."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.counts[tag]:
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close({"head"}, (), every=True)
        ends, walls = IMPLIED_ENDS.get(tag, ((), ()))
        if any(self.counts[t] for t in ends):
            self._close(ends, walls, every=True)
        if tag in VOID:
            if not self.unseen_from and tag in ("br", "hr"):
                self.open[-1].children.append(Element(tag))
            return
        given, parent = dict(attrs), self.open[-1]
        folded = parent.tag == "details" and "open" not in parent.given and (tag != "summary" or any(isinstance(c, Element) for c in parent.children))
        display, visibility = self._style("display", tag, given), self._style("visibility", tag, given)
        element = Element(tag, given, parent.visible if visibility is None else visibility not in ("hidden", "collapse"))
        self.open.append(element)
        self.counts[tag] += 1
        if not self.unseen_from:
            if tag in UNSEEN or (self.counts["svg"] and tag in SVG_UNSEEN) or folded or self._hidden(tag, given, display):
                self.unseen_from = len(self.open)
            elif tag == "select" or (tag == "text" and self.counts["svg"]):  # stands apart from its neighbours
                self.open[-2].children += [" ", element, " "]
            else:
                self.open[-2].children.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif self.counts[tag] and tag not in ("html", "body"):
            self._close({tag}, () if tag in CELLS or tag in ROWS or tag in ("table", "tr") else CELLS)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and BLANKS.sub("", data):
            self._close({"head"}, (), every=True)
        if not self.unseen_from:
            inner = self.open[-1]
            if inner.tag == "pre" and not inner.children:  # a line break right after the tag is none of the text
                data = data.removeprefix("\r").removeprefix("\n")
            folded = inner.tag == "details" and "open" not in inner.given
            if data and inner.visible and not folded and (not self.counts["svg"] or any(self.counts[t] for t in SVG_TEXT)):
                inner.children.append(data)
        elif self.open[-1].tag == "style":
            for names, rule in CSS_RULE.findall(NESTED_CSS.sub("", data)):
                for kind, value in SEEN_BY.findall(rule):
                    self.rules |= {(kind.lower(), n.strip().lower()): (len(self.rules), value.lower()) for n in names.split(",")}

    def _style(self, kind: str, tag: str, given: dict[str, str | None]) -> str | None:
        """Value of ``display`` or ``visibility``: that of the element itself, else of the strongest and last rule for it."""
        own = [value.lower() for name, value in SEEN_BY.findall(given.get("style") or "") if name.lower() == kind]
        if own or not self.rules:
            return own[-1] if own else None
        names = [(0, tag), *((1, "." + c.lower()) for c in (given.get("class") or "").split()), (2, "#" + (given.get("id") or "").lower())]
        return max(((strength, *self.rules[kind, name]) for strength, name in names if (kind, name) in self.rules), default=(None,))[-1]

    def _hidden(self, tag: str, given: dict[str, str | None], display: str | None) -> bool:
        if tag in ("option", "optgroup"):  # a closed list shows its choice even if that is hidden in the open one
            return False
        if self.counts["svg"] and (given.get("display") == "none" or given.get("visibility") in ("hidden", "collapse")):
            return True
        return display == "none" or (display is None and ("hidden" in given or (tag == "dialog" and "open" not in given)))

    def _close(self, tags, walls, every: bool = False) -> None:
        """End the innermost open element of ``tags`` (or the outermost) that no wall encloses, and all within it."""
        found, left = 0, sum(self.counts[t] for t in tags)
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                found, left = k, left - 1
                if not every or not left:
                    break
            elif self.open[k].tag in walls:
                break
        if found:
            self.counts.subtract(e.tag for e in self.open[found:])
            del self.open[found:]
            if self.unseen_from > len(self.open):
                self.unseen_from = 0


class Lines:
    """Text laid out in lines; blanks collapse, and gaps between blocks never add up."""

    def __init__(self) -> None:
        self.done, self.line, self.gap, self.mark = [], [], 0, ""

    def text(self, text: str) -> None:
        text = BLANKS.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.words(text)

    def words(self, text: str) -> None:
        if not self.line:
            self.done += [""] * (self.gap - 1 if self.done else 0)
            self.line, self.gap, self.mark = [self.mark] if self.mark else [], 0, ""
        self.line.append(text)

    def end(self, gap: int) -> None:
        if self.line:
            self.done.append("".join(self.line).rstrip(" "))
            self.line = []
        self.gap = max(self.gap, gap)

    def result(self) -> str:
        self.end(0)
        return "\n".join(self.done)


class Table:
    """Rows of cells, in which a cell that spans rows or columns leaves empty ones where it reaches."""

    def __init__(self) -> None:
        self.rows: list[list[str]] = []
        #: The last row that a cell from above or from the left covers, by column.
        self.covered: dict[int, int] = {}

    def add(self, cell: str, columns: int, rows: int) -> None:
        self.rows = self.rows or [[]]
        row, at = self.rows[-1], len(self.rows) - 1
        while self.covered.get(len(row), -1) >= at:
            row.append("")
        for k in range(len(row), len(row) + min(max(columns, 1), WIDEST_SPAN)):
            self.covered[k] = at + max(rows, 1) - 1
        row.append(cell)


def aligned(rows: list[list[str]]) -> list[str]:
    """Rows of cells as lines whose columns line up; a cell wider than ``WIDEST_PADDED`` goes on below, in its column.

    The last cell of a row pushes nothing aside and stays in one line.  So do all cells of a
    row that would otherwise be mostly padding, such as a huge cell among hundreds of columns.
    """
    wrapped = [[WRAPPED.findall(cell) if len(cell) > WIDEST_PADDED and k < len(row) else [cell] for k, cell in enumerate(row, 1)] for row in rows]
    widths = Counter()
    for row in wrapped:
        for k, parts in enumerate(row):
            widths[k] = max(widths[k], min(max(map(len, parts)), WIDEST_PADDED))
    full, lines = sum(widths.values()), []
    for row, cells in zip(rows, wrapped):
        if max(map(len, cells)) * full > MOST_PADDING * sum(map(len, row)):
            cells = [[cell] for cell in row]
        for line in zip_longest(*cells, fillvalue=""):
            lines.append(" | ".join(part.ljust(widths[k]) for k, part in enumerate(line)).rstrip(" "))
    return lines


def shown_options(select: Element) -> list[Element | str]:
    """What a list shows: its chosen or else first enabled option, or all options if it is an open one."""
    rows = select.given.get("size") or ""
    opened = "multiple" in select.given or (rows.isascii() and rows.isdigit() and rows.strip("0") not in ("", "1"))
    found, steps = [], [(child, False) for child in reversed(select.children)]
    while steps:
        node, disabled = steps.pop()
        if isinstance(node, str):
            continue
        disabled = disabled or "disabled" in node.given
        if node.tag == "option" or (opened and node.tag == "optgroup" and node.given.get("label")):
            found.append((node, disabled))
        if node.tag != "option":
            steps += [(child, disabled) for child in reversed(node.children)]
    if opened:
        shown = [node for node, _ in found if "hidden" not in node.given]
    else:
        shown = [node for node, _ in found if "selected" in node.given][-1:] or [node for node, disabled in found if not disabled][:1]
    texts = [[node.given["label"]] if node.given.get("label") else node.children for node in shown]
    return [part for text in texts for part in (*text, *([Element("br")] if opened else []))]


def layout(root: Element) -> str:
    """The text of a tree, walked without recursion so that any depth will do."""
    out, outer, tables, lists, pre = Lines(), [], [], [], 0
    steps: list[tuple[bool, Element | str]] = [(True, root)]
    while steps:
        entering, node = steps.pop()
        if isinstance(node, str):
            if pre:
                for k, line in enumerate(node.split("\n")):
                    if k:
                        out.end(1) if out.line else out.done.append("")
                    if line:
                        out.words(line)
            else:
                out.text(node)
            continue
        tag = node.tag
        if tag == "br":
            out.end(1) if out.line else out.end(2)
            continue
        if tag in BLOCKS:
            out.end(2 if tag in APART and not (tag in ("ul", "ol") and len(lists) > (not entering)) else 1)
        if entering:
            steps.append((False, node))
            steps += [(True, child) for child in reversed(shown_options(node) if tag == "select" else node.children)]
            if tag in ("ul", "ol", "menu"):
                lists.append([tag, node.number("start", 1)])
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 1]
                kind[1] = node.number("value", kind[1])
                out.mark = "  " * min(len(lists) - 1, DEEPEST_INDENT) + (f"{kind[1]}. " if kind[0] == "ol" else "- ")
                kind[1] += 1
            elif tag == "pre":
                pre += 1
            elif tag == "table":
                tables.append(Table())
            elif tag == "tr" and tables:
                tables[-1].rows.append([])
            elif tag in CELLS and tables:
                outer.append((out, lists, pre))
                out, lists, pre = Lines(), [], 0
        elif tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "li":
            out.mark = ""
        elif tag == "pre":
            pre -= 1
        elif tag in CELLS and tables:
            cell = " ".join(line.strip() for line in out.result().split("\n") if line)
            out, lists, pre = outer.pop()
            tables[-1].add(cell, node.number("colspan", 1), node.number("rowspan", 1))
        elif tag == "table":
            for line in aligned([row for row in tables.pop().rows if any(row)]):
                out.words(line)
                out.end(1)
            out.end(2)
    return out.result()


def page_text(html: str | None) -> str:
    """Visible text of one page; a null page is an empty one.

    A tag that the page's end cuts off is left out, with all that follows it.
    """
    tree, html = TreeBuilder(), html or ""
    whole = html.rfind(">") + 1
    cut = TAG_START.search(html, whole)
    tree.feed(html[: cut.start()] if cut else html)
    if tree.rawdata.startswith("<!--"):  # an open comment runs to the end of the page
        tree.rawdata = ""
    tree.close()
    return layout(tree.root)


def extract_texts(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the visible text in place of the HTML column; all rows and other columns stay.

    Null and empty pages have an empty text.  A column named ``text_col`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([page_text(h) for h in html], dtype=object)

    return pages.withColumn(text_col, text(pages[html_col])).drop(*({html_col} - {text_col}))
