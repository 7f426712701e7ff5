"""Visible text of web pages, laid out as a browser would show it.

A page is parsed into a tree that follows the rules for tags that authors may leave out, and
what attributes, styles and simple rules of style sheets hide is skipped. Rendering keeps the layout: blank lines around
paragraphs and headings, list markers with indentation, preformatted text as it is, and table cells in aligned
columns, each in the rows and columns that it spans.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object canvas audio video datalist defs".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = SPACED | frozenset(
    "html body div section article header footer main nav aside address form fieldset figcaption li dt dd details summary hr center caption tr option optgroup".split()
)
# A start tag ends an open element of these kinds, unless one of the second kinds lies between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr"}, {"table"}),
    "table": ({"table"}, {"td", "th", "caption"}),
    "body": ({"head"}, set()),
}
# What the parts of a table can stand in. All that is open further inside ends where they start.
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
TABLE_PARTS = {
    "td": ROW_GROUPS | {"table", "tr"},
    "th": ROW_GROUPS | {"table", "tr"},
    "tr": ROW_GROUPS | {"table"},
    "col": {"table", "colgroup"},
    **dict.fromkeys((*ROW_GROUPS, "caption", "colgroup"), {"table"}),
}
ONLY_PARTS = ROW_GROUPS | {"table", "tr", "colgroup"}
ENDS_P = BLOCKS - {"html", "body", "caption", "tr"}
DEPTH = 512  # deeper elements become siblings, as browsers do it
FRAMES = 10_000  # what rendering them may need
MOST_COLUMNS, MOST_ROWS = 1000, 65534  # that a cell can span
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.IGNORECASE)
COMMENT = re.compile(r"/\*.*?\*/", re.DOTALL)
STYLE_RULE = re.compile(r"([^{}]*)\{([^{}]*)\}")
SIMPLE_SELECTOR = re.compile(r"([a-z][a-z0-9]*)?([.#][\w-]+)?", re.IGNORECASE)
GAP = re.compile(r"[ \t\n\r\f]+")


class Element:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, however its tags are closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]

    def _end(self, kinds: set[str] | frozenset[str], within: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in kinds:
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def _table(self) -> int:
        """The place of the innermost open table, 0 without one."""
        return next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == "table"), 0)

    def _add(self, node: Element | str) -> None:
        """Add to the open element. What stands in a table but in no cell or caption goes in front of the table."""
        part = node.tag in TABLE_PARTS if isinstance(node, Element) else not node.strip()
        if not part and self.open[-1].tag in ONLY_PARTS and (table := self._table()):
            self.open[table - 1].children.insert(-1, node)  # an open table is the last child
        else:
            self.open[-1].children.append(node)
        if isinstance(node, Element) and node.tag not in VOID and len(self.open) < DEPTH + 3 * (node.tag in TABLE_PARTS):  # room for a cell of the deepest table
            self.open.append(node)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in ENDS_P:
            self._end({"p"}, {"td", "th", "table", "li", "button"})
        if tag in IMPLIED_END:
            self._end(*IMPLIED_END[tag])
        if self.open[-1].tag == "head" and tag not in {"meta", "title", "link", "style", "script", "base", "noscript", "template"}:
            self.open.pop()  # content begins without a body tag
        if tag in TABLE_PARTS and self._table():
            while self.open[-1].tag not in TABLE_PARTS[tag]:
                self.open.pop()
            if tag in {"td", "th"} and self.open[-1].tag != "tr":
                self._add(Element("tr", {}))
        elif tag == "form" and self.open[-1].tag in ONLY_PARTS and self._table():
            return  # a form around rows or cells doesn't hold them
        self._add(Element(tag, dict(attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in {"html", "body"}:  # what follows still belongs to the page
            self._end({tag}, {"table"} - {tag} if tag not in {"td", "th", "tr"} else {"table"})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self._add(data)


class Styles:
    """What style sheets hide, by tag, class or id. Rules inside ``@`` blocks and those with longer selectors are left out."""

    def __init__(self, sheets: list[str]) -> None:
        self.rules: dict[tuple[str, str], str] = defaultdict(str)
        for sheet in sheets:
            text = re.sub(r"@[^{};]*\{(?:[^{}]*\{[^{}]*\})*[^{}]*\}", "", COMMENT.sub("", sheet))
            for selectors, style in STYLE_RULE.findall(text):
                if NOT_SHOWN.search(style) or VISIBILITY.search(style):
                    for selector in selectors.split(","):
                        simple = SIMPLE_SELECTOR.fullmatch(selector.strip())
                        if simple and simple[0]:
                            self.rules[(simple[1] or "").lower(), simple[2] or ""] += f"{style};"

    def of(self, element: Element) -> str:
        """All styles of an element that may hide it, its own last."""
        own = element.attributes.get("style") or ""
        if not self.rules:
            return own
        names = ["", *(f".{c}" for c in (element.attributes.get("class") or "").split()), f"#{element.attributes.get('id')}"]
        return "".join(self.rules.get((tag, name), "") for name in names for tag in ("", element.tag)) + own


def _shown(element: Element, styles: Styles) -> bool:
    """Whether an element takes part in the layout at all."""
    a = element.attributes
    return not (element.tag in HIDDEN or "hidden" in a or NOT_SHOWN.search(styles.of(element)) or (element.tag == "dialog" and "open" not in a))


def _children(element: Element) -> list[Element | str]:
    """Those that show: a closed ``details`` has its summary only, and a closed ``select`` the chosen option."""
    if element.tag == "details" and "open" not in element.attributes:
        return [c for c in element.children if isinstance(c, Element) and c.tag == "summary"][:1]
    if element.tag == "select" and not {"multiple", "size"} & element.attributes.keys():
        options = [c for group in [element, *element.children] if isinstance(group, Element) for c in group.children if isinstance(c, Element) and c.tag == "option"]
        return [c for c in options if "selected" in c.attributes][-1:] or options[:1]
    return element.children


class _Page:
    """Lines of text under way."""

    def __init__(self, styles: Styles, visible: bool = True) -> None:
        self.styles = styles
        self.visible = visible  # the inherited visibility
        self.lines: list[str] = []
        self.line: list[str] = []  # parts of the last line; none is empty
        self.blank = False  # a blank line is due before the next text

    def text(self, data: str) -> None:
        data = GAP.sub(" ", data) if self.visible else ""
        if not self.line or self.line[-1].endswith(" "):
            data = data.lstrip(" ")
        if data:
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            self.line.append(data)

    def end_line(self, blank: bool = False) -> None:
        line = "".join(self.line).rstrip()
        if line:
            self.lines.append(line)
        self.line = []
        self.blank |= blank

    def add(self, lines: list[str], first: str = "", rest: str = "") -> None:
        """Whole lines, the first and the others each behind a marker."""
        if lines:
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            self.lines += [(f"{rest if k else first}{line}" if line else "") for k, line in enumerate(lines)]


def _rows(element: Element, styles: Styles) -> Iterator[list[Element]]:
    for child in element.children:
        if isinstance(child, Element) and _shown(child, styles):
            if child.tag == "tr":
                yield [c for c in child.children if isinstance(c, Element) and c.tag in {"td", "th"} and _shown(c, styles)]
            elif child.tag in ROW_GROUPS:
                yield from _rows(child, styles)


def _span(cell: Element, name: str, most: int) -> int:
    value = (cell.attributes.get(name) or "").strip()
    number = int(value) if re.fullmatch(r"[0-9]{1,9}", value) else 1
    return min(number or (most if name == "rowspan" else 1), most)


def _render_table(element: Element, page: _Page) -> None:
    for child in element.children:  # the caption stands before the rows
        if not isinstance(child, Element) or child.tag not in ROW_GROUPS | {"tr", "colgroup"}:
            _render([child], page)
    page.end_line()

    widths: dict[int, int] = defaultdict(int)
    taken: dict[int, int] = {}  # columns that cells of earlier rows still fill, and for how many rows
    table: list[list[tuple[int, list[str]]]] = []
    for row in _rows(element, page.styles):
        table.append([])
        free, new = 0, {}
        for cell in row:
            while free in taken:
                free += 1
            lines, columns = _cell_lines(cell, page), _span(cell, "colspan", MOST_COLUMNS)
            table[-1].append((free, lines))
            widest = max(map(len, lines), default=0)
            if columns == 1:
                widths[free] = max(widths[free], widest)
            else:  # the last column takes what the others leave
                others = sum(widths[k] + 2 for k in range(free, free + columns - 1) if k in widths)
                widths[free + columns - 1] = max(widths[free + columns - 1], widest - others)
            new |= dict.fromkeys(range(free, free + columns), _span(cell, "rowspan", MOST_ROWS))
            free += columns
        taken = {k: n - 1 for k, n in (taken | new).items() if n > 1}

    begins, end = {}, 0
    for k in sorted(widths):
        begins[k] = end
        end += widths[k] + 2 * (widths[k] > 0)
    starts = sorted(begins)
    for row in table:
        text = []
        for k in range(max((len(lines) for _, lines in row), default=0)):
            line = ""
            for column, lines in row:
                if k < len(lines) and lines[k]:
                    begin = begins[column] if column in begins else next((begins[s] for s in starts if s > column), 0)
                    line = line.ljust(begin) + lines[k]
            text.append(line)
        page.add(text)


def _cell_lines(cell: Element, page: _Page) -> list[str]:
    return render_lines([cell], page.styles, page.visible)


def _render(children: list[Element | str], page: _Page) -> None:
    for child in children:
        if isinstance(child, str):
            page.text(child)
        elif child.tag == "br":
            if any(part.strip() for part in page.line):
                page.end_line()
            elif page.lines:
                page.blank = True
        elif _shown(child, page.styles):
            inherited = page.visible
            if stated := VISIBILITY.findall(page.styles.of(child)):
                page.visible = stated[-1].lower() == "visible" or inherited and stated[-1].lower() not in {"hidden", "collapse"}
            _render_element(child, page)
            page.visible = inherited


def _render_element(element: Element, page: _Page) -> None:
    tag = element.tag
    if tag not in BLOCKS and tag != "textarea":
        _render(_children(element), page)
        if tag in {"td", "th"}:  # a cell outside a table, or the end of one
            page.text(" ")
        return
    page.end_line(blank=tag in SPACED)
    if tag == "table":
        _render_table(element, page)
    elif tag in {"pre", "textarea"}:
        text = _plain_text(element.children, page).expandtabs().strip("\n")
        # A space keeps a blank line where lists drop them.
        page.add([line.rstrip() or " " for line in text.split("\n")] if text.strip() else [])
    elif tag in {"ul", "ol"}:
        _render_list(element, page)
    elif tag in {"dd", "blockquote"}:
        page.add(render_lines(element.children, page.styles, page.visible), "    ", "    ")
    else:
        _render(_children(element), page)
    page.end_line(blank=tag in SPACED)


def _render_list(element: Element, page: _Page) -> None:
    start = element.attributes.get("start") or ""
    number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
    for child in element.children:
        if isinstance(child, Element) and child.tag == "li":
            if _shown(child, page.styles):
                marker = f"{number}. " if element.tag == "ol" else "- "
                item = _Page(page.styles, page.visible)
                _render([child], item)
                item.end_line()
                page.add([line for line in item.lines if line], marker, " " * len(marker))
                number += 1
        else:
            _render([child], page)
            page.end_line()


def _plain_text(children: list[Element | str], page: _Page) -> str:
    """Preformatted text; blocks in it stand on lines of their own, and so do the rows of a table."""
    parts: list[str] = []

    def new_line() -> None:
        if parts and not parts[-1].endswith("\n"):
            parts.append("\n")

    def walk(nodes: list[Element | str], visible: bool) -> None:
        for node in nodes:
            if isinstance(node, str):
                if visible and node:
                    parts.append(node)
            elif node.tag == "br":
                parts.append("\n")
            elif _shown(node, page.styles):
                stated = VISIBILITY.findall(page.styles.of(node))
                block = node.tag in BLOCKS
                if block:
                    new_line()
                elif node.tag in {"td", "th"} and parts and not parts[-1].endswith("\n"):
                    parts.append("  ")
                walk(_children(node), stated[-1].lower() == "visible" if stated else visible)
                if block:
                    new_line()

    walk(children, page.visible)
    return "".join(parts)


def render_lines(children: list[Element | str], styles: Styles, visible: bool = True) -> list[str]:
    page = _Page(styles, visible)
    _render(children, page)
    page.end_line()
    return page.lines


def _style_sheets(root: Element) -> list[str]:
    found, open_ = [], [root]
    while open_:
        element = open_.pop()
        if element.tag == "style":
            found.append("".join(c for c in element.children if isinstance(c, str)))
        open_ += [c for c in reversed(element.children) if isinstance(c, Element)]
    return found


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for null."""
    builder = TreeBuilder()
    builder.feed(html or "")
    if not re.match(r"<[a-zA-Z/!?]", builder.rawdata):  # a tag that the page's end cuts off shows nothing
        builder.close()
    sys.setrecursionlimit(max(sys.getrecursionlimit(), FRAMES))
    lines = render_lines(builder.root.children, Styles(_style_sheets(builder.root)))
    return "\n".join(line.rstrip() for line in lines)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id`` and ``text`` of every row. Null and empty pages, and those that show nothing, have an empty text.

    Rows may share an id; each is rendered on its own. Other columns are ignored.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], pa.array(texts, pa.string())], ["page_id", "text"])

    source = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(html_col).alias("html"))
    return source.mapInArrow(render, "page_id bigint, text string")
