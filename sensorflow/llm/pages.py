"""Visible text of web pages, laid out as a reader sees it.

Tags open and close elements as in a browser, end tags that HTML lets authors leave out
included.  Hidden elements give no text.  Blocks start new lines, paragraphs have
blank lines around them, list items have marks, and the cells of a table are aligned,
those that span columns or rows included.  Several blank lines in a row become one.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections import defaultdict
from html import unescape
from textwrap import dedent

from pyspark.sql import DataFrame, SparkSession

from sensorflow.session import read_table

from .tasks import map_rows

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|=)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|([^\s>]+)))?""")
_USED = re.compile("hidden|style|start|span|open", re.I)
_DECLARATION = re.compile(r"""(?:[^;"'(]|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|\([^)]*(?:\)|\Z))++""")
#: Elements without content, those whose content is not markup, and those that never show.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = set("head script style title template noscript iframe noembed noframes datalist".split())
#: Elements that may stand in a head; others end it.
HEAD = set("html head base basefont bgsound link meta title style script noscript noframes template".split())
#: Elements that start a new line, and those with a blank line around them.
BLOCKS = set("""address article aside body center dd details dialog div dl dt fieldset figcaption figure footer form header
html li main nav ol p pre section summary table tr ul hr h1 h2 h3 h4 h5 h6 blockquote caption legend option""".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
#: Open elements that a start tag ends, and those beyond which it ends none.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        **{t: ({"tr", "td", "th", "caption", "thead", "tbody", "tfoot"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
        "body": ({"head"}, set())}
#: A table's padding may take so many times its text, and so many characters in any case; beyond that, cells push their row to the right.
PADDING, LEAST_PADDING = 10, 10_000
#: Most columns and rows that a cell spans, as in browsers.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


def _attributes(raw: str) -> dict[str, str]:
    """Values by name in lower case; of a repeated attribute the first counts.  Empty if none is of use here."""
    if not _USED.search(raw):
        return {}
    found = {}
    for name, *values in _ATTRIBUTE.findall(raw):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _shown(attributes: dict[str, str]) -> tuple[bool, str]:
    """Whether an element is laid out, and its own visibility if it has one."""
    style: dict[str, tuple[bool, str]] = {}
    for declaration in _DECLARATION.findall(re.sub(r"/\*.*?(?:\*/|\Z)", " ", attributes.get("style", ""), flags=re.S)):
        name, _, value = declaration.lower().partition(":")
        value, mark, _ = value.partition("!")
        if bool(mark) >= style.get(name.strip(), (False, ""))[0]:
            style[name.strip()] = bool(mark), value.strip()
    display = style.get("display", (False, "none" if "hidden" in attributes else ""))[1]
    return display != "none", style.get("visibility", (False, ""))[1]


def _span(attributes: dict[str, str], name: str, most: int) -> int:
    found = re.match(r"\s*(\d{1,9})", attributes.get(name, ""))
    return min(int(found[1]), most) if found else 1


def table_lines(rows: list[list[Layout]]) -> list[str]:
    """The rows of a table as lines, with each cell under those above it."""
    taken: dict[int, int] = {}
    placed = []
    for number, row in enumerate(rows):
        at, cells = 0, []
        for cell in row:
            while taken.get(at, 0) > number:
                at += 1
            if cell.high > 1:
                taken.update(dict.fromkeys(range(at, at + cell.wide), number + cell.high))
            cells.append((at, at + cell.wide, cell.lines))
            at += cell.wide
        placed.append(cells)
    columns = sorted({first for cells in placed for first, _, _ in cells})
    lengths = [(bisect_left(columns, end) - 1, bisect_left(columns, first), max(map(len, lines)))
               for cells in placed for first, end, lines in cells if lines]
    height = sum(max((len(lines) for _, _, lines in cells), default=0) for cells in placed)
    room = max(LEAST_PADDING, PADDING * sum(len(x) for cells in placed for _, _, lines in cells for x in lines)) // max(1, height)
    places = [0] * (len(columns) + 1)
    # From left to right, a column ends where the longest cell that ends in it does.
    lengths.sort()
    at = 0
    for column in range(len(columns)):
        end = places[column]
        while at < len(lengths) and lengths[at][0] == column:
            _, first, length = lengths[at]
            if places[first] + length + 2 <= room:
                end = max(end, places[first] + length + 2)
            at += 1
        places[column + 1] = end
    out = []
    for cells in placed:
        for i in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for first, _, lines in cells:
                if i < len(lines):
                    line = (line and line + "  ").ljust(places[bisect_left(columns, first)]) + lines[i]
            out.append(line)
    return out


class Layout:
    """Lines of text; a table cell has a layout of its own, and may span columns and rows."""

    def __init__(self, wide: int = 1, high: int = 1):
        self.wide, self.high = wide, high
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = False
        self.mark = ""

    def add(self, text: str, kept: bool) -> None:
        if kept:
            first, *rest = text.split("\n")
            self.parts.append(first)
            for line in rest:
                self.end_line(kept=True)
                self.parts.append(line)
        elif text:
            self.parts.append(re.sub(r"[ \t\n\r\f]+", " ", text))

    def end_line(self, kept: bool = False, indent: str = "") -> None:
        line = "".join(self.parts)
        self.parts = []
        if not kept:
            line = re.sub(" +", " ", line).strip(" ")
        if line or kept:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append((self.mark or indent) + line)
            self.gap, self.mark = False, ""


class Page:
    """Builds the layout of one page while its elements open and close."""

    def __init__(self):
        self.open: list[tuple[str, bool, bool]] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.hidden = self.kept = 0
        self.visible = True
        self.lists: list[int | None] = []
        self.layouts = [Layout()]
        self.tables: list[list[list[Layout]]] = []

    def _line(self, gap: bool = False) -> None:
        layout = self.layouts[-1]
        layout.end_line(bool(self.kept and layout.parts and layout.parts != [""]), "  " * len(self.lists))
        layout.gap |= gap

    def _break(self) -> None:
        """End the line; without text it is a blank one."""
        layout = self.layouts[-1]
        if self.kept:
            layout.end_line(kept=True)
        elif "".join(layout.parts).strip(" "):
            self._line()
        else:
            layout.gap = True

    def start(self, tag: str, raw: str) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._imply({"p"}, {"td", "th", "table", "button", "object"}, only_top=tag in ("html", "body"))
        if tag in ENDS:
            self._imply(*ENDS[tag])
        if tag in VOID:
            if not self.hidden and tag == "br":
                self._break()
            elif not self.hidden and tag == "hr":
                self._line(gap=True)
            return
        attributes = _attributes(raw) if raw else {}
        shown, visibility = _shown(attributes) if attributes else (True, "")
        unseen = tag in UNSEEN or not shown or tag == "dialog" and "open" not in attributes
        self.places[tag].append(len(self.open))
        self.open.append((tag, unseen, self.visible))
        if visibility in ("visible", "hidden", "collapse"):
            self.visible = visibility == "visible"
        self.hidden += unseen
        if self.hidden:
            return
        if tag in BLOCKS:
            self._line(gap=tag in SPACED and not (tag in ("ul", "ol") and self.lists))
        if tag == "pre":
            self.kept += 1
        elif tag in ("ul", "ol"):
            first = re.match(r"\s*(\d+)", attributes.get("start", "")) if tag == "ol" else None
            self.lists.append(int(first[1]) if first else 1 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            if self.visible:
                self.layouts[-1].mark = "  " * (len(self.lists) - 1) + (f"{number}. " if number is not None else "- ")
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.layouts.append(Layout(max(1, _span(attributes, "colspan", MOST_COLUMNS)),
                                       _span(attributes, "rowspan", MOST_ROWS) or MOST_ROWS))

    def end(self, tag: str) -> None:
        """Close an element and all that are open inside it; an end tag without a start is skipped."""
        depth = self._last(tag)
        if depth >= 0 and (tag not in ("tr", "td", "th", "li", "p") or depth > self._last("table")):
            self._close_from(depth)

    def _last(self, tag: str) -> int:
        """Place of the innermost open element of a kind, or -1."""
        places = self.places.get(tag)
        return places[-1] if places else -1

    def _imply(self, ended: set[str], within: set[str], only_top: bool = False) -> None:
        """Close the outermost element to end that is open inside the innermost one of ``within``, and all in it."""
        limit = len(self.open) - 2 if only_top else max(map(self._last, within), default=-1)
        inside = [places[bisect(places, limit)] for t in ended if (places := self.places.get(t)) and places[-1] > limit]
        if inside:
            self._close_from(min(inside))

    def _end_head(self) -> None:
        """What may not stand in a head ends it, as its end tag may be left out."""
        if self.open and self.open[-1][0] == "head":
            self._close()

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self._close()

    def _close(self) -> None:
        tag, unseen, self.visible = self.open.pop()
        self.places[tag].pop()
        if self.hidden:
            self.hidden -= unseen
            return
        if tag in ("td", "th") and self.tables:
            self._line()
            cell = self.layouts.pop()
            cell.lines = dedent("\n".join(filter(str.strip, cell.lines))).split("\n") if any(map(str.strip, cell.lines)) else []
            rows = self.tables[-1]
            if not rows:
                rows.append([])
            rows[-1].append(cell)
            return
        if tag in BLOCKS:
            self._line(gap=tag in SPACED and not (tag in ("ul", "ol") and len(self.lists) > 1))
        if tag == "pre":
            self.kept -= 1
        elif tag in ("ul", "ol"):
            self.lists.pop()
        elif tag == "table" and self.tables:
            for line in table_lines(self.tables.pop()):
                self.layouts[-1].add(line, kept=True)
                self.layouts[-1].end_line(kept=True, indent="  " * len(self.lists))
            self.layouts[-1].gap = True

    def text(self, text: str) -> None:
        if self.hidden and text.strip(" \t\n\r\f"):
            self._end_head()
        if not self.hidden and self.visible:
            self.layouts[-1].add(unescape(text), bool(self.kept))

    def finish(self) -> str:
        while self.open:
            self._close()
        self._line()
        return "\n".join(self.layouts[0].lines).strip("\n")


def visible_text(html: str | None) -> str:
    """The text that a page shows; empty for a null page."""
    page, at, html = Page(), 0, html or ""
    while found := _TOKEN.match(html, at):
        at = found.end()
        closing, tag, attributes, text = found.groups()
        if text is not None:
            page.text(text)
        elif tag:
            tag = tag.lower()
            if closing:
                page.end(tag)
                continue
            page.start(tag, attributes)
            if tag in RAW:
                stop = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
                end = stop.start() if stop else len(html)
                page.text(html[at:end])
                at = end
    return page.finish()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` of every page; null pages give empty texts, and repeated rows and null ids stay."""
    return map_rows(pages.select("page_id", "html"), lambda: lambda key, html: [(key, visible_text(html))],
                    "page_id long, text string")


def extract_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
