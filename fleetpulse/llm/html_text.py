"""Visible text of web pages, laid out as a reader sees it.

A page is read once, tag by tag, with a stack of open elements. Missing end tags
are supplied where the next tag implies them. Whatever is not shown (scripts,
styles, the head, hidden elements) is left out; everything else is kept. Blocks
start new lines, paragraphs are set apart by a blank line, list items carry their
marks, and table cells stand in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.words import text_batches

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|[^<]+|<""", re.S)
#: A tag up to the next ``>``, whatever quotes say.
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_REST = re.compile("()().*", re.S)
_TAG_BEGINS = re.compile(r"</?[a-zA-Z]")
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_MAY_HIDE = re.compile("hidden|style", re.I)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

#: Cells longer than this do not widen their column, and no cell is moved further to reach its own.
MOST_WIDTH = 60
#: Larger spans count as this, and cells beyond this column do not keep later rows out of it.
MOST_SPAN = 100

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: May stand in a head; any other tag ends it. Further tags of the first two kinds are ignored there.
IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
UNSEEN = frozenset("head title script style template noscript iframe noembed noframes datalist object audio video canvas".split())
#: Set apart by a blank line, and by a new line only.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure form fieldset article section".split())
LINED = frozenset("html body div nav header footer main aside address li dt dd tr caption thead tbody tfoot figcaption legend details summary hr option center td th".split())
BLOCKS = SPACED | LINED
#: An opening tag ends these open elements, unless one of the bounds is met first.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}),
    "body": ({"head"}, {"body"}),
}


class _Box:
    """An open block: its finished lines, and the text of the line in work."""

    __slots__ = ("tag", "attributes", "lines", "text", "gap", "rows", "count")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag, self.attributes, self.lines, self.text, self.gap, self.rows, self.count = tag, attributes, deque(), [], False, [], 0

    def end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip(" ")
        self.text = []
        if text:
            self.add([text], False)

    def add(self, lines: Iterable[str], spaced: bool) -> None:
        """Take in the lines of an inner block, which is not used any more."""
        if lines:
            if self.lines and (self.gap or spaced):
                self.lines.append("")
            if len(lines) > len(self.lines):  # move the fewer lines, so that deep nesting costs nothing
                self.lines, lines = deque(lines) if isinstance(lines, list) else lines, self.lines
                self.lines.extendleft(reversed(lines))
            else:
                self.lines.extend(lines)
            self.gap = spaced

    def cell(self) -> tuple[list[str], int, int]:
        """The lines of a table cell, and how many columns and rows it spans."""
        spans = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(self.attributes)} if "span" in self.attributes.lower() else {}
        across, down = (spans.get(name, "") for name in ("colspan", "rowspan"))
        return list(self.lines), *(min(max(int(n[:9]), 1), MOST_SPAN) if n.isdecimal() else 1 for n in (across, down))


def _table(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Rows of cells as lines, with the cells of a column below each other."""
    taken: dict[int, int] = {}  # by column: the first row that no cell from above reaches into
    widths: dict[int, int] = {}
    placed = []
    for r, row in enumerate(rows):
        column, cells = 0, []
        for lines, across, down in row:
            while taken.get(column, 0) > r:
                column += 1
            cells.append((column, lines))
            if across == 1:
                widths[column] = max(widths.get(column, 0), max((len(x) for x in lines if len(x) <= MOST_WIDTH), default=0))
            if down > 1:
                taken |= dict.fromkeys(range(column, min(column + across, MOST_SPAN)), r + down)
            column += across
        placed.append(cells)
    starts, start = {}, 0
    for column in sorted(widths.keys() | {c for cells in placed for c, _ in cells}):
        starts[column] = start
        start += widths[column] + 2 if column in widths else 0
    out = []
    for cells in placed:
        for i in range(max((len(lines) for _, lines in cells), default=0)):
            line: list[str] = []
            length = 0
            for column, lines in cells:
                if i < len(lines) and lines[i]:
                    gap = min(max(starts[column] - length, 2 if length else 0), MOST_WIDTH)
                    line += [" " * gap, lines[i]]
                    length += gap + len(lines[i])
            out.append("".join(line))
    return out


def _hides(attributes: str) -> bool:
    """Whether an element with these attributes is hidden; of a repeated attribute the first counts."""
    if not _MAY_HIDE.search(attributes):
        return False
    values = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), value)
    return "hidden" in values or _HIDING_STYLE.search(unescape(values.get("style", ""))) is not None


class _Page:
    def __init__(self) -> None:
        self.open: list[tuple[str, _Box | None, bool]] = []  # tag, its box if it is a block, hidden
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
        self.boxes = [_Box("")]
        self.unseen = self.pre = 0

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of these tags, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def in_head(self) -> bool:
        """Whether what comes next stands directly in a head."""
        return bool(self.open) and self.open[-1][0] == "head"

    def start(self, tag: str, attributes: str) -> None:
        if self.in_head():
            if tag in ("html", "head"):
                return
            if tag not in IN_HEAD:
                self.close(len(self.open) - 1)
        ended, bounds = _ENDS.get(tag, ({"p"}, {"td", "th", "li", "button"}) if tag in BLOCKS else (frozenset(), frozenset()))
        if ended and (k := self.last(ended)) > self.last(bounds):
            self.close(k)
        if tag in VOID:
            if tag in ("br", "hr") and not self.unseen:
                self.boxes[-1].text.append("\n") if self.pre else self.boxes[-1].end_line()
            return
        hidden = tag in UNSEEN or bool(attributes) and _hides(attributes)
        box = None
        if tag in BLOCKS and not (self.unseen or hidden):
            self.end_line()
            self.boxes.append(box := _Box(tag, attributes if tag in ("td", "th") else ""))
        self.places[tag].append(len(self.open))
        self.open.append((tag, box, hidden))
        self.unseen += hidden
        self.pre += tag == "pre"

    def end_line(self) -> None:
        box = self.boxes[-1]
        if self.pre and box.text:
            box.add("".join(box.text).strip("\n").split("\n"), False)
            box.text = []
        box.end_line()

    def end(self, tag: str) -> None:
        k = self.last([tag])
        # a stray end tag in a cell leaves the table alone
        if k >= 0 and (tag in ("table", "tr", "tbody", "thead", "tfoot") or k >= self.last(("td", "th", "table"))):
            self.close(k)

    def close(self, k: int) -> None:
        """Close open elements down to the one at ``k``."""
        while len(self.open) > k:
            tag, box, hidden = self.open.pop()
            self.places[tag].pop()
            if box:
                self.end_line()
                self.boxes.pop()
                self.hand_up(box, self.boxes[-1])
            self.unseen -= hidden
            self.pre -= tag == "pre"

    def hand_up(self, box: _Box, parent: _Box) -> None:
        lines = box.lines
        if box.tag in ("td", "th") and parent.tag == "tr":
            parent.rows.append(box.cell())
        elif box.rows and box.tag == "tr":
            (parent.rows if parent.tag in ("table", "tbody", "thead", "tfoot") else parent.lines).extend([box.rows] if parent.tag in ("table", "tbody", "thead", "tfoot") else _table([box.rows]))
            parent.add(lines, False)
        elif box.rows and parent.tag == "table":
            parent.rows += box.rows
            parent.add(lines, False)
        else:
            if box.rows:
                box.add(_table(box.rows), False)
                lines = box.lines
            if box.tag == "li":
                parent.count += 1
                mark = f"{parent.count}. " if parent.tag == "ol" else "- "
                lines = [(" " * len(mark) if i else mark) + line if line else line for i, line in enumerate(lines)]
            elif box.tag in ("dd", "blockquote"):
                lines = ["  " + line if line else line for line in lines]
            parent.add(lines, box.tag in SPACED and not (box.tag in ("ul", "ol") and parent.tag == "li"))


def visible_text(html: str) -> str:
    """Text of a page as laid out; lines end in ``\\n``, and an empty page gives an empty text."""
    page, at, quotes = _Page(), 0, True
    while at < len(html):
        token = _TOKEN.match(html, at) if quotes or not _TAG_BEGINS.match(html, at) else _PLAIN_TAG.match(html, at)
        if (token is None or token[0] == "<") and _TAG_BEGINS.match(html, at):
            # Some quote is never closed. From here on quotes do not count, or each tag would search the whole page.
            quotes, token = False, _PLAIN_TAG.match(html, at) or _REST.match(html, at)
        at = token.end()
        tag = token[2]
        if tag:
            tag = tag.lower()
            if token[1]:
                page.end(tag)
                continue
            page.start(tag, token[3])
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
                if not page.unseen:
                    page.boxes[-1].text.append(unescape(html[at : end.start() if end else len(html)]))
                at = end.start() if end else len(html)
        elif (not page.unseen or page.in_head()) and not token[0].startswith(("<!", "<?")):
            text = unescape(token[0]) if "&" in token[0] else token[0]
            if page.in_head() and text.strip(" \t\n\r\f"):
                page.close(len(page.open) - 1)
            if not page.unseen:
                page.boxes[-1].text.append(text)
    page.close(0)
    page.end_line()
    return "\n".join(page.boxes[0].lines)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the column of whole HTML documents by their visible text.

    Other columns and repeated rows stay as they are; a column that is named like the
    text is replaced. A null page gives a null text. Broken markup never fails: what
    cannot be read as a tag is text.
    """
    rows = pages.select(*[c for c in pages.columns if c not in (html_col, text_col)], F.col(html_col))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(text_col, T.StringType())])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_batches(batch.column(html_col)):
                texts = pa.array([None if x is None else visible_text(x) for x in part.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(done, len(part)).columns[:-1], texts], schema.names)
                done += len(part)

    return rows.mapInArrow(extract, schema)
