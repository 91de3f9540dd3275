"""Text of web pages as a reader sees it, laid out in plain characters.

A tree builder follows the tags and supplies those that authors may leave out,
such as the end of a paragraph or of a table cell.  An element that closes has its
lines ready and hands them to the one around it: paragraphs with space between
them, list items with their marks, table cells in aligned columns.  All visible
text is kept, menus and footers included; what the page hides is not.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.packing import in_portions
from tillroll.llm.workers import map_arrow

#: A comment, a tag with its attributes and end, or another declaration.  An unfinished tag matches too, so no stretch is searched twice.
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(>?)|[!?/][^>]*+(?:>|\Z))""", re.S)
#: The same, but a tag ends at the next >, also between quotes.
PLAIN_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(>?)|[!?/][^>]*+(?:>|\Z))""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
#: Attributes without these words hide nothing.
MAY_HIDE = re.compile("hidden|none", re.I)
UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
#: White space that is not yet a single space.
BLANK = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is text without tags.
RAW = frozenset("script style textarea title".split())
NOT_SHOWN = frozenset("head script style title template noscript datalist iframe object".split())
#: Any other start tag ends an open head.
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
#: Blocks with space around them.
SPACED = frozenset("article blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre section table ul".split())
BLOCKS = SPACED | frozenset(
    "address aside body caption center dd details dialog div dt fieldset figcaption footer form header hgroup hr html legend li main menu nav "
    "option summary tbody td tfoot th thead tr".split()
)
CELLS = frozenset(("td", "th"))
#: Elements that a start tag ends, unless one of the second set lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": (CELLS, {"table", "tr"}),
    "th": (CELLS, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}


def _hides(attributes: str) -> bool:
    """Whether an element with these attributes is hidden, by the attribute of that name or by its style."""
    if not MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        # Of attributes with the same name the first counts.
        values.setdefault(name.lower(), "".join(value))
    return "hidden" in values or bool(UNSEEN.search(unescape(values.get("style", ""))))


class Box:
    """An open element.  Inline elements write into the ``block`` around them."""

    def __init__(self, tag: str, around: Box | None, hidden: bool) -> None:
        self.tag, self.hidden = tag, hidden or bool(around and around.hidden)
        self.pre = tag in ("pre", "textarea") or bool(around and around.pre)
        self.block = self if tag in BLOCKS or around is None else around.block
        if self.block is self:
            self.lines: deque[str] = deque()
            self.line: list[str] = []
            self.rows: list[list[list[str]]] = []
            self.items = 0
            self.gap = False

    def write(self, text: str) -> None:
        if self.pre:
            *whole, text = text.split("\n")
            for part in whole:
                self.block.line.append(part)
                self.block.end_line(keep=True)
        if text:
            self.block.line.append(text)

    def end_line(self, keep: bool = False) -> None:
        line = "".join(self.line)
        self.line = []
        line = line.rstrip() if keep or self.pre else BLANK.sub(" ", line).strip(" ")
        if line or keep:
            self.add([line], False)

    def add(self, lines: list[str] | deque[str], spaced: bool) -> None:
        if lines:
            if self.lines and (self.gap or spaced):
                self.lines.append("")
            if len(lines) > len(self.lines):
                # The shorter part moves, so deeply nested text is not copied at each level.
                before, self.lines = self.lines, deque(lines) if isinstance(lines, list) else lines
                self.lines.extendleft(reversed(before))
            else:
                self.lines += lines
            self.gap = spaced


def _table(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells, each a list of lines, with the columns aligned."""
    widths = [max((len(line) for row in rows if len(row) > i for line in row[i]), default=0) for i in range(max(map(len, rows)))]
    out = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            out.append("  ".join((cell[k] if k < len(cell) else "").ljust(w) for cell, w in zip(row, widths)).rstrip())
    return out


class Page:
    """The tree of open elements while a page is read."""

    def __init__(self) -> None:
        self.open = [Box("", None, False)]
        #: Where the open elements of each tag are.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        #: Kinds of inline elements that had to be opened; the others change nothing and are passed over.
        self.inline: set[str] = set()

    def _depth(self, tags: Iterable[str]) -> int:
        """The depth of the innermost open element of ``tags``; 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def _open(self, tag: str, hidden: bool) -> None:
        self.depths[tag].append(len(self.open))
        self.open.append(Box(tag, self.open[-1], hidden))

    def _close(self) -> None:
        box = self.open.pop()
        self.depths[box.tag].pop()
        if box.block is not box:
            return
        box.end_line()
        around = self.open[-1].block
        if box.tag in CELLS or box.tag == "tr":
            # Cells go to their row and rows to their table, past whatever groups them.
            wanted = "table" if box.tag == "tr" else "tr"
            if depth := self._depth((wanted,)):
                if not box.hidden:
                    self.open[depth].rows.append(list(box.lines) if wanted == "tr" else box.rows)
                    around.add(box.lines, False) if wanted == "table" else None
                return
        if box.tag == "table" and any(box.rows):
            box.add(_table([row for row in box.rows if row]), False)
        if box.hidden:
            return
        lines = box.lines
        around.end_line()
        if box.tag == "li":
            around.items += 1
            mark = f"{around.items}. " if around.tag == "ol" else "- "
            lines = [(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(lines)]
        nested = around.tag == "li" and box.tag in ("ul", "ol")
        around.add(lines, box.tag in SPACED and not nested)

    def _close_to(self, tags: frozenset | set, scope: set) -> None:
        """Close the innermost of ``tags`` and all inside it, if it is open within ``scope``."""
        depth = self._depth(tags)
        if depth and depth >= self._depth(scope):
            while len(self.open) > depth:
                self._close()

    def write(self, text: str) -> None:
        """Add text as it stands in the page."""
        if self.open[-1].tag == "head" and unescape(text).strip(" \t\n\r\f"):
            self._close()
        if not self.open[-1].hidden:
            self.open[-1].write(unescape(text))

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head":
            if tag in ("head", "html"):
                return
            if tag not in IN_HEAD:
                self._close()
        if tag in ENDS:
            self._close_to(*ENDS[tag])
        elif tag in BLOCKS:
            self._close_to({"p"}, {"table", "td", "th", "li", "div", "button"})
        if tag == "br":
            self.open[-1].block.end_line(keep=self.open[-1].pre)
        elif tag not in VOID:
            if tag == "body":
                self._close_to({"head"}, set())
            hidden = tag in NOT_SHOWN or _hides(attributes)
            if tag in BLOCKS:
                self.open[-1].block.end_line()
            elif hidden or tag in RAW or tag in self.inline:
                self.inline.add(tag)
            else:
                return
            if tag in CELLS and self._depth(("table",)) > self._depth(("tr",)):
                self._open("tr", False)
            self._open(tag, hidden)

    def end(self, tag: str) -> None:
        if tag not in BLOCKS and tag not in self.inline:
            return
        self._close_to({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def finish(self) -> str:
        while len(self.open) > 1:
            self._close()
        self.open[0].end_line()
        return "\n".join(self.open[0].lines).strip("\n")


def render(html: str) -> str:
    """The visible text of a page; broken markup is read as far as it makes sense."""
    page, at, pattern = Page(), 0, TAG
    while found := pattern.search(html, at):
        if found[2] and not found[4]:
            if pattern is PLAIN_TAG:
                # No tag ends any more: the rest is text.
                break
            # Quotes do not pair up from here on.
            pattern = PLAIN_TAG
            continue
        if found.start() > at:
            page.write(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if found[1]:
            page.end(tag)
        elif tag:
            page.start(tag, found[3])
            if tag in RAW:
                close = re.compile(f"</{tag}[^>]*+(?:>|\\Z)|\\Z", re.I).search(html, at)
                page.write(html[at : close.start()])
                page.end(tag)
                at = close.end()
    page.write(html[at:])
    return page.finish()


def render_pages(pages: DataFrame, html: Column, carry: list[Column]) -> DataFrame:
    """``carry`` and ``text``, the visible text, for every row; null and empty pages have an empty text."""
    light = pages.select(*carry, html.alias("_html"))
    schema = light.drop("_html").select("*", F.lit("").alias("text")).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render(h.decode()) for _, some in in_portions(batch.column(batch.num_columns - 1)) for h in some]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[f.name for f in schema])

    return map_arrow(light, read, schema)
