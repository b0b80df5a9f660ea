"""Visible text of web pages, laid out as a reader sees it.

A tag scanner feeds a tree builder that closes implied tags.  Rendering walks
the tree: hidden parts vanish, blocks stand apart, list items carry their
marker and depth, and the cells of a table line up in columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercator.storage import read_table

TAG = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
WHITE = re.compile(r"[ \t\r\n\f]+")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object canvas svg audio video datalist".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCK = SPACED | frozenset(
    "html body div section article header footer main nav aside address li dt dd form fieldset figcaption details summary center tr caption".split())
MAX_TABLES = 40  # Tables nested deeper are laid out as plain blocks.
# An opening tag on the left ends an open element on the right, unless one of the fences lies between.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "optgroup": ("option", "optgroup"),
        "tr": ("td", "th", "tr", "caption", "colgroup"), "td": ("td", "th"), "th": ("td", "th"),
        "tbody": ("td", "th", "tr", "thead", "tbody", "tfoot", "caption", "colgroup"),
        "tfoot": ("td", "th", "tr", "thead", "tbody", "caption"), "thead": ("caption", "colgroup"), "body": ("head",)}
FENCES = frozenset("ul ol dl table select".split())


class Node:
    __slots__ = ("tag", "hidden", "start", "items", "holds_cells")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1):
        self.tag, self.hidden, self.start, self.items, self.holds_cells = tag, hidden, start, [], False


def parse(page: str) -> Node:
    """The page as nodes and strings; unclosed, stray and crossed tags are repaired."""
    root = Node("html")
    stack, at = [root], 0

    def close(names: tuple[str, ...]) -> None:
        while True:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in names:
                    del stack[i:]
                    break
                if stack[i].tag in FENCES:
                    return
            else:
                return

    while found := TAG.search(page, at):
        if found.start() > at:
            stack[-1].items.append(html.unescape(page[at:found.start()]))
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag == "table" and not found[1] and sum(n.tag == tag for n in stack) >= MAX_TABLES:
            tag = "div"
        if found[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag in ("td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                    break
            continue
        if tag in ENDS:
            close(ENDS[tag])
        elif tag in BLOCK and stack[-1].tag != "html":
            if stack[-1].tag == "head":
                stack.pop()
        if tag in BLOCK and any(n.tag == "p" for n in stack[-4:]):
            close(("p",))
        if tag in ("html", "body"):
            continue
        node = Node(tag, tag in HIDDEN)
        if found[3].strip(" /"):
            given = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(found[3])}
            node.hidden |= "hidden" in given or bool(HIDING_STYLE.search(given.get("style", ""))) or (
                tag == "input" and given.get("type", "").lower() == "hidden")
            if given.get("start", "").lstrip("-").isdecimal():
                node.start = int(given["start"])
            if tag == "img" and given.get("alt"):
                node.items.append(html.unescape(given["alt"]))
        stack[-1].items.append(node)
        if tag in ("tr", "td", "th"):
            for outer in reversed(stack):
                if outer.holds_cells or outer.tag == "table":
                    break
                outer.holds_cells = True
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            end = end.start() if end else len(page)
            node.items.append(html.unescape(page[at:end]) if tag == "textarea" else page[at:end])
            at = end
        elif tag not in VOID:
            stack.append(node)
    if at < len(page):
        stack[-1].items.append(html.unescape(page[at:]))
    return root


class Layout:
    """Collects lines; runs of white space count once, and blocks start on their own line."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False
        self.lead = self.indent = ""

    def text(self, words: str, exact: bool = False) -> None:
        if exact:
            first, *more = words.expandtabs(8).replace("\r\n", "\n").split("\n")
            self.line.append(first)
            for line in more:
                self.feed(True)
                self.line.append(line)
            self.space = False
            return
        words = WHITE.sub(" ", words)
        if words == " " or not words:
            self.space |= bool(words)
            return
        if (self.space or words[0] == " ") and self.line and not self.line[-1].endswith(" "):
            self.line.append(" ")
        self.line.append(words.strip(" "))
        self.space = words[-1] == " "

    def feed(self, always: bool = False) -> None:
        if self.line or always:
            self.lines.append((self.lead + "".join(self.line)).rstrip(" "))
            self.lead = self.indent
        self.line, self.space = [], False

    def gap(self) -> None:
        self.feed()
        if self.lines and self.lines[-1]:
            self.lines.append("")

    def finish(self) -> str:
        self.feed()
        return "\n".join(self.lines).strip("\n")


def table_lines(table: Node) -> list[str]:
    """Rows of cells, padded so that columns line up; a cell of several lines takes as many in its row.

    Cells may be wrapped in other elements.  What stands in the table outside its cells comes first.
    """
    rows, captions, loose = [], [], Node("div")
    open_: list = [(x, None) for x in reversed(table.items)]
    while open_:
        node, row = open_.pop()
        if isinstance(node, str):
            loose.items.append(node)
        elif node.hidden:
            continue
        elif node.tag in ("td", "th") and row is not None:
            row.append(render(node).split("\n"))
        elif node.tag in ("caption", "td", "th"):
            captions.append(render(node))
        elif node.tag in ("tr", "thead", "tbody", "tfoot") or node.holds_cells or node.tag == "table" and row is None:
            loose.items.append(" ")
            if node.tag == "tr":
                row = []
                rows.append(row)
            open_ += [(x, row) for x in reversed(node.items)]
        else:
            loose.items.append(node)
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            widths += [0] * (i + 1 - len(widths))
            widths[i] = max(widths[i], *map(len, cell))
    lines = [x for x in [render(loose), *captions] if x]
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            lines.append(" | ".join((cell[k] if k < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)).rstrip())
    return lines


def render(root: Node) -> str:
    """The visible text below a node."""
    page = Layout()
    # Entries: a node or text to show, or a step to take after a node's content.
    todo: list = [(x, False, 0) for x in reversed(root.items)]
    numbers: list = []
    while todo:
        item, exact, depth = todo.pop()
        if callable(item):
            item()
        elif isinstance(item, str):
            page.text(item, exact)
        elif item.hidden:
            continue
        elif item.tag == "br":
            page.feed(True)
        elif item.tag == "table":
            page.gap()
            for line in table_lines(item):
                page.lines.append(page.lead + line)
                page.lead = page.indent
            page.gap()
        else:
            tag = item.tag
            edge = (page.gap if tag in SPACED and not (tag in ("ul", "ol") and depth) else page.feed) if tag in BLOCK else None
            if edge:
                edge()
                todo.append((edge, exact, depth))
            if tag in ("td", "th"):
                page.text(" ")
            if tag in ("ul", "ol"):
                depth += 1
                numbers.append(item.start if tag == "ol" else None)
                todo.append((numbers.pop, exact, depth))
            elif tag == "li":
                mark = "- "
                if numbers and numbers[-1] is not None:
                    mark = f"{numbers[-1]}. "
                    numbers[-1] += 1
                before = page.indent
                page.lead, page.indent = before + mark, before + " " * len(mark)

                def leave(before: str = before) -> None:
                    page.feed()
                    page.lead = page.indent = before

                todo.append((leave, exact, depth))
            exact = exact or tag == "pre"
            todo += [(x, exact, depth) for x in reversed(item.items)]
    return page.finish()


def page_text(page: str | None) -> str:
    """Visible text of one page; null and empty pages have none."""
    return render(parse(page)) if page else ""


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [page_text(p.as_py()) for p in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["page_id", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id and text, the page's whole visible text."""
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("html").cast("string").alias("html")).mapInArrow(
        _extract, "page_id long, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of the whole pages table."""
    return extract_text(read_table(spark, base_dir, "pages"))
