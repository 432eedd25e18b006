"""The visible text of web pages, laid out as a reader would see it.

A tree is built from the markup with the tags that HTML lets authors leave
out; elements that a browser doesn't show are skipped; the rest is written with
line breaks between blocks, blank lines around paragraphs, marks before list
items and table cells in columns. All visible text is kept, menus included:
choosing the main content is another step's task.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without content, and those whose content isn't shown.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript title iframe object svg math audio video canvas datalist".split())
RAW = set("script style title textarea iframe noscript".split())  # no tags inside
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())  # blank lines around
BLOCK = SPACED | set("address article aside body details dialog dd div dt fieldset figcaption footer form header "
                     "hgroup hr html legend li main menu nav section summary tr caption center option".split())
# An element that one of these opens or follows ends without an end tag.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "td", "th", "caption"}, "td": {"td", "th"}, "th": {"td", "th"},
    "thead": {"caption", "tr", "td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th", "caption"},
    "tfoot": {"thead", "tbody", "tr", "td", "th"}, "body": {"head"},
}
# Implied ends don't reach out of these.
WALLS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
DEEPEST = 300  # elements nested deeper are taken as siblings, as browsers do
WIDEST = 40  # columns of a table are aligned up to this width

# A tag or quote that never closes takes up the rest of the page, as in browsers;
# so every match goes on where the last one ended, however broken the page is.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"""
                    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(>|\Z)""", re.S)
_UNSEEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)(?!\s*=\s*["']?until)|display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)"""
                     r"""|^(?=.*\btype\s*=\s*["']?hidden)""", re.I | re.S)
_QUOTED = re.compile(r"""(?<![\w-])([\w-]+)\s*=\s*("[^"]*"|'[^']*')""")


def _unseen(attributes: str) -> bool:
    if not attributes.strip():
        return False
    shown = _QUOTED.sub(lambda m: m[0] if m[1].lower() in ("style", "type") else m[1] + "=x", attributes)
    return _UNSEEN.search(shown) is not None


def build_tree(html: str) -> list:
    """Elements as [tag, seen, children]; text as strings."""
    root = ["html", True, []]
    stack, at, end = [root], 0, len(html)
    while at < end:
        m = _TOKEN.search(html, at)
        if m is None:
            stack[-1][2].append(html[at:])
            break
        if m.start() > at:
            stack[-1][2].append(html[at: m.start()])
        at = m.end()
        if m[2] is None:
            continue
        if not m[4]:
            break
        tag = m[2].lower()
        if m[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if stack[i][0] in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot",
                                                                       "body", "html"):
                    break  # an end tag in a cell ends nothing outside
            continue
        if tag in ("html", "body") and len(stack) == 1:
            continue
        _imply_ends(stack, tag)
        element = [tag, not _unseen(m[3]), []]
        stack[-1][2].append(element)
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            if tag not in HIDDEN:
                element[2].append(html[at: close.start() if close else end])
            at = close.end() if close else end
        elif tag not in VOID and not m[3].endswith("/") or tag in BLOCK and tag not in VOID:
            if len(stack) < DEEPEST:
                stack.append(element)
    return root


def _imply_ends(stack: list, tag: str) -> None:
    ends = ENDS.get(tag, set())
    walls = WALLS.get(tag, {"table"})
    if tag in BLOCK and tag != "option":
        for i in range(len(stack) - 1, 0, -1):  # a block ends an open paragraph
            if stack[i][0] == "p":
                del stack[i:]
                break
            if stack[i][0] in BLOCK or stack[i][0] in ("td", "th"):
                break
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] in walls:
            return
        if stack[i][0] in ends:
            del stack[i:]
            if tag in ("tr", "tbody", "tfoot", "thead"):
                _imply_ends(stack, tag)  # a cell, then its row
            return


class _Page:
    """Lines of text; ``gap`` is how many line ends must come before more."""

    def __init__(self, item: bool = False) -> None:
        self.out: list[str] = []
        self.gap, self.blank = 0, False
        self.item = item  # a list item, in which lists stand close

    def text(self, s: str) -> None:
        s = unescape(s)
        words = " ".join(s.split())
        if not words:
            self.blank |= bool(s)
            return
        if self.gap:
            self.out.append("\n" * self.gap if self.out else "")
        elif self.out and (self.blank or s[0].isspace()):
            self.out.append(" ")
        self.out.append(words)
        self.gap, self.blank = 0, s[-1].isspace()

    def verbatim(self, s: str) -> None:
        if s:
            self.out.append(("\n" * self.gap if self.out else "") + s)
            self.gap, self.blank = 0, False

    def rest(self, lines: int) -> None:
        self.gap = max(self.gap, lines)


def _render(element: list, page: _Page, pre: bool = False) -> None:
    tag, seen, children = element
    if not seen or tag in HIDDEN:
        return
    if tag == "br":
        page.gap += 1
        return
    if tag == "table":
        page.rest(2)
        page.verbatim(_table(element))
        page.rest(2)
        return
    around = 2 if tag in SPACED and not (page.item and tag in ("ul", "ol")) else 1 if tag in BLOCK else 0
    page.rest(around)
    number = 0
    for child in children:
        if isinstance(child, str):
            if pre or tag in ("pre", "textarea"):
                page.verbatim(unescape(child).strip("\n"))
            else:
                page.text(child)
        elif child[0] == "li" and child[1]:
            number += 1
            item = _text(child)
            if item:
                page.rest(1)
                mark = f"{number}. " if tag == "ol" else "- "
                page.verbatim(mark + item.replace("\n", "\n" + " " * len(mark)))
                page.rest(1)
        else:
            if child[0] in ("td", "th"):
                page.blank = True
            _render(child, page, pre or tag == "pre")
    page.rest(around)


def _text(element: list) -> str:
    page = _Page(element[0] == "li")
    for child in element[2]:
        _render(child, page) if isinstance(child, list) else page.text(child)
    return "".join(page.out)


def _table(table: list) -> str:
    """Rows as lines, cells in columns; what stands outside of cells goes first."""
    loose, rows, open_ = _Page(), [], [table[2]]
    for children in open_:
        for child in children:
            if isinstance(child, str):
                loose.text(child)
            elif not child[1]:
                continue
            elif child[0] in ("thead", "tbody", "tfoot"):
                open_.append(child[2])
            elif child[0] == "tr":
                cells = [x for x in child[2] if isinstance(x, list) and x[0] in ("td", "th")]
                others = [x for x in child[2] if x not in cells] if len(cells) < len(child[2]) else []
                for x in others:
                    loose.text(x) if isinstance(x, str) else _render(x, loose)
                rows.append([" ".join(_text(c).split()) for c in cells if c[1]])
            elif child[0] in ("td", "th"):
                rows.append([" ".join(_text(child).split())])
            else:
                _render(child, loose)
    width = [0] * max(map(len, rows), default=0)
    for row in rows:
        for i, cell in enumerate(row):
            width[i] = max(width[i], min(len(cell), WIDEST))
    lines = ["".join(loose.out)] + ["  ".join(c.ljust(w) for c, w in zip(row, width)).rstrip() for row in rows]
    return "\n".join(x for x in lines if x)


def html_to_text(html: str | None) -> str:
    """The visible text of one page; empty for null or a page without any."""
    return _text(build_tree(html)) if html else ""


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col`` and ``text``, the visible text, of every page.

    One row per input row, repeated ones included; null and empty pages give
    an empty text. Broken markup is read as far as it goes: no page fails.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))

    def render(batches):
        for batch in batches:
            yield pa.record_batch({"id": batch["id"],
                                   "text": pa.array([html_to_text(x.as_py()) for x in batch["html"]], pa.string())})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(render, f"id {kind}, text string").withColumnRenamed("id", id_col)
