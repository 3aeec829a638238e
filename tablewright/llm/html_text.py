"""Text of web pages as a reader would see it: laid out in blocks, lists and aligned tables.

A small tree builder closes the tags that HTML lets authors leave out (``</p>``, ``</li>``, table
cells and rows ...), drops what is never shown (scripts, styles, ``hidden`` and ``display:none``
elements, text of invisible ones) and hands the tree to a renderer.  Blocks start new lines and
paragraphs get a blank line, list items a bullet or number, and table cells are padded so that columns
line up, also beside a cell that spans several.  A tag that the page's end cuts off shows nothing.
Time grows with the page's length, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title".split())
UNSEEN = frozenset(
    "head script style template noscript title meta link iframe object canvas audio video "
    "select datalist defs desc metadata symbol".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
# Any other start tag ends an open head, as does text.
IN_HEAD = frozenset(
    "head html base basefont bgsound link meta title noscript noframes style script template".split()
)
BLOCK = SPACED | frozenset(
    "html body address article aside dd details div dt fieldset figcaption footer form header li "
    "main nav section summary caption legend center tr text".split()
)
# A start tag on the left ends open elements on the right, unless a limit stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = BLOCK - {"html", "body", "tr", "caption"}
PARAGRAPH_LIMITS = {"td", "th", "table", "button", "object"}

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
    # Quotes enclose a value only after an equals sign.
    r"""((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
# Semicolons in strings and brackets end no declaration.
DECLARATION = re.compile(r"""(?:[^;"'(]|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|\([^)]*(?:\)|\Z))+""")
SPACE = re.compile(r"[ \t\n\r\f]+")
MAX_DEPTH = 256
CELLS = ("td", "th")
# The most columns that a cell may span.
MAX_SPAN = 1000


class Node:
    """An element: ``unseen`` with all it holds, or with its own text not ``visible``."""

    __slots__ = ("children", "span", "tag", "unseen", "visible")

    def __init__(self, tag: str, unseen: bool = False, visible: bool = True, span: int = 1):
        self.tag, self.unseen, self.visible, self.span, self.children = tag, unseen, visible, span, []


class OpenElements:
    """The elements that are still open, with the places of each tag among them."""

    def __init__(self, root: Node):
        self.stack, self.places = [root], {}

    def top(self) -> Node:
        return self.stack[-1]

    def push(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.stack))
        self.stack.append(node)

    def last(self, tags: Iterable[str]) -> int:
        """The place of the innermost element with one of the tags; 0 if none is open."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def cut(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self.stack) > place:
            self.places[self.stack.pop().tag].pop()

    def close(self, tags: Iterable[str], limits: Iterable[str]) -> None:
        """Close all elements with one of ``tags`` that are inside the innermost of ``limits``."""
        limit = self.last(limits)
        while (place := self.last(tags)) > limit:
            self.cut(place)


def _shows(attributes: str) -> tuple[bool, bool | None]:
    """Whether a tag's attributes take its element off the screen (``hidden``, or a style that ends
    up with ``display:none``), and whether they make it visible, if they say so."""
    lower = attributes.lower()
    if "hidden" not in lower and "style" not in lower:
        return False, None
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))  # the first of a name counts
    style = _style(unescape(values.get("style", "")))
    visibility = style.get("visibility", (False, ""))[1]
    visible = {"hidden": False, "collapse": False, "visible": True}.get(visibility)
    return "hidden" in values or style.get("display", (False, ""))[1] == "none", visible


def _style(style: str) -> dict[str, tuple[bool, str]]:
    """The value of each property that counts, and whether it is marked important."""
    found: dict[str, tuple[bool, str]] = {}
    for declaration in DECLARATION.findall(CSS_COMMENT.sub(" ", style)):
        name, _, value = declaration.partition(":")
        value, mark, _ = value.lower().partition("!")
        name = name.strip().lower()
        if mark or not found.get(name, (False, ""))[0]:  # the last counts, !important ones first
            found[name] = (bool(mark), value.strip())
    return found


def _span(attributes: str) -> int:
    """How many columns a table cell takes."""
    if "colspan" not in attributes.lower():
        return 1
    found = [(n.lower(), "".join(v).strip()) for n, *v in ATTRIBUTE.findall(attributes)]
    number = re.match("[0-9]{1,9}", dict(reversed(found)).get("colspan", ""))
    return min(MAX_SPAN, max(1, int(number[0]))) if number else 1


def parse(html: str) -> Node:
    """The tree of a page; text is held as strings with references resolved.

    What elements nested deeper than MAX_DEPTH show joins their ancestor at that depth."""
    root, at = Node("html"), 0
    elements = OpenElements(root)
    while at < len(html):
        token = TOKEN.search(html, at)
        if text := html[at : token.start() if token else len(html)]:
            text = unescape(text)
            if elements.top().tag == "head" and text.strip(" \t\n\r\f"):
                elements.cut(len(elements.stack) - 1)
            if elements.top().visible:
                elements.top().children.append(text)
        if not token:
            break
        at = token.end()
        slash, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            # A stray end tag does not leave its cell.
            limits = () if tag in ("tr", "table", "tbody", "thead", "tfoot") else ("td", "th", "table")
            if (place := elements.last((tag,))) and place >= elements.last(limits):
                elements.cut(place)
            continue
        if tag == "html":
            continue
        if elements.top().tag == "head" and tag not in IN_HEAD:
            elements.cut(len(elements.stack) - 1)
        if tag in ENDS_PARAGRAPH:
            elements.close({"p"}, PARAGRAPH_LIMITS)
        if tag in ENDS:
            elements.close(*ENDS[tag])
        above = elements.top()
        gone, visible = _shows(attributes)
        node = Node(
            tag, tag in UNSEEN or gone, above.visible if visible is None else visible,
            _span(attributes) if tag in CELLS else 1,
        )
        if len(elements.stack) < MAX_DEPTH or node.unseen or tag in RAW or tag in VOID:
            above.children.append(node)
        else:
            node.children = above.children
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*(?:>|$)", re.I).search(html, at)
            text = html[at : end.start() if end else len(html)]
            if node.visible:
                node.children.append(unescape(text))
            at = end.end() if end else len(html)
        elif tag not in VOID and not attributes.endswith("/"):
            elements.push(node)
    return root


class _Page:
    """Lines under construction: white space collapses, blank lines never pile up."""

    def __init__(self) -> None:
        self.lines, self.line, self.space, self.blank = [], [], False, False

    def text(self, text: str) -> None:
        shown = SPACE.sub(" ", text)
        if shown.startswith(" "):
            self.space, shown = True, shown[1:]
        if not shown:
            return
        if self.space and self.line:
            self.line.append(" ")
        self.space = shown.endswith(" ")
        self.line.append(shown.rstrip(" "))

    def end_line(self, blank: bool = False) -> None:
        if self.line:
            self.put(["".join(self.line)])
            self.line = []
        self.space = False
        self.blank = self.blank or blank

    def put(self, lines: list[str]) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        self.lines += lines


def _lines(node: Node) -> list[str]:
    page = _Page()
    _render(node, page)
    page.end_line()
    return page.lines


def _render(node: Node, page: _Page) -> None:
    number = 0
    for child in node.children:
        if isinstance(child, str):
            page.text(child)
        elif child.unseen:
            continue
        elif child.tag == "br":
            if page.line:
                page.end_line()
            else:
                page.blank = True
        elif child.tag == "table":
            page.end_line(blank=True)
            page.put(_table(child))
            page.end_line(blank=True)
        elif child.tag in ("pre", "textarea"):
            page.end_line(blank=True)
            page.put([line.rstrip() for line in _raw(child).strip("\n").split("\n")])
            page.end_line(blank=True)
        elif child.tag == "li":
            number += 1
            page.end_line()
            mark = f"{number}. " if node.tag == "ol" else "- "
            if lines := _lines(child):
                page.put([mark + lines[0], *(" " * len(mark) + x if x else "" for x in lines[1:])])
        elif child.tag in BLOCK:
            page.end_line(blank=child.tag in SPACED)
            _render(child, page)
            page.end_line(blank=child.tag in SPACED)
        else:
            _render(child, page)


def _raw(node: Node) -> str:
    return "".join(
        c if isinstance(c, str) else "\n" if c.tag == "br" else "" if c.unseen else _raw(c)
        for c in node.children
    )


def _table(table: Node) -> list[str]:
    """Rows of cells padded to common column widths; what stands outside cells comes first."""
    rows, other = [], Node("div")

    def collect(node: Node) -> None:
        for child in node.children:
            if isinstance(child, str) or child.tag not in ("tr", "thead", "tbody", "tfoot"):
                other.children.append(child)
            elif child.unseen:
                continue
            elif child.tag == "tr":
                cells = [c for c in child.children if not isinstance(c, str) and c.tag in CELLS]
                other.children += [c for c in child.children if isinstance(c, str) or c.tag not in CELLS]
                rows.append([(c.span, _lines(c)) for c in cells if not c.unseen])
            else:
                collect(child)

    collect(table)
    widths: list[int] = []
    # Cells of one column set its width first; a wider cell then stretches the last column it spans.
    for wide in (False, True):
        for row in rows:
            at = 0
            widths += [0] * (sum(span for span, _ in row) - len(widths))
            for span, cell in row[:-1]:  # nothing follows the last cell
                if wide == (span > 1):
                    before = sum(widths[at : at + span - 1]) + 2 * (span - 1)
                    widths[at + span - 1] = max([widths[at + span - 1], *(len(x) - before for x in cell)])
                at += span
    lines = _lines(other)
    for row in rows:
        for i in range(max((len(cell) for _, cell in row), default=0)):
            at, parts = 0, []
            for span, cell in row:
                width = sum(widths[at : at + span]) + 2 * (span - 1)
                parts.append((cell[i] if i < len(cell) else "").ljust(width))
                at += span
            lines.append("  ".join(parts).rstrip())
    return lines


def visible_text(html: str) -> str:
    """All visible text of a page; empty if there is none."""
    return "\n".join(_lines(parse(html)))


@F.arrow_udf(T.StringType())
def page_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``visible_text`` as a column function; NULL stays NULL."""
    for pages in batches:
        yield pa.array((visible_text(p.as_py()) if p.is_valid else None for p in pages), pa.string())
