"""Raw fields of one saved marketplace page, read with the standard-library HTML parser.

This is the per-row helper behind the page jobs: it parses a page once and returns
plain strings; splitting, number parsing and typing happen in Spark expressions.

Page text follows rendered-text rules: tags removed, ``script`` and ``style``
skipped, entities decoded, a line break at each block element, each line trimmed,
empty lines dropped. An element left unclosed ends where its parent ends.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that start and end a line of page text.
BLOCK_TAGS = frozenset({"p", "div", "li", "h1", "h2", "h3", "h4", "h5", "h6", "br", "article", "footer"})

# Elements whose content is not page text.
HIDDEN_TAGS = frozenset({"script", "style"})

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
)


# A link to a seller's page; more digits than these are no 64-bit number, but for leading zeros.
_STORE = re.compile(r"/store/(0*[0-9]{1,19})")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list["Element | str"] = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find(self, match) -> "Element | None":
        return next((e for e in self.iter() if match(e)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {}, self.open[-1])
        for name, value in attrs:
            node.attrs.setdefault(name, value)
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.pop()

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def parse_marked_section(self, i, report=1):
        """The base class raises an error for a declaration like ``<![x]>``; browsers skip it, and so does this."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def page_text(node: Element) -> str:
    parts: list[str] = []
    stack: list[Element | str] = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item.tag not in HIDDEN_TAGS:
            border = ["\n"] if item.tag in BLOCK_TAGS else []
            stack += border + item.children[::-1] + border
    lines = (line.strip() for line in "".join(parts).split("\n"))
    return "\n".join(line for line in lines if line)


def absolute_url(page_url: str, src: str) -> str:
    """``src`` resolved against the page's address, or as it stands when it cannot be."""
    try:
        return urljoin(page_url, src)
    except ValueError:
        return src


def _result_items(root: Element) -> list[Element] | None:
    main = root.find(lambda e: e.tag == "main")
    box = main and main.find(lambda e: e.tag == "div" and e.attrs.get("class") == "w-full text")
    grid = box and box.find(lambda e: e.tag == "ul" and "grid" in e.classes())
    return None if grid is None else [e for e in grid.iter() if e.tag == "li"]


def result_links(root: Element) -> list[tuple[int, str]] | None:
    """(position, href) of each result item with a link; None when the result list is missing.

    The list is the first ``ul`` with class ``grid`` in the first ``div`` whose class is
    exactly ``w-full text`` in the first ``main``. Positions count every ``li``.
    """
    items = _result_items(root)
    if items is None:
        return None
    links = []
    for pos, item in enumerate(items):
        anchor = item.find(lambda e: e.tag == "a")
        href = anchor.attrs.get("href") if anchor is not None else None
        if href is not None:
            links.append((pos, href))
    return links


def result_sellers(root: Element) -> list[tuple[str, int]]:
    """(href, seller) of each result item whose first link has an address and that links to a seller's store.

    The seller is the number of the item's first link that is ``/store/`` and a 64-bit number.
    """
    found = []
    for item in _result_items(root) or ():
        anchors = [e for e in item.iter() if e.tag == "a"]
        numbers = [m[1] for a in anchors if (m := _STORE.fullmatch(a.attrs.get("href") or "")) and int(m[1]) < 2**63]
        if numbers and anchors[0].attrs.get("href") is not None:
            found.append((anchors[0].attrs["href"], int(numbers[0])))
    return found


def listing_fields(root: Element, page_url: str) -> dict:
    """Article text, header block text, image address and badge text of a listing page."""
    article = root.find(lambda e: e.tag == "article")
    h1 = root.find(lambda e: e.tag == "h1")
    header = None
    if h1 is not None:
        holder = h1
        for _ in range(2):
            holder = holder.parent if holder.parent is not None else holder
        header = page_text(holder)
    gallery = root.find(lambda e: "col-span-1" in e.classes())
    img = gallery and gallery.find(lambda e: e.tag == "img")
    src = img.attrs.get("src") if img is not None else None
    badge = gallery and gallery.find(lambda e: "absolute" in e.classes())
    return {
        "article_text": page_text(article) if article is not None else None,
        "has_h1": h1 is not None,
        "header_text": header,
        "img_url": absolute_url(page_url, src) if src is not None else None,
        "badge": page_text(badge).strip() if badge is not None else None,
    }
