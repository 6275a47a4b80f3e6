"""Reading stored HTML pages: a forgiving element tree and simple selectors.

This is the per-page helper that the extraction operators run inside Spark
tasks (over Arrow batches). It builds on Python's standard ``html.parser``
and only adds the tree rules stored crawls need:

* void elements (``br``, ``img``, ...) never have children;
* an end tag closes the innermost open element of that name and everything
  opened inside it, so an unclosed element ends where its parent ends;
* a stray end tag with no open element of that name is ignored;
* text inside ``script`` and ``style``, and comments, is not text;
* character references are decoded, in text and in attribute values.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that cannot have content (HTML void elements).
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is program text, never page text.
NON_TEXT_ELEMENTS = frozenset({"script", "style"})


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []

    def text(self) -> str:
        """All text inside the element, descendants included, in order."""
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in NON_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        """This element and all elements below it, in document order."""
        stack: list[Element] = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.open: list[Element] = [self.root]

    def _element(self, tag: str, attrs) -> Element:
        kept: dict[str, str | None] = {}
        for name, value in attrs:
            kept.setdefault(name, value)
        node = Element(tag, kept)
        self.open[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def parse_marked_section(self, i, report=1):
        # A section of unknown kind, like <![foo[x]]>, is skipped as browsers do.
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        if self.open[-1].tag not in NON_TEXT_ELEMENTS:
            self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    """The element tree of a page; broken markup never raises."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


@dataclass(frozen=True)
class Select:
    """Which elements to take: every given condition must hold.

    ``class_token`` matches one word of the class attribute and
    ``class_exact`` the whole attribute; ``has`` lists attributes that must be
    present and ``equals`` (name, value) pairs that must match exactly.
    """

    tag: str | None = None
    id: str | None = None
    class_token: str | None = None
    class_exact: str | None = None
    has: tuple[str, ...] = ()
    equals: tuple[tuple[str, str], ...] = ()

    def matches(self, node: Element) -> bool:
        if self.tag is not None and node.tag != self.tag:
            return False
        a = node.attrs
        if self.id is not None and a.get("id") != self.id:
            return False
        if self.class_token is not None and self.class_token not in (a.get("class") or "").split():
            return False
        if self.class_exact is not None and a.get("class") != self.class_exact:
            return False
        for name in self.has:
            if name not in a:
                return False
        for name, value in self.equals:
            if a.get(name) != value:
                return False
        return True


def find_first(root: Element, sel: Select) -> Element | None:
    """The first element below ``root`` (not ``root`` itself) that matches."""
    it = root.iter()
    next(it)
    for node in it:
        if sel.matches(node):
            return node
    return None


def find_all(root: Element, sel: Select) -> list[Element]:
    """Every matching element below ``root``, in document order."""
    it = root.iter()
    next(it)
    return [node for node in it if sel.matches(node)]


@dataclass(frozen=True)
class Field:
    """One value to read: the first match of ``select`` below the element (or
    the element itself when ``select`` is None), as its text, or as the value
    of attribute ``attr`` when given."""

    select: Select | None = None
    attr: str | None = None

    def read(self, root: Element) -> str | None:
        node = root if self.select is None else find_first(root, self.select)
        if node is None:
            return None
        if self.attr is not None:
            return node.attrs.get(self.attr)
        return node.text()
