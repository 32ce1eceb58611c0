"""Find elements in one HTML page and read their text and attributes.

This is the small per-row helper behind the page extraction jobs: the standard
library's ``html.parser`` tokenises the page, a light element tree is kept, and
selector paths pick elements from it.  All cleaning of the returned text is left
to Spark column expressions.

Matching rules:

* a class rule without a space matches any token of the ``class`` attribute; a
  class rule that contains a space must equal the whole attribute;
* "first" means first descendant in document order, "all" means every
  descendant in document order;
* entities are decoded; comments, ``script`` and ``style`` contribute no text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that never have content or an end tag in HTML.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is raw text that never counts as page text.
SILENT_TAGS = frozenset(["script", "style", "template"])


@dataclass
class Node:
    tag: str
    attrs: dict[str, str]
    children: list = field(default_factory=list)  # Node or str, in document order


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        # Close the innermost open element of that name; a stray end tag is ignored.
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack[-1].tag in SILENT_TAGS:
            return
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


@dataclass(frozen=True)
class Select:
    """One selector step: a tag name (None for any), a class rule and attribute equalities."""

    tag: str | None = None
    cls: str | None = None
    attrs: tuple[tuple[str, str], ...] = ()
    has_attr: str | None = None

    def matches(self, node: Node) -> bool:
        if self.tag is not None and node.tag != self.tag:
            return False
        if self.cls is not None:
            have = node.attrs.get("class")
            if have is None:
                return False
            if " " in self.cls:
                if have != self.cls:
                    return False
            elif self.cls not in have.split():
                return False
        for name, value in self.attrs:
            if node.attrs.get(name) != value:
                return False
        if self.has_attr is not None and self.has_attr not in node.attrs:
            return False
        return True


def iter_descendants(node: Node):
    """Descendant elements in document order (iterative, so deep pages do not recurse)."""
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Node):
                yield child
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def find_all(node: Node, sel: Select) -> list[Node]:
    return [d for d in iter_descendants(node) if sel.matches(d)]


def find_first(node: Node, sel: Select) -> Node | None:
    for d in iter_descendants(node):
        if sel.matches(d):
            return d
    return None


def find_path(node: Node | None, path: tuple[Select, ...]) -> Node | None:
    """Follow a chain of 'first match inside the previous match' steps."""
    for sel in path:
        if node is None:
            return None
        node = find_first(node, sel)
    return node


def text_pieces(node: Node) -> list[str]:
    out = []
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                out.append(child)
            else:
                stack.append(iter(child.children))
                break
        else:
            stack.pop()
    return out


def text_of(node: Node, mode: str) -> str:
    """Element text in one of three modes.

    ``pieces``: every text piece stripped of white space, joined with no separator;
    ``strip``: all text joined, then stripped; ``raw``: all text joined unchanged.
    """
    pieces = text_pieces(node)
    if mode == "pieces":
        return "".join(p.strip() for p in pieces if p.strip())
    joined = "".join(pieces)
    if mode == "strip":
        return joined.strip()
    if mode == "raw":
        return joined
    raise ValueError(f"unknown text mode {mode!r}")


@dataclass(frozen=True)
class Field:
    """A value read from an element: its text (in a mode) or an attribute, after an
    optional relative path of first-match steps.  ``exists`` reports whether the
    path found an element."""

    path: tuple[Select, ...] = ()
    text: str | None = "raw"
    attr: str | None = None
    exists: bool = False

    def read(self, node: Node):
        target = find_path(node, self.path)
        if self.exists:
            return target is not None
        if target is None:
            return None
        if self.attr is not None:
            return target.attrs.get(self.attr)
        return text_of(target, self.text)


@dataclass(frozen=True)
class Records:
    """Every element matching ``item`` inside the element reached by ``within``
    (the whole page when empty), each read into named fields."""

    item: Select
    fields: tuple[tuple[str, Field], ...]
    within: tuple[Select, ...] = ()

    def read(self, root: Node) -> list[dict] | None:
        scope = find_path(root, self.within) if self.within else root
        if scope is None:
            return []
        return [{name: f.read(el) for name, f in self.fields} for el in find_all(scope, self.item)]
