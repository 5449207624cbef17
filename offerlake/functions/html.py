"""A small DOM for reading saved job pages, built on the standard ``html.parser``.

Tree rules: a start tag opens an element under the current one, except void
elements (``br``, ``img``, ``meta``, ...), which never hold children; an end tag
closes the most recent open element of that name, and an end tag with no open
match is ignored, so unclosed tags simply end with their parent.  ``script``
and ``style`` bodies are raw text (a ``</p>`` inside a script is just text).
Entities are decoded in text and attribute values.

Selector rule: ``(tag, class)`` matches an element with that tag whose class
list contains ``class`` (one word), or whose whole class list equals it (several
words, in order).  An element's text is its descendant text without comments
or script/style bodies, stripped of surrounding white space.

This module holds only the per-page DOM walk; everything that can be a column
expression (patterns, maps, validation) is done by Spark afterwards.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
RAW_TEXT = frozenset(("script", "style"))


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.classes = (attrs.get("class") or "").split()


class Text(str):
    """A text node; ``kind`` is 'text', 'raw' (script/style body) or 'comment'."""

    kind = "text"


class RawText(Text):
    kind = "raw"


class Comment(Text):
    kind = "comment"


class Document(Node):
    """The root node; also indexes every element by tag name in document order."""

    __slots__ = ("by_tag",)

    def __init__(self):
        super().__init__("[document]", {}, None)
        self.by_tag: dict[str, list[Node]] = {}


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Document()
        self.stack = [self.root]

    def _add(self, tag, attrs) -> Node:
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(node)
        self.root.by_tag.setdefault(tag, []).append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._add(tag, attrs)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        cls = RawText if parent.tag in RAW_TEXT else Text
        # The parser hands over text in pieces around a bare "<"; they are one text node.
        if parent.children and type(parent.children[-1]) is cls:
            data = parent.children.pop() + data
        parent.children.append(cls(data))

    def handle_comment(self, data):
        self.stack[-1].children.append(Comment(data))


def parse(html: str) -> Document:
    builder = _Builder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        pass
    return builder.root


def iter_elements(node: Node):
    """Descendant elements in document order."""
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, Node):
            yield child
            stack.extend(reversed(child.children))


def iter_strings(node: Node):
    """Descendant text and comment nodes in document order."""
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, Node):
            stack.extend(reversed(child.children))
        else:
            yield child


def matches(node: Node, tag: str | None, class_name: str | None) -> bool:
    if tag and node.tag != tag:
        return False
    if class_name is None:
        return True
    return class_name in node.classes or class_name == " ".join(node.classes)


def _candidates(node: Node, tag: str | None):
    """Elements that may match, in document order: the tag index for a whole document."""
    if tag and isinstance(node, Document):
        return node.by_tag.get(tag, ())
    return iter_elements(node)


def find_all(node: Node, tag: str | None, class_name: str | None = None):
    return [e for e in _candidates(node, tag) if matches(e, tag, class_name)]


def find(node: Node | None, tag: str | None, class_name: str | None = None) -> Node | None:
    if node is None:
        return None
    for e in _candidates(node, tag):
        if matches(e, tag, class_name):
            return e
    return None


def raw_text(node: Node) -> str:
    return "".join(s for s in iter_strings(node) if s.kind == "text")


def text(node: Node | None) -> str | None:
    """Descendant text (no comments, no script/style bodies), stripped; None for no node."""
    return None if node is None else raw_text(node).strip()


def title_text(root: Node) -> str | None:
    """Text of the first ``<title>`` element, not stripped (entities decoded)."""
    node = find(root, "title")
    if node is None:
        return None
    return "".join(s for s in iter_strings(node) if s.kind != "comment")


def first_attr(root: Node, tag: str, attr: str, value: str, wanted: str) -> str | None:
    """``wanted`` attribute of the first ``tag`` whose ``attr`` holds ``value`` and that has one."""
    for e in _candidates(root, tag):
        if e.tag != tag:
            continue
        held = e.attrs.get(attr)
        if held is None or value not in (held.split() if attr == "rel" else [held]):
            continue
        if wanted in e.attrs:
            return e.attrs[wanted]
    return None


def saved_from_candidates(root: Node, marker: str = "Saved from") -> list[str]:
    """Text and comment nodes, in order, that contain the save marker."""
    return [str(s) for s in iter_strings(root) if marker in s]
