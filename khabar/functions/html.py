"""Lenient HTML parsing and rule-driven headline extraction for one page.

This is the only Python that runs per row.  It uses the standard
``html.parser`` (tolerant of unclosed tags, decodes entities, treats the
content of ``script`` and ``style`` as text rather than markup) and supports
the selector subset the page rules use: a tag, classes and descendant
combinators, e.g. ``div.lead-slot`` or ``div.rail-caption h1``.

Semantics per container (every element matching the container selector,
nested ones included, in document order):

* title element: the first descendant matching the title selector;
  its ``title`` attribute (``attr:title``) or all of its descendant text;
  stripped of Unicode white space only when the rule says so;
* link: the ``href`` of the first descendant matching the link selector;
* missing element or attribute gives ``None``; a rule's default title
  replaces a missing title element.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))


class Node:
    """One element of the parsed page: tag, attributes, children and parent."""
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        cls = attrs.get("class")
        self.classes = frozenset(cls.split()) if cls else frozenset()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        """Pass over sections of an unknown kind, as over a comment."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else -1


def parse(html: str) -> Node:
    """Parse markup leniently into a tree of :class:`Node` (a synthetic root on top)."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def parse_selector(selector: str):
    """``"div.a.b h1"`` -> ``[("div", {"a", "b"}), ("h1", set())]``."""
    steps = []
    for part in selector.split():
        tag, *classes = part.split(".")
        steps.append((tag.lower() or None, frozenset(c for c in classes if c)))
    return steps


def _matches_step(node: Node, step) -> bool:
    tag, classes = step
    return (tag is None or node.tag == tag) and classes <= node.classes


def matches(node: Node, steps) -> bool:
    """Descendant-combinator match, ancestors taken from the whole document."""
    if not _matches_step(node, steps[-1]):
        return False
    i = len(steps) - 2
    anc = node.parent
    while i >= 0 and anc is not None:
        if anc.tag != "#root" and _matches_step(anc, steps[i]):
            i -= 1
        anc = anc.parent
    return i < 0


def iter_elements(node: Node):
    """Descendant elements in document order, skipping raw-text content."""
    stack = list(reversed([c for c in node.children if isinstance(c, Node)]))
    while stack:
        cur = stack.pop()
        yield cur
        if cur.tag not in RAW_TEXT_TAGS:
            stack.extend(reversed([c for c in cur.children if isinstance(c, Node)]))


def first_match(node: Node, steps):
    """The first descendant of ``node`` in document order matching ``steps``, or None."""
    for el in iter_elements(node):
        if matches(el, steps):
            return el
    return None


def text_of(node: Node) -> str:
    """All descendant text joined in document order (script and style excluded)."""
    out = []
    stack = [node]
    while stack:
        cur = stack.pop()
        if isinstance(cur, str):
            out.append(cur)
        elif cur.tag not in RAW_TEXT_TAGS:
            stack.extend(reversed(cur.children))
    return "".join(out)


def extract(html, container: str, title_selector: str, title_source: str, strip_title: bool,
            link_selector, default_title):
    """Rows ``(pos, title, link)`` for one page, one per container match."""
    if not html:
        return []
    root = parse(html)
    c_steps = parse_selector(container)
    t_steps = parse_selector(title_selector) if title_selector else None
    l_steps = parse_selector(link_selector) if link_selector else None
    rows = []
    pos = 0
    for el in iter_elements(root):
        if not matches(el, c_steps):
            continue
        title = None
        t_el = first_match(el, t_steps) if t_steps else None
        if t_el is None:
            title = default_title
        elif title_source == "text":
            title = text_of(t_el)
        elif title_source.startswith("attr:"):
            title = t_el.attrs.get(title_source[5:])
        if title is not None and strip_title:
            title = title.strip()
        link = None
        if l_steps:
            l_el = first_match(el, l_steps)
            if l_el is not None:
                link = l_el.attrs.get("href")
        rows.append((pos, title, link))
        pos += 1
    return rows
