"""Lenient HTML parser that extracts a page's layout tree and text blocks.

Inline tags and plain paragraphs do not create nodes, so an article of any length is a single leaf.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by role: inline, prose, boilerplate and non-rendered.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS.union(
    "#text blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_SKIPPED_TAGS = frozenset(
    "area base body col embed head hr html img input link meta param source track".split()
)
# Maps each start tag to the open tags it implicitly closes.
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_CLOSED_BY["tr"] = ("td", "th", "tr")
# Boilerplate keywords in class, id and role attributes, in three groups: strong indicators, ambiguous words
# that could also be an article's topic, and layout words that only describe position or shape.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment comments contentinfo footer "
    "masthead nav navbar newsletter pagination popup promo sponsored subscribe".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "banner complementary consent cookie cookies header menu modal navigation notice related share sidebar social "
    "sponsor".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container entry global icons inner item items js left "
    "links list main media mobile page panel post posts primary right secondary section site stories this title "
    "tools top widget wrap wrapper".split()
)
_MAX_HEIGHT = 100

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as ``has-sidebar``, ``tag-ads`` or ``nav-open`` do not identify an element's role.
_MODIFIER = re.compile(
    r"\b(?:category|has|no|tag|topic|with|without)[-_]\S+|(?<!\S)\S+[-_](?:closed|enabled|open)\b"
)


class NodeLabel(NamedTuple):
    """A start tag's name, its class, id and role tokens, and the resulting classification.

    ``is_furniture`` marks boilerplate; ``is_suspect`` means the markup suggests boilerplate but is inconclusive.
    """

    tag: str
    names: frozenset[str] = frozenset()
    is_furniture: bool = False
    is_hidden: bool = False
    is_suspect: bool = False


class TextBlock(NamedTuple):
    """A text block with its index on the page (``number``), link character count and enclosing tag."""

    number: int
    text: str
    link_chars: int
    tag: str


@dataclass(slots=True, eq=False)
class Node:
    """An element with children, or a leaf with text blocks. ``repeats`` counts the occurrences it represents."""

    label: NodeLabel
    children: list["Node"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)
    repeats: int = 1

    def descendants(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.descendants()


TEXT_LABEL = NodeLabel("#text")


def parse_html(html: str) -> Node:
    """Parse a page into a layout tree. Supports arbitrarily deep nesting."""
    builder, offset = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > offset:
            builder.add_text(html[offset : markup.start()])
        offset = markup.end()
        _, slash, tag, attributes = markup.groups()
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[offset:])
    builder.end_block()
    return builder.shortened()


class _TreeBuilder:
    def __init__(self):
        self.root = Node(NodeLabel("#page"))
        self._tags, self._nodes, self._open = ["#page"], [self.root], Counter()
        self._parents: dict[Node, Node] = {}
        self._pieces: list[str] = []
        self._in_link = False
        self._in_code = False
        self._link_chars = 0
        self._blocks = 0

    def add_text(self, raw: str) -> None:
        self._pieces.append(
            unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw)) if "&" in raw else raw
        )
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            return self._pieces.append(" ")
        label = _build_label(tag, attributes)
        self._in_link |= tag == "a"
        self._in_code |= tag == "code"
        in_code_block = self._in_code or self._open["pre"]
        if tag in _INLINE_TAGS and (
            tag == "img" or not (label.is_hidden or label.is_furniture) or in_code_block
        ):
            return
        self.end_block()
        while (
            tag not in _INLINE_TAGS
            and not label.is_hidden
            and self._tags[-1] in ("p", *_CLOSED_BY.get(tag, ()))
        ):
            self._pop()
        if tag in _SKIPPED_TAGS or (attributes.endswith("/") and tag != "div"):
            return
        node = self._nodes[-1]
        is_title = tag == "h1" or (tag in HEADING_TAGS and node.label.is_furniture)
        if is_title or tag not in PROSE_TAGS or label.names or label.is_hidden:
            node.children.append(node := Node(label))
            self._parents[node] = self._nodes[-1]
        self._open[tag] += 1
        self._tags.append(tag)
        self._nodes.append(node)

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        self._in_code &= tag != "code"
        if tag in _INLINE_TAGS and tag != self._tags[-1]:
            return
        self.end_block()
        if self._open[tag]:
            self._in_link = self._in_code = False
            while self._pop() != tag:
                pass

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            siblings = self._nodes[-1].children
            if not siblings or siblings[-1].label is not TEXT_LABEL:
                siblings.append(Node(TEXT_LABEL))
            siblings[-1].blocks.append(
                TextBlock(
                    self._blocks, text, min(self._link_chars, len(text)), self._tags[-1]
                )
            )
            self._blocks += 1
        self._pieces, self._link_chars = [], 0

    def shortened(self) -> Node:
        """Return the root after unwrapping nodes taller than ``_MAX_HEIGHT``, typically left by unclosed tags.

        Their children are promoted intact and in order. Hidden, boilerplate and main-content wrappers are kept
        unless an ancestor has the same role, so block classification is unaffected.
        """
        heights = Counter()
        for node, parent in reversed(self._parents.items()):
            heights[parent] = max(heights[parent], heights[node] + 1)
        parent_stack = (
            [(self.root, frozenset())] if heights[self.root] > _MAX_HEIGHT else []
        )
        while parent_stack:
            parent, ancestor_roles = parent_stack.pop()
            child_stack, parent.children = parent.children[::-1], []
            while child_stack:
                child = child_stack.pop()
                exceeds_max_height = heights[child] > _MAX_HEIGHT
                role = _get_role(child.label)
                if exceeds_max_height and (role is None or role in ancestor_roles):
                    child_stack += reversed(child.children)
                    continue
                parent.children.append(child)
                if exceeds_max_height:
                    parent_stack.append((child, ancestor_roles | {role}))
        return self.root

    def _pop(self) -> str:
        self._nodes.pop()
        self._open[self._tags[-1]] -= 1
        return self._tags.pop()


def _get_role(label: NodeLabel) -> str | None:
    if label.is_hidden:
        return "hidden"
    return (
        label.tag
        if label.tag in (*_BOILERPLATE_TAGS, "article", "main")
        else "furniture" if label.is_furniture else None
    )


@lru_cache(maxsize=1024)
def _build_label(tag: str, attributes: str) -> NodeLabel:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes, ids, roles = (
        _tokenise_attribute(values.get(name, "")) for name in ("class", "id", "role")
    )
    words = frozenset().union(*classes, *ids, *roles)
    is_hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )

    # Avoid false positives: heading and section ids derive from titles, and prose is named after its topic.
    ids = [
        name
        for name in ids
        if tag not in HEADING_TAGS and (tag != "section" or name & _BOILERPLATE_WORDS)
    ]
    names = classes + roles + ids
    hints = _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS
    name_match = any(name & hints and name <= hints | _LAYOUT_WORDS for name in names)
    word_match = tag not in (*HEADING_TAGS, "p", "section") and any(
        name & _BOILERPLATE_WORDS for name in names
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or (
        (name_match or word_match) and tag not in ("h1", "main", "th", "tr")
    )
    is_ambiguous = (
        tag in ("article", "div", "form", "section") and not words & _BOILERPLATE_WORDS
    )
    is_suspect = is_ambiguous if is_boilerplate else bool(words & hints)
    return NodeLabel(
        tag, words, is_boilerplate, is_hidden or tag in _HIDDEN_TAGS, is_suspect
    )


def _tokenise_attribute(attribute: str) -> list[frozenset[str]]:
    """Split each name in an attribute value into a set of lowercase words, ignoring modifiers."""
    return [
        frozenset(map(str.lower, _NAME_WORD.findall(name)))
        for name in _MODIFIER.sub("", attribute).split()
    ]
