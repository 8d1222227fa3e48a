"""Wrapper induction: learn a site's template from its pages and extract each page's article.

Every page is aligned with a growing template by simple tree matching (Yang, 1991), and its unmatched
nodes are added to the template. Each template node, or *slot*, records the texts of all nodes aligned with
it. Text that is constant across pages is boilerplate. The slot with the most varying text
is the article body.

Adverts, menus and comments vary too, so they are distinguished from content by markup, link density and
position. Headings and table cells may be constant, and count as content when they accompany varying text.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field
from itertools import dropwhile, filterfalse, groupby

from tillwatch.llm.kernels.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT_LABEL,
    TextBlock,
    NodeLabel,
    Node,
    parse_html,
)
from tillwatch.llm.kernels.tree_matching import simple_tree_matching

_LIST_ITEMS = frozenset({"article", "section", "tr"})
_MAX_LINK_SHARE = 0.6
# Text is constant if it appears on this fraction of a slot's pages. Body paragraphs must appear on nearly all.
_CONSTANT_SHARE = 0.6
_CONSTANT_SHARE_IN_BODY = 0.9
# Below this fraction of distinct body text, the pages are near-duplicates and constant text need not be boilerplate.
_BODY_DISTINCT = 0.7
# Structural block tags, and the element names that authors commonly give to parts of an article.
_STRUCTURE = HEADING_TAGS.union("caption dt figcaption pre td th".split())
_PART_WORDS = frozenset(
    "answer callout chapter example faq figure note question quote section step tip".split()
)
# Short non-sentence texts: a name of up to three words, and a line that starts with "by" or contains a digit.
_AUTHOR = re.compile(r"(\S+ ){0,2}\S*\w:?")
_BYLINE = re.compile(r"(?=by\s|.*\d).{0,80}[^.!?:]", re.IGNORECASE)

# The nodes from the root down to one node.
Path = list[Node]


@dataclass(slots=True, eq=False)
class Slot:
    """A template node, with the number of ``pages`` that contain it and a page count for each text."""

    label: NodeLabel
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    repeats: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    chars: int = 0
    link_chars: int = 0
    varying_chars: int = 0

    def observe(self, node: Node) -> None:
        """Update the slot's statistics with one page's aligned node."""
        self.pages += 1
        self.repeats += node.repeats
        for _, text, link_chars, _ in {
            block.text: block for block in node.blocks
        }.values():
            self.varying_chars += 0 if text in self.texts else len(text) - link_chars
            self.chars += len(text)
            self.link_chars += link_chars
            self.texts[text] += 1

    def is_constant(self, text: str, min_share: float = _CONSTANT_SHARE) -> bool:
        """Return whether the text appears in this slot on at least two pages and at least ``min_share`` of them."""
        return self.texts[text] >= max(2, min_share * self.pages)

    @property
    def is_menu(self) -> bool:
        """Whether the slot's text is mostly links."""
        return self.link_chars > _MAX_LINK_SHARE * self.chars


def extract_articles(pages: list[str]) -> list[str]:
    """Extract each page's main text using a wrapper induced from all pages. Duplicate pages count once."""
    trees = {html: _collapse_repeats(parse_html(html)) for html in dict.fromkeys(pages)}
    template, slots_by_shape, slots = Slot(NodeLabel("#page")), {}, {}
    for tree in trees.values():
        if (shape := _shape(tree)) not in slots_by_shape:
            slots_by_shape[shape] = list(
                _align(template, tree, simple_tree_matching(template, tree))
            )
        for node, slot in zip(tree.descendants(), slots_by_shape[shape]):
            slot.observe(node)
            slots[node] = slot
    articles = {
        html: _PageReader(tree, slots).article() for html, tree in trees.items()
    }
    return [articles[html] for html in pages]


def _align(slot: Slot, node: Node, matching: dict) -> Iterator[Slot]:
    """Yield each node's slot in document order. An unmatched node gets a new slot after its previous sibling's."""
    yield slot
    pos = num_inserted = 0
    for i, child in enumerate(node.children):
        if i in matching:
            pos = matching[i][0] + num_inserted
            child_matching = matching[i][1]
        else:
            slot.children.insert(pos, Slot(child.label))
            num_inserted = num_inserted + 1
            child_matching = {}
        yield from _align(slot.children[pos], child, child_matching)
        pos += 1


def _shape(node: Node) -> tuple:
    return node.label, *map(_shape, node.children)


def _collapse_repeats(node: Node) -> Node:
    """Merge each run of similar records, such as comments or table rows, into one node in place."""

    def get_group_key(child: Node) -> Hashable:
        is_paragraph = child.label.tag == "div" and [
            len(part.blocks) for part in child.children
        ] == [1]
        is_record = child.label.names or child.label.tag in _LIST_ITEMS or is_paragraph
        return (
            (child.label, *(part.label for part in child.children))
            if is_record
            else child
        )

    if node.repeats > 1:
        node.children = _merge_by_label(node.children)
    elif len(node.children) > 1:
        node.children = [
            _merge(list(run)) for _, run in groupby(node.children, get_group_key)
        ]
    for child in node.children:
        _collapse_repeats(child)
    return node


def _merge_by_label(nodes: list[Node]) -> list[Node]:
    nodes_by_label = defaultdict(list)
    for node in nodes:
        nodes_by_label[node.label].append(node)
    return [_merge(group) for group in nodes_by_label.values()]


def _merge(nodes: list[Node]) -> Node:
    first, *others = nodes
    for other in others:
        first.children += other.children
        first.blocks += other.blocks
        first.repeats += other.repeats
    return first


class _PageReader:
    """Extracts the article from a page whose nodes have been aligned with template slots."""

    def __init__(self, tree: Node, slots: dict[Node, Slot]):
        self._slots = slots
        self._read(tree, spared=set())
        if not any(
            _is_headline(path) or self._is_landmark(path[-1]) for path in self._paths
        ):
            # With no headline or landmark, the article may be in suspected boilerplate. Keep any that holds the body.
            self._read(
                tree,
                spared={
                    node
                    for node in tree.descendants()
                    if node.label.is_suspect and _has_heading_and_paragraph(node)
                },
            )
            self._read(tree, spared=set(self._body()))

    def article(self) -> str:
        """Return the text of the headline, body and related blocks, with boilerplate removed."""
        body = self._body()
        region = self._region(body)
        entries = [(path, block) for path in self._paths for block in path[-1].blocks]
        blocks = set(
            self._content(
                body,
                [
                    (path, block)
                    for path, block in entries
                    if not region.isdisjoint(path)
                ],
            )
        )
        headlines = {
            block: self._slots[path[-1]]
            for path, block in entries
            if _is_headline(path)
        }
        if blocks and blocks.isdisjoint(headlines):
            first = min(blocks)
            earlier = [
                block
                for block, slot in headlines.items()
                if block < first and not slot.is_constant(block.text)
            ]
            blocks.update(sorted(earlier)[-1:])
        # Drop trailing constant headings: they belong to removed sections, such as the comments.
        titles = {
            b
            for path, b in entries
            if b.tag in HEADING_TAGS and self._slots[path[-1]].is_constant(b.text)
        }
        last = max(blocks - titles, default=None)
        return " ".join(
            block.text for block in sorted(blocks) if last is None or block <= last
        )

    def _read(self, tree: Node, spared: set[Node]) -> None:
        self._spared = spared
        self._paths = list(self._content_paths([tree]))
        self._headed = {path[-1] for path in self._paths if _has_headline(path[-1])}

    def _content(
        self, body: Path, entries: list[tuple[Path, TextBlock]]
    ) -> Iterator[TextBlock]:
        """Yield the region's body text and the content blocks of its nested containers (boxes)."""
        prose = set(self._own_prose(body[-1]))
        distinct_chars = sum(
            self._slots[leaf].varying_chars + self._slots[leaf].link_chars
            for leaf in prose
        )
        is_duplicate = distinct_chars < _BODY_DISTINCT * sum(
            self._slots[leaf].chars for leaf in prose
        )
        in_article_tag = any(
            node.label.tag == "article" and self._is_landmark(node) for node in body
        )

        boxes, last_paragraph = defaultdict(list), None
        for path, block in entries:
            box = next(
                (
                    node
                    for node in path
                    if node not in body and node.label.tag not in PROSE_TAGS
                ),
                None,
            )
            if box and path[-1] not in prose and not _is_headline(path):
                boxes[box].append((path, block))
            elif block.tag in _STRUCTURE:
                yield block
            elif (
                not self._slots[path[-1]].is_constant(
                    block.text, _CONSTANT_SHARE_IN_BODY
                )
                or is_duplicate
            ):
                last_paragraph = max(block, last_paragraph or block)
                yield block
            elif in_article_tag:
                yield block

        trailing = {
            box
            for box, box_entries in boxes.items()
            if last_paragraph and box_entries[0][1] > last_paragraph
        }
        in_text_labels = {box.label for box in boxes.keys() - trailing}
        for box, box_entries in boxes.items():
            if box.label in in_text_labels or not self._is_thread(box, box_entries):
                yield from self._box_content(box_entries, is_duplicate, box in trailing)

    def _box_content(
        self,
        entries: list[tuple[Path, TextBlock]],
        is_duplicate: bool,
        is_trailing: bool,
    ) -> Iterator[TextBlock]:
        """Yield a container's varying text, plus constant or link blocks that provide its title or structure."""

        def is_varying(path: Path, block: TextBlock) -> bool:
            slot = self._slots[path[-1]]
            return not slot.is_menu and (
                is_duplicate or not slot.is_constant(block.text)
            )

        has_content = any(is_varying(*entry) for entry in entries)
        is_structure = not is_trailing and all(
            block.tag in _STRUCTURE for _, block in entries
        )
        has_content |= any(block.tag == "th" for _, block in entries)
        for path, block in entries:
            is_title = (
                path[-1] is entries[0][0][-1] and not self._slots[path[-1]].is_menu
            )
            if (
                is_varying(path, block)
                or is_structure
                or (has_content and (is_title or block.tag in _STRUCTURE))
            ):
                yield block

    def _is_thread(self, box: Node, entries: list[tuple[Path, TextBlock]]) -> bool:
        """Return whether a trailing container is a comment thread: posts with bylines and no article-part markup."""
        nodes = {node for path, _ in entries for node in path[path.index(box) :]}
        is_article_part = any(node.label.names & _PART_WORDS for node in nodes)
        posts = set(filter(self._is_post, nodes))
        post_blocks = [
            (self._slots[path[-1]], block)
            for path, block in entries
            if not posts.isdisjoint(path)
        ]
        if (
            is_article_part
            or not post_blocks
            or any(block.tag in _STRUCTURE for _, block in post_blocks)
        ):
            return False
        varying_texts = (
            block.text
            for slot, block in post_blocks
            if not slot.is_constant(block.text)
        )
        return any(
            _AUTHOR.fullmatch(text) or _BYLINE.fullmatch(text) for text in varying_texts
        )

    def _content_paths(self, path: Path) -> Iterator[Path]:
        """Yield the path to each visible, non-boilerplate node.

        A header's title is kept if the header is inside an article or the title varies across pages.
        """
        yield path
        for child in (
            child for child in path[-1].children if not child.label.is_hidden
        ):
            if (
                not child.label.is_furniture
                or child in self._spared
                or _wraps_content(child)
            ):
                yield from self._content_paths([*path, child])
            elif "header" in (child.label.tag, *child.label.names):
                in_landmark = any(map(self._is_landmark, path))
                for title_path in self._content_paths([*path, child]):
                    is_varying = (
                        _is_headline(title_path)
                        and len(self._slots[title_path[-1]].texts) > 1
                    )
                    if is_varying or (
                        in_landmark and title_path[-2].label.tag in HEADING_TAGS
                    ):
                        yield title_path

    def _body(self) -> Path:
        """Return the path to the highest-weighted container, preferring those in a landmark that has a headline."""
        landmarks = {
            node
            for path in filter(_is_headline, self._paths)
            for node in path
            if self._is_landmark(node)
        }
        containers = [
            path for path in self._paths if path[-1].label.tag not in PROSE_TAGS
        ]
        return max(
            [path for path in containers if landmarks.intersection(path)] or containers,
            key=self._weight,
        )

    def _weight(self, path: Path) -> float:
        headline_factor = (
            4
            if path[-1] in self._headed
            else 2 if self._headed.intersection(path[-2:-1]) else 1
        )
        markup_factor = (
            3
            if any(map(self._is_landmark, path))
            else 0.5 if any(n.label.is_suspect for n in path) else 1
        )
        return self._varying_chars(path[-1]) * headline_factor * markup_factor

    def _varying_chars(self, node: Node) -> float:
        """Return the number of varying characters directly in this container, averaged over its occurrences."""
        return (
            sum(self._slots[leaf].varying_chars for leaf in self._own_prose(node))
            / self._slots[node].repeats
        )

    def _own_prose(self, node: Node) -> Iterator[Node]:
        """Yield the text nodes in a container's paragraphs. Repeated text-only elements count as paragraphs."""
        for child in node.children:
            if child.label is TEXT_LABEL:
                yield child
            elif child.label.tag in PROSE_TAGS or (
                self._is_record(child) and _is_only_text(child)
            ):
                yield from (
                    ()
                    if child.label.is_furniture or child.label.is_hidden
                    else self._own_prose(child)
                )

    def _region(self, body: Path) -> set[Node]:
        """Return the nodes containing the article: its ``<article>``, or the body with its lead and other sections."""
        for node in reversed(body):
            if node.label.tag == "article" and self._is_landmark(node):
                return {node}
        while len(body) > 1 and (
            self._is_record(body[-1]) or body[-1].label == NodeLabel("section")
        ):
            body = body[:-1]
        main, region = body[-1], {body[-1]}
        for parent in body[-2:-1]:
            if main.label.names:
                region.update(
                    child for child in parent.children if child.label == main.label
                )
            if _has_headline(parent):
                leads = dropwhile(
                    lambda child: child.label.tag != "h1",
                    parent.children[: parent.children.index(main)],
                )
                region.update(self._own_prose(parent), filterfalse(_is_byline, leads))
        return region

    def _is_record(self, node: Node) -> bool:
        return self._slots[node].repeats > self._slots[node].pages

    def _is_post(self, node: Node) -> bool:
        """Return whether the node is a repeated record with multiple children, such as a comment's author and text."""
        return (
            node.label.tag in ("article", "div")
            and len(node.children) > 1
            and self._is_record(node)
        )

    def _is_landmark(self, node: Node) -> bool:
        return node.label.tag in ("article", "main") and not self._is_record(node)


def _wraps_content(node: Node) -> bool:
    """Return whether a node that looks like boilerplate, such as a form, contains the article itself."""
    if node.label.tag not in ("article", "div", "form", "section"):
        return False
    tags = {descendant.label.tag for descendant in node.descendants()}
    return "main" in tags or (
        "h1" in tags and node.label.names.isdisjoint(("banner", "header", "masthead"))
    )


def _is_byline(node: Node) -> bool:
    texts = [block.text for leaf in node.descendants() for block in leaf.blocks]
    return node.label.tag not in PROSE_TAGS and bool(_BYLINE.fullmatch(" ".join(texts)))


def _has_heading_and_paragraph(node: Node) -> bool:
    tags = {block.tag for leaf in node.descendants() for block in leaf.blocks}
    return "p" in tags and not tags.isdisjoint(HEADING_TAGS)


def _is_only_text(node: Node) -> bool:
    return all(child.label is TEXT_LABEL for child in node.children)


def _is_headline(path: Path) -> bool:
    return len(path) > 1 and path[-2].label.tag == "h1"


def _has_headline(node: Node) -> bool:
    return any(child.label.tag == "h1" for child in node.children)
