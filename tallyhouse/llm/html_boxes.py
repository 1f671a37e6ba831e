"""Detect unlabelled boilerplate from its DOM structure.

Reader comments, teasers and notices have the same text density as an article, but a recognisable
structure. Comments and teasers are repeated sibling *records*, each a text with a byline or a link
at one end. A *notice* is a single paragraph with a button or a form. Articles can contain the same
structures, so they count as boilerplate only outside the main content (the *story*): the innermost
element with an ``h1`` and body text, or its enclosing ``article``. Nothing is removed from a page
with no main content.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from tallyhouse.llm.html_tree import HEADING_TAGS, Node

# A block with fewer non-link characters than this is treated as a label rather than body text.
MIN_PROSE_CHARS = 60
_MAX_RECORD_PARAGRAPHS = 3
_RECORD_TAGS = frozenset({"article", "div", "li", "section"})


def find_boilerplate_boxes(nodes: list[Node]) -> set[Node]:
    """Return the repeated records and the notices outside a page's main content."""
    summaries = _summarize_subtrees(nodes)
    ancestors = {node.parent for node in nodes[1:] if summaries[node].holds_story}
    ancestors = {node for node in ancestors if not _is_in_article(node)}
    outside_content: set[Node] = set()
    for node in nodes:
        if (
            node.parent in outside_content
            or node.parent in ancestors
            and not summaries[node].holds_story
        ):
            outside_content.add(node)

    records = [
        node
        for node in outside_content
        if node.tag in _RECORD_TAGS and summaries[node].is_record
    ]
    group_keys = {
        node: (node.parent, node.tag, summaries[node].ends) for node in records
    }
    group_sizes = Counter(
        key for node, key in group_keys.items() if summaries[node].paragraphs
    )
    repeated_records = {
        node for node, key in group_keys.items() if group_sizes[key] > 1
    }
    return repeated_records | {
        node for node in outside_content if summaries[node].is_notice
    }


@dataclass(slots=True)
class _SubtreeSummary:
    """Aggregated features of a subtree, including its ``first`` and ``last`` text blocks."""

    first: Node | None
    last: Node | None
    paragraphs: int
    has_title: bool
    has_control: bool
    has_article: bool

    @property
    def holds_story(self) -> bool:
        return self.has_title and self.paragraphs > 0

    @property
    def is_record(self) -> bool:
        is_small = (
            self.first is not self.last and self.paragraphs <= _MAX_RECORD_PARAGRAPHS
        )
        return is_small and (_is_byline(self.first) or _is_link(self.last))

    @property
    def ends(self) -> tuple[str, bool, bool]:
        """A signature of the first and last blocks, shared by records from the same template."""
        return self.first.parent.tag, _is_link(self.first), _is_link(self.last)

    @property
    def is_notice(self) -> bool:
        return self.has_control and self.paragraphs <= 1 and not self.has_article


def _summarize_subtrees(nodes: list[Node]) -> dict[Node, _SubtreeSummary]:
    summaries: dict[Node, _SubtreeSummary] = {}
    for node in reversed(nodes):
        block = node if node.text else None
        is_paragraph = not _is_short(node) and node.parent.tag not in HEADING_TAGS
        flags = node.tag == "h1", node.has_control, _is_in_article(node)
        summary = _SubtreeSummary(block, block, is_paragraph, *flags)
        for child in node.children:
            child_summary = summaries[child]
            summary.first, summary.last = (
                summary.first or child_summary.first,
                child_summary.last or summary.last,
            )
            summary.paragraphs += child_summary.paragraphs
            summary.has_title |= child_summary.has_title
            summary.has_control |= child_summary.has_control
            summary.has_article |= child_summary.has_article
        summaries[node] = summary
    return summaries


def _is_in_article(node: Node) -> bool:
    return (node.article or node).tag == "article"


def _is_short(block: Node) -> bool:
    return len(block.text) - block.link_chars < MIN_PROSE_CHARS


def _is_link(block: Node) -> bool:
    return _is_short(block) and block.link_chars > 0


def _is_byline(block: Node) -> bool:
    """Return whether a block looks like a byline. An unlinked heading is a section title instead."""
    return _is_link(block) or _is_short(block) and block.parent.tag not in HEADING_TAGS
