"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (2011). A node's
density is its characters per tag, penalized for links. The subtree with the highest sum of child
densities is the core of the article. The minimum density on the path from the core to the body is
the threshold that other subtrees must reach to also count as content. Boilerplate is removed first,
whether it is labeled in the markup or detected by its structure (``html_boxes``).
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.html_boxes import MIN_PROSE_CHARS, find_boilerplate_boxes
from tallyhouse.llm.html_tree import HEADING_TAGS, Node, parse_nodes
from tallyhouse.llm.workers import make_text_udf

# Tags that mark up running text rather than page regions.
_TEXT_TAGS = HEADING_TAGS | {
    "",
    "blockquote",
    "dd",
    "dl",
    "dt",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}
# Menus can lower the body's density, and therefore the threshold, until any unrelated line passes.
# Additional content subtrees must therefore also reach this fraction of the core's density sum.
_MIN_CONTENT_SHARE = 0.25
# Common comment section headings in English, German, French and Spanish, with an optional count.
_COMMENTS_TITLE = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|(?:leser)?kommentare?|commentaires?|comentarios?)"
    r"(?: \(\d+\))?:?|\d+ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame, *, html_column: str = "html") -> DataFrame:
    """Add each full page's main ``text`` and its length in code points, ``n_chars``.

    Null pages, empty pages and pages without an article yield an empty string. Malformed HTML is
    parsed on a best-effort basis at any nesting depth. Rows are processed independently without a
    shuffle, so duplicates are preserved and other columns do not affect the result. Existing
    ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract_batch(batch: pa.Array) -> list[str]:
        return [
            extract_page_text(str(page, "utf-8", "replace"))
            for page in RaggedArray.of_texts(batch)
        ]

    extract_udf = make_text_udf(pages.sparkSession, extract_batch, "string")
    extracted = pages.withColumn("text", extract_udf(col(html_column).cast("string")))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed."""
    nodes = parse_nodes(html)
    _mark_comment_sections(nodes)
    nodes = _remove_non_article_text(_remove_boilerplate(nodes))
    if boxes := find_boilerplate_boxes(nodes):
        nodes = _prune_nodes(nodes, lambda node: node in boxes)
    scores = _score(nodes)
    content_nodes = _find_content_roots(nodes, scores)
    for node in nodes:
        if node.parent in content_nodes and not scores[node].is_link_list:
            content_nodes.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in content_nodes)


@dataclass(slots=True)
class _DensityScore:
    """Aggregate statistics for a subtree. ``core`` is its node with the highest density sum."""

    chars: int
    link_chars: int
    tags: int
    links: int
    core: Node
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def is_link_list(self) -> bool:
        return self.links > 1 and self.link_chars > 0.8 * self.chars

    def composite_density(self, page_link_share: float) -> float:
        """Compute the paper's composite text density, clamping denominators to at least 1."""
        if not self.chars:
            return 0.0
        chars, tags = self.chars, max(self.tags, 1)
        link_weight = chars / max(chars - self.link_chars, 1) * self.link_chars
        log_base = math.log(link_weight + page_link_share * chars + math.e)
        inverse_link_ratio = chars / max(self.link_chars, 1) * tags / max(self.links, 1)
        return chars / tags * math.log(inverse_link_ratio, log_base)


def _mark_comment_sections(nodes: list[Node]) -> None:
    """Mark regions outside an ``article`` as boilerplate if they start with a comments heading."""
    for node in nodes:
        heading = node.parent
        if not node.text or heading.tag not in HEADING_TAGS or heading.tag == "h1":
            continue
        if (
            _COMMENTS_TITLE.fullmatch(node.text)
            and (node.article or node).tag != "article"
        ):
            while heading.parent.parent and len(heading.parent.children) == 1:
                heading = heading.parent
            heading.parent.is_furniture |= heading.parent.children[0] is heading


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Remove nodes marked as boilerplate, except layout wrappers around the article.

    A wrapper contains either the page's ``main`` element, or an ``h1`` and most of the page's text.
    """
    non_link_chars = {node: len(node.text) - node.link_chars for node in nodes}
    nodes_with_main = {node for node in nodes if node.tag == "main"}
    nodes_with_h1 = {node for node in nodes if node.tag == "h1"}
    for node in reversed(nodes[1:]):
        non_link_chars[node.parent] += non_link_chars[node]
        for containers in (nodes_with_main, nodes_with_h1):
            if node in containers:
                containers.add(node.parent)

    def is_wrapper(node: Node) -> bool:
        has_title = node in nodes_with_h1 and node.tag != "header"
        return (
            node in nodes_with_main
            or has_title
            and 2 * non_link_chars[node] > non_link_chars[nodes[0]]
        )

    return _prune_nodes(nodes, lambda node: node.is_furniture and not is_wrapper(node))


def _remove_non_article_text(nodes: list[Node]) -> list[Node]:
    """If any article element contains an ``h1``, remove the text outside such articles."""
    article_nodes = {
        node.article for node in nodes if node.tag == "h1" and node.article
    }
    for node in nodes:
        if node.parent in article_nodes:
            article_nodes.add(node)
    return (
        _prune_nodes(nodes, lambda node: not node.tag and node not in article_nodes)
        if article_nodes
        else nodes
    )


def _prune_nodes(
    nodes: list[Node], should_remove: Callable[[Node], bool]
) -> list[Node]:
    retained = {nodes[0]: None}
    for node in nodes[1:]:
        if node.parent in retained and not should_remove(node):
            retained[node] = None
    for node in retained:
        node.children = [child for child in node.children if child in retained]
    return list(retained)


def _score(nodes: list[Node]) -> dict[Node, _DensityScore]:
    scores: dict[Node, _DensityScore] = {}
    page_chars = max(sum(len(node.text) for node in nodes), 1)
    page_link_share = max(sum(node.link_chars for node in nodes), 1) / page_chars
    for node in reversed(nodes):
        score = scores[node] = _DensityScore(
            len(node.text), node.link_chars, node.links, node.links, node
        )
        for child in node.children:
            child_score = scores[child]
            score.chars += child_score.chars
            score.link_chars += child_score.link_chars
            score.tags += child_score.tags + bool(child.tag)
            score.links += child_score.links
            score.density_sum += child_score.density
        score.density = score.composite_density(page_link_share)
        core_candidates = [*(scores[child].core for child in node.children), node]
        score.core = max(core_candidates, key=lambda core: scores[core].density_sum)
    return scores


def _find_content_roots(
    nodes: list[Node], scores: dict[Node, _DensityScore]
) -> set[Node]:
    """Return the roots of the subtrees that make up the article."""
    body = nodes[0]
    if scores[body].chars == scores[body].link_chars:
        return set()

    path = list(_iter_path_to_root(_find_enclosing_region(scores[body].core, body)))
    threshold = min(scores[node].density for node in path)
    min_density_sum = _MIN_CONTENT_SHARE * scores[scores[body].core].density_sum
    outermost_by_core: dict[Node, Node] = {}
    stack = [body]
    while stack:
        node = stack.pop()
        outermost_by_core.setdefault(scores[node].core, node)
        for child in node.children:
            score = scores[child]
            if (
                score.density >= threshold
                and scores[score.core].density_sum >= min_density_sum
            ):
                stack.append(child)
    roots = {
        _find_enclosing_region(core, outermost)
        for core, outermost in outermost_by_core.items()
    }
    # Headings are too short to pass the threshold, so add those of the core's nearest ancestors.
    ancestors = [] if path[0].article else path[1:]
    roots.update(
        child for node in ancestors[:2] for child in node.children if child.tag == "h1"
    )
    return roots | {node for node in ancestors[:-1] if _is_article_start(node, scores)}


def _is_article_start(node: Node, scores: dict[Node, _DensityScore]) -> bool:
    """Check for ``h1`` and lead paragraph children, which imply a nested core is only a section."""
    paragraph_scores = (scores[child] for child in node.children if child.tag == "p")
    has_lead = any(
        score.chars - score.link_chars >= MIN_PROSE_CHARS for score in paragraph_scores
    )
    return has_lead and any(child.tag == "h1" for child in node.children)


def _find_enclosing_region(node: Node, boundary: Node) -> Node:
    """Return the node's article, or else the nearest enclosing non-text element up to ``boundary``."""
    regions = (
        ancestor
        for ancestor in _iter_path_to_root(node)
        if ancestor is boundary or ancestor.tag not in _TEXT_TAGS
    )
    return node.article or next(regions)


def _iter_path_to_root(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
