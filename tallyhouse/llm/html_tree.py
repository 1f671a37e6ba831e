"""A lenient HTML parser that builds a tree of block-level nodes and flags boilerplate.

Inline markup is discarded, but links are counted. Elements whose tag, role, class, id or microdata
identifies them as non-content are marked as boilerplate (``Node.is_furniture``).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape


def _names(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_ARTICLE_TAGS = _names("article main")

# Element categories, as defined by the HTML standard.
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _names("iframe noembed noframes noscript script style textarea title")
_BLOCK_TAGS = HEADING_TAGS | _names(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul"
)
_FORM_CONTROL_TAGS = _names("button form input select")
_DOCUMENT_TAGS = _names("body head html")
# Maps a start tag to the elements it implicitly closes when they are the innermost open element.
_IMPLIED_END_TAGS = {
    "li": _names("li"),
    "dd": _names("dd dt"),
    "dt": _names("dd dt"),
    "td": _names("td th"),
    "th": _names("td th"),
    "tr": _names("td th tr"),
}

# Tags, ARIA roles, and class or id keywords that usually indicate boilerplate.
_BOILERPLATE_TAGS = _names(
    "aside audio button canvas dialog footer form header menu nav object select svg template video"
)
_BOILERPLATE_ROLES = _names(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _names(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "signup social sponsor sponsored subscribe toolbar widget"
)
# These keywords often have a position prefix or a container suffix, as in "topnavbox".
_BOILERPLATE_NAME = re.compile(
    rf"(?:bottom|left|main|right|side|site|sub|top)?({'|'.join(sorted(_BOILERPLATE_WORDS))})"
    r"(?:area|bar|block|box|links|list|slot|wrap|wrapper)?"
)
# Modifier classes such as "tag-social" describe an element's topic or state, not its purpose.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int() rejects very long digit strings. Truncating to eight significant digits is safe
# because such a value is already outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Node:
    """An element, or a text block if ``tag`` is empty. Counts do not include descendants.

    ``article`` is the innermost element marked as main content, which may be the node itself.
    """

    tag: str
    parent: Node | None
    text: str = ""
    link_chars: int = 0
    links: int = 0
    is_furniture: bool = False
    has_control: bool = False
    article: Node | None = None
    children: list[Node] = field(default_factory=list)


def parse_nodes(html: str) -> list[Node]:
    """Parse a page and return its nodes in document order, starting with the body."""
    builder = _TreeBuilder()
    position = 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        elif tag and tag not in _DOCUMENT_TAGS:
            builder.open(tag, markup["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", None)]
        self._current = self.nodes[0]
        # Open elements as (tag, hides_content) pairs.
        self._stack: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._hiding = 0
        self._pieces: list[str] = []
        self._link_chars = self._links = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._hiding:
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._attach(Node("", self._current, text, self._link_chars, self._links))
        self._pieces, self._link_chars, self._links = [], 0, 0

    def open(self, tag: str, attribute_text: str) -> None:
        self._current.has_control |= tag in _FORM_CONTROL_TAGS
        if tag in _VOID_TAGS:
            if tag in _BLOCK_TAGS:
                self.end_block()
            return
        attributes = _parse_attributes(attribute_text)
        # Inside code, classes such as "comment" are syntax highlighting, not boilerplate.
        is_highlighted = tag == "span" and (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        in_article = bool(self._current.article)
        is_boilerplate = not is_highlighted and _is_boilerplate(
            tag, attributes, in_article
        )
        hides_content = _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(self._current.tag)
            self._current = self._attach(
                Node(tag, self._current, is_furniture=is_boilerplate)
            )
            if {tag, attributes.get("role")} & _ARTICLE_TAGS:
                self._current.article = self._current
        elif attribute_text.endswith("/") and tag != "a":
            return
        else:
            hides_content |= is_boilerplate
            if tag == "a":
                self.close(tag)
                self._links += 1
        self._stack.append((tag, hides_content))
        self._open_tags[tag] += 1
        self._hiding += hides_content

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag and any elements still open inside it."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag, hides_content = self._stack.pop()
            self._open_tags[closed_tag] -= 1
            self._hiding -= hides_content
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                self._current = self._current.parent
            if closed_tag == tag:
                break

    def _attach(self, node: Node) -> Node:
        node.article = node.parent.article
        node.parent.children.append(node)
        self.nodes.append(node)
        return node


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    # Ignore a heading's id, which is an anchor generated from the heading text.
    attribute_names = (
        ("class", "itemprop") if tag in HEADING_TAGS else ("class", "itemprop", "id")
    )
    signals = {tag} & _BOILERPLATE_TAGS | {attributes.get("role")} & _BOILERPLATE_ROLES
    signals.update(
        *(
            _find_boilerplate_words(attributes[name])
            for name in attribute_names
            if name in attributes
        )
    )
    if in_article or tag in HEADING_TAGS:
        signals.discard(
            "header"
        )  # Here the element is, or contains, an article heading.
    return bool(signals)


def _find_boilerplate_words(attribute_value: str) -> set[str]:
    words = map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attribute_value)))
    return {match[1] for match in map(_BOILERPLATE_NAME.fullmatch, words) if match}
