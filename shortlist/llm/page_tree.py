"""Parse HTML into a tree of block elements with visible text blocks as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Any, NamedTuple

TEXT_TAG = "#text"

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Optional end tags: start tag -> (tags it implicitly closes, intervening tags that prevent this).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)[-_]\S+|\b(?:has|with|without|no)[-_]\S+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TAG_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element or text block. ``names`` holds an element's class, id and role tokens."""

    parent: int
    depth: int
    tag: str
    names: frozenset[str] = frozenset()
    text: str = ""
    link_chars: int = 0


class Page(NamedTuple):
    """A page's title and nodes in document order. The first node is the root, with parent -1."""

    title: str
    nodes: list[Node]


def parse_page(html: str) -> Page:
    """Parse ``html`` into a page tree, tolerating malformed markup.

    Within a text block, character references are decoded and whitespace, including ``<br>``,
    collapses to one space. Scripts, styles, form controls, comments and hidden elements are skipped.
    """
    unfinished_tag = _TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    trimmed_html = html[: unfinished_tag.start()] if unfinished_tag else html
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_CHARREF_PATTERN.sub("\ufffd", trimmed_html.removeprefix("\ufeff"))
    )
    builder.close()
    return Page(" ".join(builder.title.split()), builder.nodes)


class _OpenElement(NamedTuple):
    """A parser stack entry: an open element, its nearest block and its hidden and link state."""

    tag: str
    block_tag: str
    node: int
    hidden: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.nodes = [Node(-1, 0, "body")]
        self._open = [_OpenElement("body", "body", 0, False, False)]
        self._levels_of: defaultdict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            self._close_from(self._innermost("title"))
            return
        self._close_implied(tag)
        _, block_tag, node, hidden, in_link = self._open[-1]
        if tag in _BLOCK_TAGS and not hidden:
            self._end_run()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        hidden = hidden or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        in_link = in_link or (tag == "a" and "href" in attributes)
        if tag in _BLOCK_TAGS and not hidden:
            role = attributes.get("role")
            node = self._add_node(
                role if role in _BLOCK_TAGS else tag,
                names=_extract_name_tokens(attributes),
            )
        if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS:
            block_tag = tag
        self._levels_of[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, block_tag, node, hidden, in_link))

    def handle_endtag(self, tag: str) -> None:
        self._close_from(self._innermost("title" if tag in _DOCUMENT_TAGS else tag))

    def handle_data(self, data: str) -> None:
        tag, _, _, hidden, in_link = self._open[-1]
        if not hidden:
            self._run.append(data)
            self._link_chars += in_link * len(data.strip())
        elif tag == "title" and not self.title:
            self.title = data

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Treat an unclosed comment as extending to the end of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_run()

    def _innermost(self, tag: str) -> int:
        """Return the stack level of the innermost open ``tag``, or 0 if there is none."""
        levels = self._levels_of.get(tag)
        return levels[-1] if levels else 0

    def _close_implied(self, tag: str) -> None:
        """Close any elements whose end tag is implied by opening ``tag``."""
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            level = max(map(self._innermost, tags_to_close))
            if all(self._innermost(scope_tag) < level for scope_tag in scope_tags):
                self._close_from(level)
        block_tag = self._open[-1].block_tag
        ends_heading = block_tag in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS)
        if ends_heading or (block_tag == "p" and tag in _BLOCK_TAGS):
            self._close_from(self._innermost(block_tag))

    def _close_from(self, level: int) -> None:
        if level and self._open[level - 1].node != self._open[-1].node:
            self._end_run()
        while 0 < level < len(self._open):
            self._levels_of[self._open.pop().tag].pop()

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self._add_node(
                TEXT_TAG, text=text, link_chars=min(self._link_chars, len(text))
            )
        self._run, self._link_chars = [], 0

    def _add_node(self, tag: str, **fields: Any) -> int:
        parent = self._open[-1].node
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, tag, **fields))
        return len(self.nodes) - 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    raw_names = " ".join(
        attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes
    )
    return frozenset(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_QUALIFIER_PATTERN.sub("", raw_names)),
        )
    )
