"""Feature extraction for classifying page nodes as main content or boilerplate."""

import re
from typing import NamedTuple

from shortlist.llm.page_tree import HEADING_TAGS, TEXT_TAG, Node, Page

# Tags and class/id/role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion footer header "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "recommended related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Tags and tokens that indicate article content.
_LANDMARK_TAGS = frozenset({"article", "main"})
_ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
_WRAPPER_TAGS = _LANDMARK_TAGS | frozenset(
    "body center div form section table tbody td tr".split()
)
_BODY_TAGS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())
_PROSE_TAGS = HEADING_TAGS | _BODY_TAGS
_NOTICE_PATTERN = re.compile(
    r"©|cookies|all rights reserved|subscribe|sign up|advertisement|sponsored"
)
_FULL_PARAGRAPH_CHARS = 200


class NodeFeatures(NamedTuple):
    """Node feature vector. Fields through ``trunk`` describe elements, the rest text blocks."""

    element: float = 0
    furniture: float = 0
    landmark: float = 0
    article_name: float = 0
    story: float = 0
    trunk: float = 0
    block: float = 0
    in_furniture: float = 0
    in_landmark: float = 0
    outside_landmarks: float = 0
    outside_story: float = 0
    in_trunk: float = 0
    link_share: float = 0
    length: float = 0
    share_of_page: float = 0
    sentence: float = 0
    prose_tag: float = 0
    headline: float = 0
    repeats_title: float = 0
    notice_wording: float = 0


# Feature weights before training, as log odds of a node being content.
PRIOR_WEIGHTS = NodeFeatures(
    furniture=-6,
    landmark=2,
    article_name=1.5,
    story=2,
    trunk=2,
    block=-1.5,
    in_furniture=-10,
    in_landmark=2.5,
    outside_landmarks=-7,
    outside_story=-5,
    in_trunk=2,
    link_share=-7,
    length=1,
    share_of_page=2,
    sentence=0.5,
    prose_tag=1,
    headline=3,
    repeats_title=2,
    notice_wording=-3,
)


class PageLayout:
    """Structural analysis that locates a page's boilerplate, landmarks and main content.

    ``furniture`` flags boilerplate elements, and ``prose`` counts each subtree's non-link
    characters outside boilerplate. ``trunk`` is the deepest container holding most of the prose,
    and ``story`` is the deepest holding both a headline and a substantial share of the prose.
    With ``bare``, semantic hints are ignored, as if the page were built from plain ``div`` tags.
    """

    def __init__(self, page: Page, bare: bool = False) -> None:
        self.title = page.title
        self.nodes = (
            [_strip_semantic_hints(node) for node in page.nodes] if bare else page.nodes
        )
        self.furniture = self._find_furniture()
        self.in_furniture = self._inherited(self.furniture)
        node_flags = [
            (node, not inside) for node, inside in zip(self.nodes, self.in_furniture)
        ]
        self.prose = self._summed(
            [eligible * _count_non_link_chars(node) for node, eligible in node_flags]
        )

        self.trunk = self._innermost(
            [node.tag in _WRAPPER_TAGS for node in self.nodes], 2 / 3
        )
        self.story = self._find_story()
        self.in_trunk, self.in_story = self._below(self.trunk), self._below(self.story)

        # A landmark that does not overlap the story container is a teaser or a comment.
        story_overlap = self._summed(
            [self.story is None or inside for inside in self.in_story]
        )
        landmarks = [
            node.tag in _LANDMARK_TAGS and eligible and overlap > 0
            for (node, eligible), overlap in zip(node_flags, story_overlap)
        ]
        self.landmark = self._innermost(landmarks, 1 / 2)
        self.in_landmark = self._below(self.landmark)
        self.in_any_landmark = self._inherited(landmarks)

    def evidence(self) -> list[NodeFeatures]:
        """Return the features of every node, in document order."""
        return [
            (
                self._of_block(index, node)
                if node.tag == TEXT_TAG
                else self._of_element(index, node)
            )
            for index, node in enumerate(self.nodes)
        ]

    def marked_blocks(self) -> list[str] | None:
        """Return the prose blocks in the article landmark, or ``None`` if there is no landmark."""
        if self.landmark is None:
            return None
        entries = zip(self.nodes, self.in_landmark, self.prose)
        return [
            node.text
            for node, in_landmark, chars in entries
            if node.text and in_landmark and chars
        ]

    def _of_element(self, index: int, node: Node) -> NodeFeatures:
        return NodeFeatures(
            element=1,
            furniture=self.furniture[index],
            landmark=index == self.landmark,
            article_name=not (
                self.in_furniture[index] or node.names.isdisjoint(_ARTICLE_NAMES)
            ),
            story=index == self.story,
            trunk=index == self.trunk,
        )

    def _of_block(self, index: int, node: Node) -> NodeFeatures:
        text, tag = node.text, self.nodes[node.parent].tag
        is_short = len(text) < _FULL_PARAGRAPH_CHARS
        matches_title = 2 * len(text) >= len(self.title) and text in self.title
        in_article = self.in_story[index] or self.in_landmark[index]
        outside_landmarks = (
            self.landmark is not None and not self.in_any_landmark[index]
        )
        return NodeFeatures(
            block=1,
            in_furniture=self.in_furniture[index],
            in_landmark=self.in_landmark[index],
            outside_landmarks=outside_landmarks and tag != "h1",
            outside_story=self.story is not None and not in_article,
            in_trunk=self.in_trunk[index],
            link_share=(node.link_chars / len(text)) ** 2,
            length=min(1, len(text) / _FULL_PARAGRAPH_CHARS),
            share_of_page=self.prose[index] / max(1, self.prose[0]),
            sentence=text[-1] in ".!?。",
            prose_tag=tag in _PROSE_TAGS,
            headline=tag == "h1",
            repeats_title=tag in HEADING_TAGS and matches_title,
            notice_wording=is_short and bool(_NOTICE_PATTERN.search(text.lower())),
        )

    def _find_furniture(self) -> list[bool]:
        """Flag boilerplate elements by tag or name, except article headers and page wrappers."""
        nodes = self.nodes
        chars = self._summed([_count_non_link_chars(node) for node in nodes])
        headlines = self._summed([node.tag in ("h1", "main") for node in nodes])
        in_landmark = self._inherited([node.tag in _LANDMARK_TAGS for node in nodes])
        flags = []
        for index, node in enumerate(nodes):
            hints = node.names & _BOILERPLATE_NAMES | {node.tag} & _BOILERPLATE_TAGS
            is_article_header = hints == {"header"} and (
                in_landmark[index]
                or not node.names.isdisjoint(_ARTICLE_NAMES - {"main"})
            )
            has_most_text = 2 * chars[index] > chars[0]
            is_wrapper = node.tag in (
                _WRAPPER_TAGS if has_most_text else _LANDMARK_TAGS
            )
            flags.append(
                bool(hints)
                and not (headlines[index] and (is_article_header or is_wrapper))
            )
        return flags

    def _find_story(self) -> int | None:
        """Return the index of the deepest node with a headline and enough other prose, if any.

        The threshold is half of the page's prose, or a fifth for nodes with multiple paragraphs.
        """
        tags = [self.nodes[node.parent].tag * bool(node.text) for node in self.nodes]
        blocks = list(zip(tags, self.prose))
        headline_lengths = self._summed(
            [chars * (tag == "h1") for tag, chars in blocks]
        )
        paragraph_counts = self._summed(
            [chars > 0 and tag in _BODY_TAGS for tag, chars in blocks]
        )
        min_shares = [1 / 5 if count > 1 else 1 / 2 for count in paragraph_counts]
        candidates = [
            headline_chars > 0 and chars - headline_chars >= min_share * self.prose[0]
            for headline_chars, chars, min_share in zip(
                headline_lengths, self.prose, min_shares
            )
        ]
        return self._innermost(candidates, 0)

    def _innermost(self, candidates: list[bool], min_share: float) -> int | None:
        """Find the deepest candidate with at least ``min_share`` of the largest one's prose."""
        indices = [
            index for index, is_candidate in enumerate(candidates) if is_candidate
        ]
        min_chars = min_share * max((self.prose[index] for index in indices), default=0)
        eligible = (index for index in indices if self.prose[index] >= min_chars)
        return max(
            eligible, key=lambda i: (self.nodes[i].depth, self.prose[i]), default=None
        )

    def _summed(self, values: list[int]) -> list[int]:
        """Sum ``values`` over each node's subtree in place and return the list."""
        for index in range(len(values) - 1, 0, -1):
            values[self.nodes[index].parent] += values[index]
        return values

    def _below(self, root: int | None) -> list[bool]:
        return self._inherited([index == root for index in range(len(self.nodes))])

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Return whether each node or any of its ancestors is flagged."""
        inherited = flags[:1]
        for node, flag in zip(self.nodes[1:], flags[1:]):
            inherited.append(flag or inherited[node.parent])
        return inherited


def _count_non_link_chars(node: Node) -> int:
    return len(node.text) - node.link_chars


def _strip_semantic_hints(node: Node) -> Node:
    tag = "div" if node.tag in _BOILERPLATE_TAGS | _LANDMARK_TAGS else node.tag
    return Node(node.parent, node.depth, tag, frozenset(), node.text, node.link_chars)
