"""Parse HTML into a tree of block and text nodes, and extract features for each node."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

TEXT_NODE_TAG = "#text"

_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul".split()
)
_LINE_TAGS = _HEADING_TAGS | {"li", "p", "pre"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose contents are not rendered as text. In raw text elements, only the end tag is parsed as markup.
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Matches a comment, declaration or tag without backtracking, so even malformed markup takes linear time.
_MARKUP = re.compile(
    r"""<(?:!(?=--).*?(?:-->|\Z)|[!?][^>]*+>?|(/?[a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL,
)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,}")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Common keywords in class, id and role attributes, grouped by the region type they suggest.
HINT_WORDS = {
    "content": "article body content entry main post prose story text".split(),
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toolbar topbar".split(),
    "header": "header hdr logo masthead".split(),
    "footer": "colophon contentinfo copyright foot footer ftr legal".split(),
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup".split(),
    "advert": "ad ads adv advert advertisement advertising adverts banner promo sponsor sponsored".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "social": "share sharing social tags".split(),
    "comments": "comment comments discussion feedback reactions replies reply respond responses".split(),
}
_HINT_BY_WORD = {word: hint for hint, words in HINT_WORDS.items() for word in words}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")

# Classes such as "has-sidebar" describe an element's state rather than its role.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_BOILERPLATE_TAGS = frozenset(("aside", "dialog", "footer", "form", "header", "nav"))
_RATIO_BUCKETS = (0.01, 0.1, 0.3, 0.6, 0.9, 0.999)


@dataclass(slots=True)
class Node:
    """A block element, or a text node tagged `TEXT_NODE_TAG`. Sizes count non-whitespace characters."""

    parent: int
    depth: int
    tag: str
    hints: frozenset[str] = frozenset()
    text: str = ""
    size: int = 0
    link_size: int = 0


def _iter_tags(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield `(preceding_text, name, attributes)` for each tag. End tag names start with a slash."""
    position = 0
    while markup := _MARKUP.search(html, position):
        text = html[position : markup.start()]
        position = markup.end()
        name, attributes = markup.groups("")
        name = name.lower()
        if name in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            name, position = (
                "",
                _RAW_TEXT_END_PATTERNS[name].search(html, position).end(),
            )
        yield text, name, attributes
    yield html[position:], "", ""


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }


def _extract_hints(raw_attrs: str) -> frozenset[str]:
    names = _STATE_CLASS.sub(
        "",
        " ".join(filter(None, map(_parse_attributes(raw_attrs).get, _HINT_ATTRIBUTES))),
    )
    hints = frozenset(
        filter(
            None,
            (_HINT_BY_WORD.get(word.lower()) for word in _NAME_WORD.findall(names)),
        )
    )
    # Other hints take precedence over "content": "comment-body" is a comment, not the article body.
    return hints - {"content"} or hints


def _is_hidden(raw_attrs: str) -> bool:
    raw_attrs = raw_attrs.lower()
    attributes = (
        _parse_attributes(raw_attrs)
        if "hidden" in raw_attrs or "none" in raw_attrs
        else {}
    )
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )


class _TreeBuilder:
    """Collects nodes in document order, handling unclosed elements much as a browser does."""

    def __init__(self):
        self.nodes = [Node(-1, 0, "body")]
        # Stack of open elements: (tag, index of the node that receives text, whether that text is visible).
        self._open: list[tuple[str, int, bool]] = [("body", 0, True)]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._run: list[str] = []
        self._link_size = 0
        self._in_link = False

    def end_run(self) -> None:
        if self._run and (words := "".join(self._run).split()):
            text, parent = " ".join(words), self._open[-1][1]
            size = len(text) - len(words) + 1
            depth = self.nodes[parent].depth + 1
            self.nodes.append(
                Node(
                    parent,
                    depth,
                    TEXT_NODE_TAG,
                    text=text,
                    size=size,
                    link_size=self._link_size,
                )
            )
        self._run, self._link_size = [], 0

    def _close_innermost(self) -> str:
        tag, _, is_visible = self._open[-1]
        if is_visible:
            self.end_run()
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag in _IGNORED_TAGS
            and attributes.endswith("/")
        ):
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        is_block = tag in _BLOCK_TAGS
        while is_block and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_innermost()
        _, node_index, is_visible = self._open[-1]
        is_visible = (
            is_visible
            and tag not in _IGNORED_TAGS
            and not (attributes and _is_hidden(attributes))
        )
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if is_visible:
            # Treat an inline element between blocks as a region if it has a boilerplate hint.
            is_standalone = (
                is_block
                or self._open[-1][0] not in _LINE_TAGS
                and not any(map(str.strip, self._run[-3:]))
            )
            hints = (
                _extract_hints(attributes)
                if attributes and is_standalone
                else frozenset()
            )
            if not is_block and hints <= {"content"}:
                return
            self.end_run()
            self.nodes.append(
                Node(
                    node_index,
                    self.nodes[node_index].depth + 1,
                    tag if is_block else "div",
                    hints,
                )
            )
            node_index = len(self.nodes) - 1
        self._open.append((tag, node_index, is_visible))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self.add_text(" ")

    def add_text(self, text: str) -> None:
        if self._open[-1][2]:
            self._run.append(text)
            self._link_size += len("".join(text.split())) if self._in_link else 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, so parents precede their children. Node 0 is the body."""
    builder = _TreeBuilder()
    for text, tag, attributes in _iter_tags(html.removeprefix("\ufeff")):
        if text:
            builder.add_text(
                unescape(_OVERSIZED_CHAR_REF.sub("&#0", text)) if "&" in text else text
            )
        if tag.startswith("/"):
            builder.end(tag[1:])
        elif tag:
            builder.start(tag, attributes)
    builder.end_run()
    nodes = builder.nodes
    for node in nodes[:0:-1]:
        nodes[node.parent].size += node.size
        nodes[node.parent].link_size += node.link_size
    return nodes


def _above(nodes: list[Node], indices: set[int]) -> set[int]:
    """Return the indices of all ancestors of the given nodes."""
    ancestors = set()
    for index in indices:
        while (index := nodes[index].parent) >= 0 and index not in ancestors:
            ancestors.add(index)
    return ancestors


def _collect_subtrees(nodes: list[Node], roots: set[int]) -> set[int]:
    """Return the indices of `roots` and all their descendants."""
    subtree_indices = set(roots)
    for index, node in enumerate(nodes):
        if node.parent in subtree_indices:
            subtree_indices.add(index)
    return subtree_indices


def _group_by_landmark(nodes: list[Node]) -> dict[str, set[int]]:
    """Group nodes by position relative to the title, semantic articles and the block with the most direct text."""
    title_ancestors = _above(
        nodes, {i for i, node in enumerate(nodes) if node.tag == "h1"}
    )
    boilerplate = {
        i
        for i, node in enumerate(nodes)
        if node.tag in _BOILERPLATE_TAGS or not node.hints <= {"content"}
    }
    candidates = set(range(len(nodes))) - _collect_subtrees(
        nodes, boilerplate - title_ancestors
    )
    semantic_groups = (
        {i for i in candidates if nodes[i].tag == tag} for tag in ("article", "main")
    )
    articles = next(filter(None, semantic_groups), set())
    article_ancestors = _above(nodes, articles)
    article_subtrees = _collect_subtrees(nodes, articles)

    sizes: Counter[int] = Counter()
    for node in (nodes[i] for i in sorted(candidates) if nodes[i].tag == TEXT_NODE_TAG):
        block = nodes[node.parent]
        sizes[
            block.parent if block.size == node.size and node.parent else node.parent
        ] += (node.size - node.link_size)
    largest_block = {i for i, size in sizes.most_common(1) if size}
    return {
        "above title": title_ancestors,
        "aside, above title": boilerplate & title_ancestors,
        "article": articles,
        "above article": article_ancestors,
        "in article": article_subtrees,
        "beside article": (
            set(range(len(nodes))) - article_ancestors - article_subtrees
            if articles
            else set()
        ),
        "fullest": largest_block,
        "above fullest": _above(nodes, largest_block),
    }


def node_features(nodes: list[Node]) -> list[list[str]]:
    """Return the feature names for each node. All features are language-independent."""
    non_link_size = max(1, nodes[0].size - nodes[0].link_size)
    features = []
    for node in nodes:
        kind = (
            "text"
            if node.tag == TEXT_NODE_TAG
            else "line" if node.tag in _LINE_TAGS else "box"
        )
        features.append(
            [
                (
                    f"text in {nodes[node.parent].tag}"
                    if node.tag == TEXT_NODE_TAG
                    else node.tag
                ),
                f"{kind} size {min(node.size.bit_length() + 1, 12) // 2}",
                f"{kind} links {3 * node.link_size // max(node.size, 1)}",
                f"{kind} share {bisect(_RATIO_BUCKETS, (node.size - node.link_size) / non_link_size)}",
                *(f"hint {hint}" for hint in sorted(node.hints)),
            ]
        )
    for name, indices in _group_by_landmark(nodes).items():
        for index in indices:
            features[index].append(f"lies {name}")
    return features
