"""A lenient HTML parser that converts pages into one flattened DOM forest with per-node features.

Block elements and text runs become nodes. Inline elements do not, unless their tag or attributes indicate their role.
Scripts, styles and comments are dropped.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html import unescape

import numpy as np

# HTML elements grouped by parsing behaviour.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = "script|style|title|textarea|noscript|iframe|template"
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Bit flags for node kinds, where `FURNITURE` marks boilerplate. Higher bits hold hashes of the node's attribute tokens.
(
    TEXT,
    PARAGRAPH,
    HEADING,
    LIST,
    TABLE,
    ARTICLE,
    MAIN,
    HEADER,
    FURNITURE,
    CONTENT_TOKEN,
) = (1 << bit for bit in range(10))
# Set on apparent boilerplate that may just be a layout wrapper around the article, such as a form or "sidebar-right".
AMBIGUOUS = 1 << 10
TITLE = 1 << 11
KIND_BITS, TOKEN_BITS = 12, 12
_KIND_OF_TAG = {
    tag: kind
    for kind, tags in {
        PARAGRAPH: "p pre blockquote",
        HEADING | TITLE: "h1",
        HEADING: "h2 h3 h4 h5 h6",
        LIST: "ul ol li dl dt dd",
        TABLE: "table thead tbody tfoot tr td th",
        ARTICLE: "article",
        MAIN: "main",
        HEADER: "header",
        FURNITURE: "aside audio button canvas dialog footer label menu nav object select svg video",
        FURNITURE | AMBIGUOUS: "form",
    }.items()
    for tag in tags.split()
}
# Tokens in ids, classes and roles that indicate main content, user comments and boilerplate.
CONTENT_TOKENS = tuple("article body content entry main post story text".split())
COMMENT_TOKENS = tuple(
    "comment comments discussion replies reply respond responses".split()
)
BOILERPLATE_TOKENS = COMMENT_TOKENS + tuple(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright foot footer login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related search share side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <({_SKIPPED_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as "has-sidebar" or "comments-open" describe an element's contents or state, not its role.
_MODIFIER = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*|(?<!\S)\w+-(?:open|closed|enabled)(?!\S)"
)
# Container suffixes that follow a keyword without a separator, as in "commentlist".
_CONTAINER = re.compile(r"(?:area|bar|block|box|form|links|list|wrap|wrapper)\Z")
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects integers of thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CACHED_ATTRIBUTES = 200


class DomForest:
    """The nodes of a batch of pages in document order. Node `n`'s subtree is the index range `[n, stops[n])`.

    Each page has a root, which is its own parent. Text runs with the same id in `blocks` form one line.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        parser = _DomParser()
        self.roots = np.array([parser.read(page) for page in pages], np.int64)
        self.texts = parser.texts
        self.stops = np.array(parser.stops, np.int64)
        columns = np.array(parser.numbers, np.int64).reshape(-1, 6).T.copy()
        (
            self.parents,
            self.depths,
            self.kinds,
            self.blocks,
            self.chars,
            self.link_chars,
        ) = columns
        self.pages = np.cumsum(self.depths == 0) - 1

    def is_a(self, kind_mask: int) -> np.ndarray:
        return self.kinds & kind_mask > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.stops] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.stops, values, len(values) + 1)[:-1])

    def over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, values * (self.depths > 0), len(values))

    def page_max(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.roots)[self.pages]


class _DomParser:
    def __init__(self) -> None:
        self.numbers: list[int] = []
        self.stops: list[int] = []
        self.texts: list[str] = []
        self.open: list[tuple[str, int]] = []
        self.open_tags: Counter[str] = Counter()
        self.run: list[str] = []
        self.block = self.run_link_chars = self.link_depth = 0

    def read(self, html: str) -> int:
        """Parse a page, append its nodes and return the index of its root."""
        root = len(self.stops)
        self._open("", 0)
        parts = iter([*_MARKUP.split(html), None, None, None, None])
        for text, _, closing_slash, tag, attributes in zip(*[parts] * 5):
            if text:
                self.run.append(
                    unescape(
                        _DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
                    )
                )
                self.run_link_chars += len(text) if self.link_depth else 0
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._end_run(ends_block=True)
        while self.open:
            self._close()
        return root

    def _start_tag(self, tag: str, attributes: str) -> None:
        # Inside code blocks, span classes such as "comment" are only for syntax highlighting.
        attributes = "" if tag == "span" and self.open_tags["pre"] else attributes
        kind = (
            _cached_element_kind
            if len(attributes) <= _CACHED_ATTRIBUTES
            else _element_kind
        )(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._end_run(ends_block=True)
            while self.open_tags["p"] or self.open[-1][0] in _IMPLICITLY_CLOSED_BY.get(
                tag, ()
            ):
                self._close()
            if tag not in _VOID_TAGS:
                self._open(tag, kind)
        elif tag == "br":
            self._end_run(ends_block=True)
        elif tag not in _VOID_TAGS and not f" {attributes}".endswith(
            ('"/', "'/", " /")
        ):
            if kind & FURNITURE or self.open_tags[tag]:
                self._end_run(ends_block=False)
                self._open(tag, kind)
            if tag == "a":
                self.link_depth = len(self.open)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        if self.open_tags[tag]:
            self._end_run(ends_block=tag in _BLOCK_TAGS)
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_run(ends_block=True)

    def _end_run(self, ends_block: bool) -> None:
        text = "".join(self.run)
        if n_chars := len(text.strip()):
            self._add(TEXT, text, n_chars, min(self.run_link_chars, n_chars))
        if n_chars or ends_block:
            self.run, self.run_link_chars = [], 0
        self.block += ends_block

    def _add(
        self, kind: int, text: str = "", n_chars: int = 0, n_link_chars: int = 0
    ) -> int:
        node = len(self.stops)
        self.numbers += (
            self.open[-1][1] if self.open else node,
            len(self.open),
            kind,
            self.block,
            n_chars,
            n_link_chars,
        )
        self.stops.append(node + 1)
        self.texts.append(text)
        return node

    def _open(self, tag: str, kind: int) -> None:
        self.open.append((tag, self._add(kind)))
        self.open_tags[tag] += 1

    def _close(self) -> str:
        tag, node = self.open.pop()
        self.open_tags[tag] -= 1
        self.stops[node] = len(self.stops)
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        return tag


def _element_kind(tag: str, attributes: str) -> int:
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    # A hyphenated heading id is an anchor slug generated from the heading's text, so ignore it.
    if _KIND_OF_TAG.get(tag, 0) & HEADING and "-" in attrs.get("id", ""):
        del attrs["id"]
    names = " ".join(
        attrs.get(name, "") for name in ("id", "class", "role", "itemprop")
    )
    tokens = set(map(str.lower, _TOKEN.findall(_MODIFIER.sub("", names))))
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    kind = (
        _KIND_OF_TAG.get(tag, 0)
        | HEADER * ("header" in tokens)
        | MAIN * (attrs.get("role") == "main")
    )
    if tag in ("html", "body"):
        return 0
    stems = tokens | {_CONTAINER.sub("", token) for token in tokens}
    if is_hidden or not stems.isdisjoint(COMMENT_TOKENS):
        kind = kind & ~AMBIGUOUS | FURNITURE
    elif not stems.isdisjoint(BOILERPLATE_TOKENS):
        kind |= 0 if kind & FURNITURE else FURNITURE | AMBIGUOUS
    elif not tokens.isdisjoint(CONTENT_TOKENS):
        kind |= CONTENT_TOKEN
    return kind | sum(
        {1 << KIND_BITS + zlib.crc32(token.encode()) % TOKEN_BITS for token in tokens}
    )


_cached_element_kind = lru_cache(maxsize=2**15)(_element_kind)
