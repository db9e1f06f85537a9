"""A lenient HTML tree parser built on the standard library's HTML tokenizer."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure "
        "footer header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead "
        "tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
# Maps a start tag to (open tags it implicitly closes, tags that bound the search scope).
_AUTO_CLOSE_RULES = {
    "a": (("a",), ("td",)),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# These are not valid code points, and the longest exceed Python's integer parsing limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element and its content. The metrics are populated by ``html_extraction``."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    content: "list[Element | str]" = field(default_factory=list)
    is_furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def children(self) -> "list[Element]":
        return [node for node in self.content if not isinstance(node, str)]

    def path(self) -> "list[Element]":
        """Return this element and its ancestors, up to the body."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


def parse_page(html: str) -> list[Element]:
    """Return the body and its descendants in document order, with character references decoded.

    Scripts, styles and other content that is never rendered as text are omitted. Missing end tags
    are inferred and unmatched ones are ignored.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._open = self.elements.copy()
        # Index the depths of open elements by tag to avoid scanning the whole stack.
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._block_depths = [0]
        self._unseen_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if not self._unseen_depth:
            if tag in BLOCK_TAGS and tag != "br":
                self._close_from(self._innermost(["p"]))
            if tag in _AUTO_CLOSE_RULES:
                close_depth, scope_depth = map(self._innermost, _AUTO_CLOSE_RULES[tag])
                self._close_from(close_depth if close_depth > scope_depth else 0)
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self._open[-1]
        )
        depth = len(self._open)
        if tag in _NON_TEXT_TAGS and not self._unseen_depth:
            self._unseen_depth = depth
        if not self._unseen_depth:
            self._open[-1].content.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._depths[tag].append(depth)
            if tag in BLOCK_TAGS:
                self._block_depths.append(depth)

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        if (
            tag in BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or tag == "a"
            or depth > self._block_depths[-1]
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._open[-1].content.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...]>`` as browsers do; the inherited method rejects unknown sections."""
        return self.parse_bogus_comment(i, report)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of the tags, or 0 if none."""
        return max(self._depths[tag][-1] for tag in tags)

    def _close_from(self, depth: int) -> None:
        """Close the element at ``depth`` and its descendants. The body (depth 0) stays open."""
        while 0 < depth < len(self._open):
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._block_depths.pop()
        if self._unseen_depth >= len(self._open):
            self._unseen_depth = 0
