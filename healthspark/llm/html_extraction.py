"""Extract the main text of web pages using composite text density.

Implements Sun, Song and Liao ("DOM based content extraction via text density", 2011). Each element
gets a density (characters per tag, penalized for links) and a density sum over its children. The
element with the highest sum is the article's content root. The minimum density on its path to the
body is the threshold for including surrounding elements in the article.

Density cannot distinguish ads or user comments from prose, so elements whose markup identifies them
as boilerplate count as links, as buttons do in the paper. So do comment threads detected by their
structure. Each page is processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import dropwhile, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    parse_page,
)

# Tags, ARIA roles, and class/id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select textarea".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
COMMENT_KEYWORDS = frozenset(
    "comment comments discussion replies reply responses".split()
)
BOILERPLATE_KEYWORDS = COMMENT_KEYWORDS | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "footer form masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords that distinguish an article header from a page header.
ARTICLE_KEYWORDS = frozenset("article content entry post story".split())
# Maximum byline length; longer paragraphs count as prose.
MAX_BYLINE_CHARS = 60
# Density sum multiplier for layout wrappers and isolated paragraphs outside the article.
FRAME_WEIGHT = 1 / 3

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` (the ``main_text`` of ``html``) and ``n_chars`` (its length in code points).

    Null HTML or a page with no main text yields an empty string. Document IDs are not used.
    Pages are never truncated, and empty input returns an empty DataFrame. Other columns are
    preserved unless overwritten by an output column of the same name.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py() or "") for html in html_batch), pa.string()
        )

    extracted_df = pages.withColumn("text", extract(F.make_valid_utf8("html")))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with whitespace collapsed."""
    elements = parse_page(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    _count_chars(elements)
    _mark_boilerplate(elements)
    _mark_comment_threads(elements)
    _compute_densities(elements)
    content_root = next(
        element
        for element in _find_densest_element(elements).path()
        if element.tag in CONTAINER_TAGS
    )
    threshold = min(element.density for element in content_root.path())
    subtrees = _select_article_subtrees(elements, content_root, threshold)
    return "\n".join(
        block for subtree in subtrees for block in _blocks(subtree, threshold) if block
    )


def composite_density(element: Element, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a factor that falls to 0 as link text dominates."""
    chars = element.chars
    link_chars = element.link_chars
    tags = max(element.tags, 1)
    if chars == link_chars:
        return 0.0
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(element.link_tags, 1)
    return chars / tags * math.log(inverse_link_ratio, base)


def _count_chars(elements: list[Element]) -> None:
    for element in reversed(elements):
        element.chars += _count_direct_chars(element)
        if element.parent:
            element.parent.chars += element.chars


def _mark_boilerplate(elements: list[Element]) -> None:
    """Set ``is_furniture`` on boilerplate. Article wrappers are exempt from keyword matching."""
    headline_ancestors = _elements_containing_tags(elements, "h1", "main")
    article_ancestors = _elements_containing_tags(elements, "article")
    in_article = _elements_within_tags(elements, "article", "main")
    in_code = _elements_within_tags(elements, "code", "pre")
    in_main_article: set[Element] = set()
    for element in elements[1:]:
        tag, attributes = element.tag, element.attributes
        if element.parent in in_main_article or (
            tag == "article" and element in headline_ancestors
        ):
            in_main_article.add(element)
        names = f"{tag} {attributes.get('class', '')} {attributes.get('id', '')}"
        tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
        wraps_article = element in headline_ancestors or (
            element in article_ancestors and not tokens & COMMENT_KEYWORDS
        )
        is_wrapper = wraps_article and 2 * element.chars > elements[0].chars
        belongs_to_article = element in in_article or tokens & ARTICLE_KEYWORDS
        has_boilerplate_keyword = tokens & BOILERPLATE_KEYWORDS or (
            "header" in tokens and not belongs_to_article
        )
        # Heading IDs repeat the heading text, and classes in code are for syntax highlighting.
        keywords_apply = not (is_wrapper or tag in HEADING_TAGS or element in in_code)
        element.is_furniture = bool(
            element.parent.is_furniture
            or tag in BOILERPLATE_TAGS
            or (has_boilerplate_keyword and keywords_apply)
            or (
                tag == "article"
                and element.parent in in_main_article
                and element not in headline_ancestors
            )
            or attributes.get("role") in BOILERPLATE_ROLES
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )


def _mark_comment_threads(elements: list[Element]) -> None:
    """Mark unlabeled comments: similar entries with bylines, after and outside the article body."""
    from_headline = dropwhile(
        lambda element: element.tag != "h1" or element.is_furniture, elements
    )
    in_prose_container = _descendants(
        elements, {element.parent for element in elements if _is_prose(element)}
    )
    for element in dropwhile(lambda element: not _is_prose(element), from_headline):
        if element.parent.is_furniture:
            element.is_furniture = True
        elif element not in in_prose_container:
            entries = [child for child in element.children() if _has_byline(child)]
            has_repeated_markup = len(set(map(_tag_and_class, entries))) < len(entries)
            is_mostly_entries = (
                sum(entry.chars for entry in entries)
                >= element.chars - MAX_BYLINE_CHARS
            )
            element.is_furniture |= has_repeated_markup and is_mostly_entries


def _has_byline(element: Element) -> bool:
    """Check for a short leading line that is not a section heading, followed by blocks."""
    text_children = [child for child in element.children() if child.chars]
    return (
        element.tag in ("article", "div", "li")
        and any(child.tag in BLOCK_TAGS for child in text_children[1:])
        and text_children[0].chars <= MAX_BYLINE_CHARS
        and all(
            child.tag not in ("h1", "h2", "h3")
            for child in (*text_children, *text_children[0].children())
        )
    )


def _compute_densities(elements: list[Element]) -> None:
    """Populate the link counts, tag count, density and density sum of every element."""
    links: set[Element] = set()
    for element in elements:
        if (
            element.is_furniture
            or "href" in element.attributes
            or element.parent in links
        ):
            links.add(element)
    for element in reversed(elements):
        if element in links:
            element.link_chars = element.chars
        if parent := element.parent:
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + (element in links)
    page_link_ratio = max(elements[0].link_chars, 1) / max(elements[0].chars, 1)
    for element in elements:
        element.density = composite_density(element, page_link_ratio)
        if element.parent:
            element.parent.density_sum += element.density
        if element.tag in CONTAINER_TAGS and element not in links:
            # Treat a container's direct text as a child paragraph.
            implicit_paragraph = Element(
                "p", {}, element, chars=_count_direct_chars(element)
            )
            element.density_sum += composite_density(
                implicit_paragraph, page_link_ratio
            )


def _find_densest_element(elements: list[Element]) -> Element:
    """Return the element with the highest weighted density sum.

    Article candidates contain both a headline and prose. If any is an ``article`` element, only
    those subtrees are considered. Otherwise, layout wrappers (which contain a candidate and links
    above its headline) and isolated paragraphs are down-weighted.
    """
    paragraph_counts: Counter[Element | None] = Counter()
    for element in reversed(elements):
        paragraph_counts[element] += _is_prose(element)
        paragraph_counts[element.parent] += paragraph_counts[element]
    candidates = {
        element
        for element in _elements_containing_tags(elements, "h1")
        if paragraph_counts[element]
    }
    in_article = _descendants(
        elements, {candidate for candidate in candidates if candidate.tag == "article"}
    )
    before_headline = takewhile(
        lambda element: element.tag != "h1" or element.is_furniture, elements
    )
    link_ancestors = _ancestors(
        element for element in before_headline if "href" in element.attributes
    )
    layout_wrappers = {candidate.parent for candidate in candidates} & link_ancestors
    layout_wrappers -= {element.parent for element in elements if _is_prose(element)}
    in_candidate = _descendants(elements, candidates - layout_wrappers)

    def ranking_key(element: Element) -> tuple[bool, float]:
        is_isolated = (
            candidates and element not in in_candidate and paragraph_counts[element] < 2
        )
        weight = FRAME_WEIGHT if is_isolated or element in layout_wrappers else 1
        return element in in_article, weight * element.density_sum

    return max(reversed(elements), key=ranking_key)


def _select_article_subtrees(
    elements: list[Element], content_root: Element, threshold: float
) -> list[Element]:
    """Expand the content root to the full article and return its subtrees in document order.

    Use the enclosing ``article`` element if there is one. Otherwise, include neighboring elements
    that meet the threshold, up to the ancestor containing the headline, but skip comment threads
    and teaser lists. Directly under the body, where notices and footers also appear, include only
    the headline and elements with the same tag and class as the content root.
    """
    path = content_root.path()
    if article := next((element for element in path if element.tag == "article"), None):
        return [article]
    headline_ancestors = _elements_containing_tags(elements, "h1")
    scope = next(
        (element for element in path if element in headline_ancestors),
        content_root.parent or content_root,
    )
    on_path = set(path)
    subtrees, stack = [], [scope]
    while stack:
        element = stack.pop()
        if element is content_root:
            subtrees.append(element)
        elif element in on_path:
            stack.extend(reversed(element.children()))
        elif element.tag == "h1" or _is_article_continuation(
            element, content_root, threshold, bool(scope.parent)
        ):
            subtrees.append(element)
        elif element in headline_ancestors and not element.link_chars:
            stack.extend(reversed(element.children()))
    return subtrees


def _is_article_continuation(
    element: Element, content_root: Element, threshold: float, is_wrapped: bool
) -> bool:
    """Check whether an element next to the content root belongs to the same article."""
    if element.density < threshold or _tag_and_class(element) == _tag_and_class(
        content_root
    ):
        return element.density >= threshold
    entry_counts = Counter(
        _tag_and_class(child) for child in element.children() if child.tags > 1
    )
    is_thread = any(
        count > 1 and tag in ("div", "li") for (tag, _), count in entry_counts.items()
    )
    return is_wrapped and not is_thread


def _blocks(subtree: Element, threshold: float) -> Iterator[str]:
    """Yield a subtree's text blocks, skipping boilerplate and low-density link lists."""
    fragments: list[str] = []
    stack: list[Element | str | None] = [None, subtree]
    while stack:
        node = stack.pop()
        if node is None:
            yield " ".join("".join(fragments).split())
            fragments.clear()
        elif isinstance(node, str):
            fragments.append(node)
        else:
            is_list = node.tag in CONTAINER_TAGS or node.tag in ("ol", "ul")
            is_mostly_links = node.link_tags > 1 and node.link_chars > 0.8 * node.chars
            is_menu = (
                is_list
                and is_mostly_links
                and max(node.density, node.density_sum) < threshold
            )
            content = [] if node.is_furniture or is_menu else reversed(node.content)
            stack.extend([None, *content, None] if node.tag in BLOCK_TAGS else content)


def _elements_containing_tags(elements: list[Element], *tags: str) -> set[Element]:
    """Return elements with one of the tags outside known boilerplate, and their ancestors."""
    return _ancestors(
        element
        for element in elements
        if element.tag in tags and not element.is_furniture
    )


def _elements_within_tags(elements: list[Element], *tags: str) -> set[Element]:
    """Return elements with one of the tags, and their descendants."""
    return _descendants(
        elements, {element for element in elements if element.tag in tags}
    )


def _ancestors(leaves: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    ancestors: set[Element] = set()
    for element in leaves:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _descendants(elements: list[Element], roots: set[Element]) -> set[Element]:
    """Return the roots and all their descendants."""
    descendants = set(roots)
    for element in elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _is_prose(element: Element) -> bool:
    return (
        element.tag == "p"
        and element.chars > MAX_BYLINE_CHARS
        and not element.is_furniture
    )


def _count_direct_chars(element: Element) -> int:
    return sum(len(node.strip()) for node in element.content if isinstance(node, str))


def _tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")
