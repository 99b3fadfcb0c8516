"""Main content extraction from web pages using composite text density.

Article content has many characters per tag and little link text; boilerplate has the opposite.
Each element is scored with its own density and the sum of its children's densities. The element with
the highest sum contains the article, and the minimum density on its path to the body is the
threshold that other elements must meet to be included (Sun, Song and Liao,
"DOM Based Content Extraction via Text Density", 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from macropanel.llm.batches import text_or_empty, with_batch_columns
from macropanel.llm.html_furniture import strip_boilerplate, is_main_content, is_title
from macropanel.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    parse_body,
    extract_text_blocks,
)

# Minimum density sum, as a fraction of the highest, for a container to qualify as article content.
SUBSTANTIAL_SHARE = 0.2

_PARAGRAPH_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LISTING_TAGS = BLOCK_TAGS - _PARAGRAPH_TAGS - {"article"}


@dataclass(slots=True)
class Density:
    """Subtree statistics for an element. `own` is its composite density, and `children` the sum of its children's."""

    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    links: int = 0
    own: float = 0.0
    children: float = 0.0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from the `html` column into `text`, one line per block.

    The text is empty if the page is null or has no article. Rows are processed independently and
    other columns are preserved. Malformed HTML is parsed on a best-effort basis, and density ties
    go to the outer or earlier container.
    """
    return with_batch_columns(
        pages,
        lambda html: [[extract_page_text(page) for page in html.to_pylist()]],
        "text string",
        [text_or_empty("html")],
    )


def extract_page_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    body = parse_body(html)
    strip_boilerplate(body)
    densities = measure(body)
    container = _find_densest_container(densities)
    path = list(container.path())
    threshold = min(densities[element].own for element in path)
    for element in densities.keys() - path[1:]:
        density = densities[element]
        is_link_list = (
            element.tag in _LISTING_TAGS
            and 2 * density.link_characters > density.characters
        )
        if is_link_list and (element is container or density.own <= threshold):
            element.children.clear()
    articles = [element for element in path if element.tag == "article"]
    outer_titles = [
        child
        for outer in reversed(articles[1:])
        for child in outer.elements()
        if is_title(child)
    ]
    content = (
        [*outer_titles, articles[0]]
        if articles
        else _expand_main_content(container, threshold, densities)
    )
    return "\n".join(extract_text_blocks(content))


def measure(body: Element) -> dict[Element, Density]:
    """Compute density statistics for every element, returned in breadth-first order."""
    densities = {element: Density() for element in body.subtree()}
    direct_chars = {}
    for element, density in reversed(densities.items()):
        direct_chars[element] = sum(
            len(child.strip()) for child in element.children if isinstance(child, str)
        )
        density.characters += direct_chars[element]
        is_link = element.tag == "a" and "href" in element.attributes
        if is_link:
            density.link_characters = density.characters
        if element.parent:
            parent_density = densities[element.parent]
            parent_density.characters += density.characters
            parent_density.link_characters += density.link_characters
            parent_density.tags += density.tags + 1
            parent_density.links += density.links + is_link

    page_density = densities[body]
    link_ratio = page_density.link_characters / max(page_density.characters, 1)
    for element, density in densities.items():
        density.own = _composite_density(density, link_ratio)
        # Count an element's direct text as one extra child, as if it were a paragraph.
        density.children += _composite_density(
            Density(direct_chars[element]), link_ratio
        )
        if element.parent:
            densities[element.parent].children += density.own
    return densities


def _composite_density(counts: Density, page_link_ratio: float) -> float:
    """Compute characters per tag, weighted by the inverse frequency of link text and link tags."""
    if not counts.characters:
        return 0.0
    chars = counts.characters
    link_chars = counts.link_characters
    tags = max(counts.tags, 1)
    inverse_link_freq = chars / max(link_chars, 1) * tags / max(counts.links, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    # Clamp the base: on a page without links it would be 1, for which the logarithm is undefined.
    return chars / tags * math.log(inverse_link_freq, max(base, 2))


def _find_densest_container(densities: dict[Element, Density]) -> Element:
    """Find the container with the highest density sum, preferring those in the main content and under a title.

    Without this preference, a long thread of unmarked comments would outscore a short article.
    """
    containers = [element for element in densities if element.tag in _CONTAINER_TAGS]
    min_density_sum = SUBSTANTIAL_SHARE * max(
        densities[element].children for element in containers
    )
    candidates = [
        node
        for node in containers
        if node.tag == "article" or densities[node].children >= min_density_sum
    ]
    in_main = set()
    under_title = {
        element for element in candidates if any(map(is_title, element.elements()))
    }
    for element in (
        element for element, density in densities.items() if density.characters
    ):
        if element.parent in in_main or is_main_content(element):
            in_main.add(element)
        if element.parent in under_title:
            under_title.add(element)
    return max(
        containers,
        key=lambda node: (
            node in in_main,
            node in under_title,
            densities[node].children,
        ),
    )


def _expand_main_content(
    container: Element, threshold: float, densities: dict[Element, Density]
) -> list[Element]:
    """Return the container, its title and qualifying siblings along its ancestor path, in document order.

    A sibling qualifies if it meets the density threshold and is either a paragraph or heading, or has
    a high enough density sum and the same tag and class as the element on the path.
    """
    before, after = [], []
    min_density_sum = SUBSTANTIAL_SHARE * densities[container].children
    for node in (element for element in container.path() if element.parent):
        siblings = node.parent.elements()
        index = siblings.index(node)
        for selected, candidates in (
            (before, reversed(siblings[:index])),
            (after, siblings[index + 1 :]),
        ):
            for sibling in candidates:
                density = densities[sibling]
                is_similar = sibling.tag == node.tag and sibling.attributes.get(
                    "class"
                ) == node.attributes.get("class")
                is_text = sibling.tag in _PARAGRAPH_TAGS and node.parent.tag != "body"
                is_content = density.own >= threshold and (
                    is_text or (is_similar and density.children >= min_density_sum)
                )
                if is_content or (selected is before and is_title(sibling)):
                    selected.append(sibling)
    return [*reversed(before), container, *after]
