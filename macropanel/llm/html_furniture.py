"""HTML boilerplate removal based on tags and attributes that mark non-article content."""

from __future__ import annotations

import re

from macropanel.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element

# Elements whose content is not rendered as body text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Tags, ARIA roles, and class, id or itemprop keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "widget".split()
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:category|has|no|tag|with|without)[-_]|comments[-_](?:closed|open)$"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def strip_boilerplate(body: Element) -> None:
    """Remove the children of scripts, menus, sidebars, ads, comments and other boilerplate, in place.

    Layouts often wrap the whole article in a form or in an element named after the adjacent sidebar.
    These wrappers are preserved, as are article headers, which contain the title.
    """
    elements = body.subtree()
    for element in elements:
        if element.tag in NON_CONTENT_TAGS or (
            element.attributes and _is_hidden(element)
        ):
            element.children.clear()

    markers_by_element = _collect_boilerplate_markers(elements)
    wrappers = _find_content_wrappers(elements, markers_by_element)
    in_article = set()
    for element in elements:
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        markers = markers_by_element.get(element)
        is_article_header = markers == {"header"} and (
            element in in_article or is_title(element)
        )
        if markers and not is_article_header and element not in wrappers:
            element.children.clear()


def is_main_content(element: Element) -> bool:
    """Return whether the element's tag or ARIA role marks it as the main content."""
    return element.tag == "main" or element.attributes.get("role") == "main"


def is_title(element: Element) -> bool:
    """Return whether the element is an `h1` or wraps only an `h1`, excluding site headers and linked headings."""
    children = element.elements()
    if element.tag == "h1":
        return not any(child.tag == "a" for child in children)
    is_nested = element.parent is not None and element.parent.tag != "body"
    return (
        is_nested
        and len(children) == 1
        and children[0].tag == "h1"
        and is_title(children[0])
    )


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or has_hidden_style
    )


def _collect_boilerplate_markers(elements: list[Element]) -> dict[Element, set[str]]:
    """Map elements to their boilerplate markers, omitting elements that have none.

    Classes inside code blocks are ignored because they only control syntax highlighting. An article nested
    in one with its own title and paragraphs is treated as a comment, as the HTML standard suggests.
    """
    markers_by_element = {}
    in_code = set()
    in_post = set()
    for element in elements:
        if element.tag in ("code", "pre") or (
            element.parent in in_code and element.tag not in BLOCK_TAGS
        ):
            in_code.add(element)
        if element.parent in in_post or (
            element.tag == "article" and _is_post(element)
        ):
            in_post.add(element)
        if element.tag == "article" and element.parent in in_post:
            markers_by_element[element] = {"comment"}
        elif not (element in in_code and element.parent in in_code) and (
            markers := _get_boilerplate_markers(element)
        ):
            markers_by_element[element] = markers
    return markers_by_element


def _is_post(article: Element) -> bool:
    children = article.elements()
    return (
        any(map(is_title, children)) and sum(child.tag == "p" for child in children) > 1
    )


def _get_boilerplate_markers(element: Element) -> set[str]:
    markers = {element.tag} & BOILERPLATE_TAGS
    if attributes := element.attributes:
        roles, classes, props, element_id = (
            attributes.get(key) or "" for key in ("role", "class", "itemprop", "id")
        )
        markers |= set(roles.lower().split()) & BOILERPLATE_ROLES
        # A heading's id is usually a slug of its text, such as "cookie-recipes".
        if element.tag in HEADING_TAGS and element_id not in BOILERPLATE_KEYWORDS:
            element_id = ""
        for name in f"{classes} {props} {element_id}".split():
            if not _MODIFIER_NAME_PATTERN.search(name):
                markers |= {
                    token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)
                } & BOILERPLATE_KEYWORDS
    return markers


def _find_content_wrappers(
    elements: list[Element], markers_by_element: dict[Element, set[str]]
) -> set[Element]:
    """Find elements that contain either the main content, or a title and most non-boilerplate paragraphs."""
    with_main = set()
    with_title = set()
    n_paragraphs = dict.fromkeys([*elements, None], 0)
    for element in reversed(elements):
        if element in with_main or is_main_content(element):
            with_main |= {element, element.parent}
        if element in with_title or element.tag == "h1":
            with_title.add(element.parent)
        if (
            element not in markers_by_element
            or element in with_title
            or element in with_main
        ):
            n_paragraphs[element.parent] += n_paragraphs[element] + (element.tag == "p")
    return with_main | {
        element
        for element in with_title
        if n_paragraphs[element] > max(n_paragraphs[None] / 2, 1)
    }
