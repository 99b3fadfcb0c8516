"""A lenient parser and element tree for real-world HTML. Traversal is iterative, so nesting depth is unlimited."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tag -> (tags it implicitly closes, scope boundary tags). The nearest matching open element
# is closed unless a scope boundary is open inside it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Used to truncate numeric character references: Python rejects integer strings with thousands of
# digits, and eight digits already exceed the maximum code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose children are elements or decoded text nodes."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None = field(default=None, repr=False)
    children: list[Element | str] = field(default_factory=list, repr=False)

    def elements(self) -> list[Element]:
        """Return the child elements, excluding text nodes."""
        return [child for child in self.children if isinstance(child, Element)]

    def subtree(self) -> list[Element]:
        """Return this element and its descendants in breadth-first order."""
        nodes = [self]
        for element in nodes:
            nodes.extend(element.elements())
        return nodes

    def path(self) -> Iterator[Element]:
        """Yield this element and its ancestors up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


def parse_body(html: str) -> Element:
    """Parse the whole page into a tree rooted at `body`, even if that tag is missing or unclosed."""
    builder = _TreeBuilder()
    builder.feed(
        _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    builder.close()
    return builder.open[0]


def extract_text_blocks(elements: Sequence[Element]) -> list[str]:
    """Extract text, splitting at block boundaries and line breaks and collapsing whitespace."""
    blocks: list[list[str]] = [[]]
    stack: list[Element | str | None] = [*reversed(elements)]
    while stack:
        node = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node)
        else:
            boundary = [None] if node.tag in BLOCK_TAGS or node.tag == "br" else []
            stack += [*boundary, *reversed(node.children), *boundary]
    return [text for block in blocks if (text := " ".join("".join(block).split()))]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("body", {})]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._end(("p",), ("button", "noscript", "object", "template"))
        element = Element(tag, dict(attrs), self.open[-1])
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self.open))
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,), ())

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. Some Python versions would otherwise raise an error."""
        return self.parse_bogus_comment(i)

    def _end(self, tags: tuple[str, ...], boundary_tags: tuple[str, ...]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self.open) > depth:
                self._depths[self.open.pop().tag].pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )
