"""Split an HTML page into blocks of visible text, each with its DOM path."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element names from the HTML standard, grouped by how they affect visible text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Elements nested deeper than this still contribute text, but add nothing to the path.
_MAX_PATH_DEPTH = 256


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``path`` holds the tags and dot-prefixed attribute tokens of the element and its ancestors."""

    tag: str
    path: frozenset[str]
    depth: int = 0
    container: "Element | None" = None
    unseen: bool = False
    linked: bool = False
    child_chars: int = 0

    @property
    def box(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self.container if self.tag in _INLINE_TAGS else self


@dataclass(slots=True)
class Block:
    """A text block with its element, link density, and the DOM levels traversed since the previous block."""

    text: str
    element: Element
    link_share: float
    levels_up: int
    levels_down: int


def split_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("", frozenset())]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open[-1].unseen
        ):
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            while (
                enclosing_tag := self._open[-1].box.tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(enclosing_tag, ()):
                self.handle_endtag(enclosing_tag)
        self._open.append(self._element(tag, dict(attrs)))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            current = self._open[-1]
            if current.tag not in _INLINE_TAGS:
                if tag in _INLINE_TAGS and tag != "a":
                    return
                if not current.unseen:
                    self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            self._shallowest = min(self._shallowest, self._open[-1].depth)
            if current.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._open[-1].linked else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1].box
            prev_depth = self.blocks[-1].element.depth if self.blocks else 0
            link_density = min(1.0, self._linked_chars / len(text))
            self.blocks.append(
                Block(
                    text,
                    element,
                    link_density,
                    prev_depth - self._shallowest,
                    element.depth - self._shallowest,
                )
            )
            (element.container or element).child_chars += len(text)
            self._shallowest = element.depth
        self._pieces.clear()
        self._linked_chars = 0

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        path, hidden_by_attribute = parent.path, False
        # Page-level classes and styles describe the overall layout, not an individual block.
        if attributes and tag not in ("html", "body"):
            hidden_by_attribute = "hidden" in attributes or bool(
                _HIDING_STYLE.search(attributes.get("style") or "")
            )
        else:
            attributes = {}
        if tag not in _INLINE_TAGS and parent.depth < _MAX_PATH_DEPTH:
            attribute_text = " ".join(
                attributes.get(name) or "" for name in _NAMING_ATTRIBUTES
            )
            path = path | {
                tag,
                *(f".{word.lower()}" for word in _NAME_WORD.findall(attribute_text)),
            }
        is_hidden = parent.unseen or hidden_by_attribute or tag in _HIDDEN_TAGS
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        return Element(
            tag,
            path,
            parent.depth + (tag not in _INLINE_TAGS),
            parent.box,
            is_hidden,
            in_link,
        )
