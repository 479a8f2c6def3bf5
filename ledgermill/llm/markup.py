"""A lenient parser that turns an HTML page into text fragments and hashed subtrees. Accepts any string."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from hashlib import blake2b

# Standard HTML elements, grouped by their role in the page layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup main menu nav "
    "ol section summary table tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TOKEN_PATTERN = re.compile(
    r"""([^<]++|<(?![a-z/!?]))
      | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])(?:[^>]*?/>|.*?(?:</\2\s*>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <!--(?:-?>|.*?(?:-->|\Z))
      | <[^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Python refuses to parse integers with thousands of digits, and no valid code point has more than seven.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


def digest(text: str) -> int:
    """Return a signed 64-bit hash of ``text``."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


@dataclass
class Element:
    """An HTML element spanning ``Page.pieces[start:end]``. ``subtree`` hashes its tags and text, not attributes."""

    tag: str
    attributes: str
    start: int
    block: Element | None
    end: int = 0
    subtree: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_title: bool = False
    has_story: bool = False
    content: list[str] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        """Whether this is a block-level element."""
        return self.tag in _BLOCK_TAGS


class Page:
    """A parsed HTML page. ``pieces`` holds the decoded text fragments, with None at block boundaries.

    ``elements`` lists the elements that contain text, in closing order.
    """

    def __init__(self, source: str) -> None:
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self.root = Element("", "", 0, None)
        self._open = [self.root]
        self._open_tags = Counter()
        for text, _, closing, tag, attributes in _TOKEN_PATTERN.findall(source):
            tag = tag.lower()
            if text:
                self._add_text(
                    html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            elif tag in _BREAK_TAGS:
                self.pieces.append(None)
            elif closing:
                self._close(tag)
            elif tag and tag not in _VOID_TAGS:
                self._start(tag, attributes)
        while len(self._open) > 1:
            self._finish()

    def _add_text(self, text: str) -> None:
        self.pieces.append(text)
        if stripped := text.strip():
            self._open[-1].content.append(stripped)
            self._open[-1].chars += len(stripped)

    def _innermost_block(self) -> Element | None:
        top = self._open[-1]
        return top if top.is_block else top.block

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (block := self._innermost_block()) and (
                block.tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(block.tag)
            self.pieces.append(None)
        self._open.append(
            Element(
                tag,
                attributes,
                len(self.pieces),
                self._innermost_block(),
                has_title=tag == "h1",
            )
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open_tags[tag] and self._finish() != tag:
            pass

    def _finish(self) -> str:
        element, parent = self._open.pop(), self._open[-1]
        self._open_tags[element.tag] -= 1
        element.end = len(self.pieces)
        if element.is_block:
            self.pieces.append(None)
        if element.chars:
            element.subtree = digest("\0".join([element.tag, *element.content]))
            self.elements.append(element)
            parent.content.append(f"<{element.subtree}>")
            parent.chars += element.chars
            parent.link_chars += (
                element.chars if element.tag == "a" else element.link_chars
            )
            parent.links += element.links + (element.tag == "a")
            element.has_story |= (
                element.tag == "main" or element.tag == "article" and element.has_title
            )
            parent.has_title |= element.has_title
            parent.has_story |= element.has_story
        return element.tag

    def covered(self, elements: Iterable[Element]) -> list[bool]:
        """Return a boolean mask of the ``pieces`` that fall inside any of the given elements."""
        mask, max_end = [False] * len(self.pieces), 0
        for start, end in sorted((element.start, element.end) for element in elements):
            start = max(start, max_end)
            max_end = max(end, max_end)
            mask[start:max_end] = [True] * (max_end - start)
        return mask

    def text(self, keep_mask: Iterable[bool]) -> str:
        """Return the text selected by ``keep_mask``, one line per block, with whitespace collapsed to single spaces."""
        blocks = [[]]
        for piece, keep in zip(self.pieces, keep_mask):
            if piece is None and blocks[-1]:
                blocks.append([])
            elif piece is not None and keep:
                blocks[-1].append(piece)
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )
