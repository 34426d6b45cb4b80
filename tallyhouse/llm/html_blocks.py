"""Parse possibly malformed HTML into text blocks, each with its root-to-leaf tag path."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML element categories: text structure, page layout, void elements (no end tag), and elements
# whose content is not visible body text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption "
    "section hgroup details summary".split()
)
_LAYOUT_TAGS = frozenset(
    "div main article aside nav header footer form fieldset address center menu dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "noscript template svg canvas iframe object audio video select datalist button label".split()
)
# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z0-9]*\d[A-Za-z][A-Za-z0-9]*"
)


class TagPath:
    """A path of block elements from the root, shared by all elements with the same sequence of path segments.

    Each segment is a tag plus the words in its class, id and role. ``elements`` counts the elements with this path.
    """

    def __init__(
        self, parent: TagPath | None = None, tag: str = "", identifiers: str = ""
    ):
        self.parent = parent
        self.tag = tag
        self.elements = 0
        self.is_named = bool(identifiers.strip())
        self.names = frozenset(
            map(
                str.lower,
                _NAME_PART_PATTERN.findall(
                    _GENERATED_NAME_PATTERN.sub("", identifiers)
                ),
            )
        )


class TextBlock(NamedTuple):
    """The text between two block boundaries, with its tag path and the number of characters inside links."""

    path: TagPath
    text: str
    linked_chars: int


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    unseen: bool
    children: Counter


class ParsedPage:
    """A parsed HTML page, with ``blocks`` in document order and ``paths`` ordered parents first."""

    def __init__(self, html: str):
        root = TagPath()
        root.elements = 1
        self.blocks: list[TextBlock] = []
        self._paths = {(): root}
        self._stack = [_OpenElement("", root, False, Counter())]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0

        parts = _MARKUP_PATTERN.split(
            html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            self._add_text(text)
        self._end_block()
        self.paths = list(self._paths.values())

    def _start(self, tag: str, attribute_text: str) -> None:
        is_block = tag in TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if is_block:
            for tag_to_close in ("p", *HEADING_TAGS, *_IMPLIED_END_TAGS.get(tag, ())):
                if self._stack[-1].path.tag == tag_to_close:
                    self._end(tag_to_close)
        elif tag == "a":
            self._end(tag)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or not is_block
            and attribute_text.endswith("/")
        ):
            return

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        parent = self._stack[-1]
        path = self._step(parent, tag, attributes) if is_block else parent.path
        is_ignored = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        self._stack.append(
            _OpenElement(
                tag, path, is_ignored, Counter() if is_block else parent.children
            )
        )
        self._open_tags[tag] += 1

    def _step(
        self, parent: _OpenElement, tag: str, attributes: dict[str, str]
    ) -> TagPath:
        """Get or create the child path. Unnamed divs, rows and cells are keyed by position to keep paths distinct."""
        identifiers = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        sibling_index = 0
        if tag in ("div", "tr", "td") and identifiers.isspace():
            sibling_index = parent.children[tag] = parent.children[tag] + 1
        path_key = (
            parent.path,
            tag,
            attributes.get("class"),
            *_NAME_PART_PATTERN.findall(identifiers),
            sibling_index,
        )
        if path_key not in self._paths:
            self._paths[path_key] = TagPath(parent.path, tag, identifiers)
        self._paths[path_key].elements += 1
        return self._paths[path_key]

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._stack[-1].path is not self._stack[-2].path:
                self._end_block()
            self._open_tags[self._stack.pop().tag] -= 1

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].unseen:
            self._pieces.append(unescape(text))
            if self._open_tags["a"]:
                self._linked_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(
                    self._stack[-1].path, text, min(self._linked_chars, len(text))
                )
            )
        self._pieces, self._linked_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return (
        "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
