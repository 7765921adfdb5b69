"""A lenient HTML tree builder that infers omitted optional tags and runs in linear time."""

import html
import re
from collections.abc import Iterator, Set
from dataclasses import dataclass, field

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
)

_SCOPES = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPES = frozenset({"table", "template"})
_INLINE_SCOPES = _SCOPES | BLOCK_TAGS
_ITEM_SCOPES = _INLINE_SCOPES - {"address", "div", "p"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPES),
    "button": ({"button"}, _SCOPES),
    "dd": ({"dd", "dt"}, _ITEM_SCOPES),
    "dt": ({"dd", "dt"}, _ITEM_SCOPES),
    "li": ({"li"}, _ITEM_SCOPES),
    "optgroup": ({"optgroup"}, _INLINE_SCOPES),
    "option": ({"option"}, _INLINE_SCOPES),
    "rp": ({"rp", "rt"}, _INLINE_SCOPES),
    "rt": ({"rp", "rt"}, _INLINE_SCOPES),
    "table": ({"table"}, _SCOPES),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPES)),
}

MAX_DEPTH = 120

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{20,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def find_all(self, tag: str, outside: Set[str]) -> Iterator["Element"]:
        """Yield descendants with the given tag in document order, skipping subtrees whose tag is in ``outside``."""
        stack = self.children[::-1]
        while stack:
            if isinstance(node := stack.pop(), Element) and node.tag not in outside:
                stack += node.children[::-1]
                if node.tag == tag:
                    yield node


def parse(source: str) -> Element:
    """Parse any string into an element tree. As in a browser, elements nested too deeply become siblings."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(source, position):
        builder.text(source[position : match.start()])
        closing_slash, tag, attributes = match.groups()
        position = match.end()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            element = Element(tag.lower(), _parse_attributes(attributes))
            if element.tag in RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_END_PATTERNS[element.tag].search(source, position)
                content = source[position : end_match.start()]
                position = end_match.end()
                element.children.append(
                    unescape(content)
                    if element.tag in ("textarea", "title")
                    else content
                )
            builder.start(element, attributes.endswith("/"))
    builder.text(source[position:])
    return builder.root


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


def unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body")
        self._open = [self.root]

    def text(self, source: str) -> None:
        if source:
            self._open[-1].children.append(unescape(source))

    def start(self, element: Element, self_closing: bool) -> None:
        tag = element.tag
        # No <head> node is needed: its children are hidden by their own tags, and anything else implicitly opens <body>.
        if tag in ("html", "head", "body") or (
            tag in TABLE_PART_TAGS and not self._make_room_in_table(tag)
        ):
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPES)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        del self._open[MAX_DEPTH:]
        self._push(element)
        if (
            tag in VOID_TAGS
            or tag in RAW_TEXT_TAGS
            or (self_closing and self._find({"math", "svg"}, _INLINE_SCOPES))
        ):
            self._open.pop()

    def end(self, tag: str) -> None:
        if tag in TABLE_PART_TAGS or tag in _TABLE_SCOPES:
            self._close({tag}, _TABLE_SCOPES)
        elif tag in _INLINE_SCOPES:
            if not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPES | LIST_TAGS if tag == "li" else _SCOPES,
            ):
                self._open[-1].children += [Element(tag)] * (tag == "p")
        elif tag == "br":
            self._open[-1].children.append(Element(tag))
        else:
            self._close({tag}, _INLINE_SCOPES)

    def _make_room_in_table(self, tag: str) -> bool:
        """Close the preceding cell or row and open an implied row for a cell. Return False outside a table."""
        parent_tags = {"table"} | (
            ROW_GROUP_TAGS | {"tr"}
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS if tag == "tr" else set()
        )
        if depth := self._find(parent_tags, _TABLE_SCOPES):
            del self._open[depth + 1 :]
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._push(Element("tr"))
        return depth > 0

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._open.append(element)

    def _close(self, tags: Set[str], scopes: Set[str]) -> bool:
        if depth := self._find(tags, scopes):
            del self._open[depth:]
        return depth > 0

    def _find(self, tags: Set[str], scopes: Set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scopes:
                break
        return 0
