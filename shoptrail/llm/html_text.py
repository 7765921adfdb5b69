"""Extract the visible text of HTML pages and render it as plain text.

All visible text is kept, including menus and footers. Paragraphs and headings are separated by blank lines, other
blocks get their own lines, list items are prefixed with markers, and table cells are aligned in columns. Visibility
is determined by tags, the ``hidden`` and ``open`` attributes, inline styles, and embedded CSS rules with simple
tag, class or id selectors. Scripts are not executed and external stylesheets are not fetched.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.corpus import (
    sanitize_utf8,
    limit_arrow_batch_size,
    with_struct_fields,
)
from shoptrail.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
    unescape,
)

# Default browser rendering of elements, before any CSS is applied.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"optgroup", "option", "textarea"}
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_NON_TEXT_INPUT_TYPES = frozenset(
    {"checkbox", "color", "file", "hidden", "image", "password", "radio", "range"}
)
# Roman numeral symbols for one, five and ten at each decimal place, from thousands to units.
_ROMAN_SYMBOLS = ("m  ", "cdm", "xlc", "ivx")
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")

COLUMN_GAP = "  "
MAX_COLUMN_WIDTH = 80
_MAX_ROW_HEIGHT = 4
_MAX_ROW_WIDTH = 256

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f ]{2,}|[\t\n\f]")
_CSS_ZERO_PATTERN = re.compile(r"0*\.?0+[a-z%]*")
_OFFSCREEN_OFFSET_PATTERN = re.compile(r"-(?:[1-9]\d{3,}+p[xt]|[1-9]\d{2,}+r?em)")
_CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_CSS_SEGMENT_PATTERN = re.compile(r"([^{}]*+)([{}]|\Z)")
_SUPPORTED_CSS_PROPERTIES = frozenset(
    {
        "display",
        "font-size",
        "left",
        "opacity",
        "position",
        "top",
        "visibility",
        "white-space",
    }
)


def with_visible_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``title`` and ``text`` columns extracted from the HTML, replacing existing columns with those names.

    Each row is rendered independently and in full, and malformed markup is repaired. ``text`` is an empty string
    if the page is null, empty or has no visible content. ``title`` is null if the page has no title.
    """

    @F.arrow_udf("title string, text string")
    def visible_text_udf(sources: pa.Array) -> pa.Array:
        return pa.array(
            map(render, sources.to_pylist()),
            pa.struct({"title": pa.string(), "text": pa.string()}),
        )

    limit_arrow_batch_size(pages_df.sparkSession)
    return with_struct_fields(pages_df, visible_text_udf(sanitize_utf8(html_column)))


def render(source: str) -> tuple[str | None, str]:
    """Return the title and visible text of an HTML page."""
    root = parse(
        source.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    titles = (
        " ".join(title.children[0].split())
        for title in root.find_all("title", outside={"svg", "template"})
    )
    sheets = filter(_is_screen_stylesheet, root.find_all("style", outside={"template"}))
    return next(titles, None), _TextRenderer(
        sheet.children[0] for sheet in sheets
    ).text_of(root, _RenderContext())


class _RenderContext(NamedTuple):
    """Rendering state inherited by an element's children."""

    visible: bool = True
    legible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _TextBuffer:
    """Accumulates rendered text, deferring spaces and line breaks until more text is appended."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self._space = 0, False

    def words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        self.verbatim(text.strip(" "))
        self._space |= text.endswith(" ")

    def verbatim(self, text: str) -> None:
        if content := text.rstrip("\n"):
            if self.parts:
                self.parts.append("\n" * self.breaks or " " * self._space)
            self.parts.append(content)
            self.breaks, self._space = 0, False
        self.breaks += len(text) - len(content)

    def part(self, min_breaks: int) -> None:
        self.breaks = max(self.breaks, min_breaks)


class _TextRenderer:
    def __init__(self, style_sheets: Iterable[str]):
        self._rules: dict[str, dict[str, tuple[int, str]]] = {}
        for rule_index, (selectors, declarations) in enumerate(
            chain.from_iterable(map(_iter_top_level_rules, style_sheets))
        ):
            properties = {
                name: (rule_index, value)
                for name, value in _parse_declarations(declarations).items()
            }
            for selector in selectors.split(",") if properties else ():
                self._rules.setdefault(selector.strip(), {}).update(properties)

    def text_of(self, element: Element, context: _RenderContext) -> str:
        buffer = _TextBuffer()
        self._set_content(element, context, buffer)
        return "".join(buffer.parts)

    def _style(self, element: Element) -> dict[str, str]:
        """Resolve the CSS cascade for an element by ``!important``, then specificity, then source order."""
        style, tag, attributes = {}, element.tag, element.attributes
        if self._rules:
            class_selectors, id_selector = [
                f".{name}" for name in attributes.get("class", "").split()
            ], f"#{attributes.get('id', '')}"
            for selectors in (
                [tag],
                class_selectors,
                [tag + selector for selector in class_selectors],
                [id_selector],
                [tag + id_selector],
            ):
                declarations = (
                    item
                    for selector in selectors
                    for item in self._rules.get(selector, {}).items()
                )
                style.update((name, value) for name, (_, value) in sorted(declarations))
        if "style" in attributes:
            style |= _parse_declarations(attributes["style"])
        return style and style | {
            name[:-1]: value for name, value in style.items() if name.endswith("!")
        }

    def _shown(
        self, parent: Element, context: _RenderContext
    ) -> Iterator[tuple[Element | str, _RenderContext, int]]:
        """Yield each rendered child with its context and the number of line breaks around it."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if not is_collapsed:
                    yield (
                        child if context.visible and context.legible else " "
                    ), context, 0
                continue
            tag, style = child.tag, self._style(child)
            is_hidden = "hidden" in child.attributes or (
                tag == "dialog" and "open" not in child.attributes
            )
            display = style.get("display", "none" if is_hidden else "")
            if (
                tag in _HIDDEN_TAGS
                or display == "none"
                or _is_visually_hidden(style)
                or (is_collapsed and tag != "summary")
            ):
                continue
            child_context = (
                context._replace(preformatted=True)
                if tag in _PREFORMATTED_TAGS
                else context
            )
            if display.startswith(("inline", "contents")):
                breaks = 0
            elif tag in _PARAGRAPH_TAGS and not (tag in LIST_TAGS and context.in_list):
                breaks = 2
            else:
                breaks = int(
                    tag in _LINE_BREAK_TAGS
                    or display
                    in ("block", "flex", "grid", "list-item", "table", "table-row")
                )
            yield child, (
                _apply_style(child_context, style) if style else child_context
            ), breaks

    def _set_content(
        self, parent: Element, context: _RenderContext, buffer: _TextBuffer
    ) -> None:
        rendered_children = list(self._shown(parent, context))
        markers = _iter_list_markers(
            parent,
            [
                child
                for child, _, breaks in rendered_children
                if breaks and child.tag == "li"
            ],
        )
        for child, child_context, breaks in rendered_children:
            if isinstance(child, str):
                if not child_context.preformatted:
                    buffer.words(child)
                else:
                    at_block_start = parent.tag in _PREFORMATTED_TAGS and (
                        buffer.breaks or not buffer.parts
                    )
                    buffer.verbatim(
                        child.removeprefix("\n")
                        if at_block_start and child is parent.children[0]
                        else child
                    )
                continue
            buffer.part(breaks)
            if child.tag == "br":
                buffer.breaks += 1
            elif child.tag == "input":
                buffer.words(
                    f" {_get_input_text(child)} "
                    if child_context.visible and child_context.legible
                    else " "
                )
            elif child.tag == "table":
                self._set_table(child, child_context, buffer)
            elif child.tag == "li" and breaks:
                buffer.verbatim(
                    _apply_hanging_indent(
                        next(markers),
                        self.text_of(child, child_context._replace(in_list=True)),
                    )
                )
            elif child.tag in ("blockquote", "dd") and breaks:
                buffer.verbatim(
                    _apply_hanging_indent("  ", self.text_of(child, child_context))
                )
            else:
                self._set_content(child, child_context, buffer)
            buffer.part(breaks)

    def _set_table(
        self, table: Element, context: _RenderContext, buffer: _TextBuffer
    ) -> None:
        """Render the caption and any content outside the cells, followed by the header, body and footer rows."""
        row_groups: dict[str, list] = {"thead": [], "tbody": [], "tfoot": []}

        def collect_rows(parent: Element, context: _RenderContext, rows: list) -> None:
            for child, child_context, _ in self._shown(parent, context):
                tag = child.tag if isinstance(child, Element) else None
                if tag in ROW_GROUP_TAGS:
                    collect_rows(child, child_context, row_groups[tag])
                elif tag == "tr":
                    rows.append([])
                    collect_rows(child, child_context, rows)
                elif tag in CELL_TAGS and rows:
                    spans = (
                        max(1, _parse_int_attribute(child, name, 1))
                        for name in ("colspan", "rowspan")
                    )
                    rows[-1].append(
                        (self.text_of(child, child_context).split("\n"), *spans)
                    )
                else:
                    self._set_content(
                        Element("span", children=[child]), context, buffer
                    )

        collect_rows(table, context, row_groups["tbody"])
        buffer.part(1)
        buffer.verbatim(
            "\n".join(
                _format_table_rows(
                    [row for rows in row_groups.values() for row in rows]
                )
            )
        )


def _format_table_rows(rows: list[list[tuple[list[str], int, int]]]) -> Iterator[str]:
    """Yield the text lines of a table whose cells are ``(lines, colspan, rowspan)`` tuples.

    A row containing long passages is treated as page layout rather than data, so its cells are stacked
    vertically. A cell wider than ``MAX_COLUMN_WIDTH`` overflows instead of widening its column.
    """
    placed_rows = []
    occupied_until = {}
    widths = [0] * _MAX_ROW_WIDTH
    for row_index, cells in enumerate(rows):
        column, placed_cells = 0, []
        for lines, colspan, rowspan in cells:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            span = range(column, min(column + colspan, _MAX_ROW_WIDTH))
            occupied_until.update(dict.fromkeys(span, row_index + rowspan))
            placed_cells.append((lines, span))
            column += len(span)
        placed_rows.append(
            (
                placed_cells,
                all(
                    span and len(lines) <= _MAX_ROW_HEIGHT
                    for lines, span in placed_cells
                ),
            )
        )

    grid_cells = (
        cell
        for placed_cells, fits_grid in placed_rows
        if fits_grid
        for cell in placed_cells
    )
    for lines, span in sorted(grid_cells, key=lambda cell: len(cell[1])):
        if 0 < (width := max(map(_display_width, lines))) <= MAX_COLUMN_WIDTH:
            widths[span[-1]] += max(
                0, width + len(COLUMN_GAP) - sum(widths[span.start : span.stop])
            )

    for placed_cells, fits_grid in placed_rows:
        if not fits_grid:
            yield from (
                line for lines, _ in placed_cells if any(lines) for line in lines
            )
            continue
        for texts in zip_longest(*(lines for lines, _ in placed_cells), fillvalue=""):
            line = ""
            for text, (_, span) in zip(texts, placed_cells):
                if text:
                    line += (
                        " "
                        * max(
                            sum(widths[: span.start]) - _display_width(line),
                            len(COLUMN_GAP) * bool(line),
                        )
                        + text
                    )
            if line:
                yield line


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _iter_list_markers(parent: Element, items: list[Element]) -> Iterator[str]:
    step = -1 if "reversed" in parent.attributes else 1
    number = _parse_int_attribute(parent, "start", len(items) if step < 0 else 1)
    for item in items:
        number = _parse_int_attribute(item, "value", number)
        yield (
            f"{_format_list_number(number, parent.attributes.get('type'))}. "
            if parent.tag == "ol"
            else "- "
        )
        number += step


def _format_list_number(number: int, list_type: str | None) -> str:
    """Format a number according to a list's ``type``, falling back to decimal if that style cannot represent it."""
    if list_type in ("a", "A") and number > 0:
        quotient, letter_index = divmod(number - 1, 26)
        return (_format_list_number(quotient, list_type) if quotient else "") + chr(
            ord(list_type) + letter_index
        )
    if list_type in ("i", "I") and 0 < number < 4000:
        digit_symbols = zip(f"{number:04}", _ROMAN_SYMBOLS)
        roman = "".join(
            _ROMAN_DIGITS[int(digit)].translate(str.maketrans("ivx", symbols))
            for digit, symbols in digit_symbols
        )
        return roman.upper() if list_type == "I" else roman
    return str(number)


def _get_input_text(element: Element) -> str:
    """Return the text an ``<input>`` displays: its value or button label, falling back to its placeholder."""
    if element.attributes.get("type", "").lower() in _NON_TEXT_INPUT_TYPES:
        return ""
    return unescape(
        element.attributes.get("value") or element.attributes.get("placeholder", "")
    )


def _apply_hanging_indent(marker: str, text: str) -> str:
    """Prefix the text with a marker and indent continuation lines by the marker's width."""
    return text and marker + re.sub(r"\n(?!\n)", "\n" + " " * len(marker), text)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _apply_style(context: _RenderContext, style: dict[str, str]) -> _RenderContext:
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if "font-size" in style:
        context = context._replace(legible=not _is_zero(style, "font-size"))
    if "white-space" in style:
        context = context._replace(
            preformatted=style["white-space"].startswith(("pre", "break-spaces"))
        )
    return context


def _is_screen_stylesheet(sheet: Element) -> bool:
    media_queries = sheet.attributes.get("media", "").lower().split(",")
    return any(
        query.strip().removeprefix("only ") in ("", "all", "screen")
        for query in media_queries
    )


def _is_visually_hidden(style: dict[str, str]) -> bool:
    """Return whether an element is transparent or far off the left or top edge, where scrolling cannot reach it."""
    is_positioned = style.get("position") in ("absolute", "fixed", "relative")
    is_offscreen = is_positioned and any(
        _OFFSCREEN_OFFSET_PATTERN.fullmatch(style.get(edge, ""))
        for edge in ("left", "top")
    )
    return is_offscreen or _is_zero(style, "opacity")


def _is_zero(style: dict[str, str], name: str) -> bool:
    return (
        name in style
        and len(style[name]) < 20
        and bool(_CSS_ZERO_PATTERN.fullmatch(style[name]))
    )


def _parse_declarations(source: str) -> dict[str, str]:
    """Map supported CSS properties to their values. Keys of ``!important`` declarations end in ``!``."""
    pairs = (declaration.partition(":") for declaration in source.lower().split(";"))
    supported = (
        (name.strip(), *value.partition("!"))
        for name, _, value in pairs
        if name.strip() in _SUPPORTED_CSS_PROPERTIES
    )
    return {
        name + important_suffix: value.strip()
        for name, value, important_suffix, _ in supported
    }


def _iter_top_level_rules(style_sheet: str) -> Iterator[tuple[str, str]]:
    """Yield ``(selectors, declarations)`` for each top-level rule, skipping nested ones such as in media queries."""
    depth, selectors = 0, ""
    for text, brace in _CSS_SEGMENT_PATTERN.findall(
        _CSS_COMMENT_PATTERN.sub("", style_sheet)
    ):
        if brace == "{":
            depth, selectors = depth + 1, text.rpartition(";")[2] if depth == 0 else ""
        elif depth:
            depth -= 1
            if selectors:
                yield selectors, text
