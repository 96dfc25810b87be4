"""Extract the visible text of HTML pages, preserving the layout of paragraphs, lists and tables."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from quotekeep.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    build_tree,
)
from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Block elements surrounded by blank lines. Other blocks only get a line break before and after.
_SPACED_BLOCK_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
# A table with one of these in a cell is treated as a layout table, and its cells are stacked vertically.
_LAYOUT_TAGS = HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "pre", "table"}
# Limits on added whitespace keep the output size proportional to the input. Text is never truncated.
_MOST_INDENT = 40
_MOST_PADDING = 80
_MOST_COLUMNS = 100
_WHITE_SPACE = re.compile(r"[ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with all visible text in ``html``, including menus and footers.

    Blocks are separated by line breaks, list items are indented and bulleted or numbered, preformatted text
    keeps its whitespace, and table cells are padded into columns. Scripts, styles, comments, the head, and
    content hidden by the ``hidden`` attribute or an inline style are omitted. Stylesheets are not applied.

    Pages of any length and depth are rendered in full, and malformed markup is repaired. Null and empty pages
    produce an empty string. Rows are processed independently with no shuffle, so null ids and duplicate rows
    are preserved and empty input returns no rows. An existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def visible_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [render_page_text(page.as_py() or "") for page in html_batch], pa.string()
        )

    return pages.withColumn("text", visible_text(col("html").cast("string")))


def render_page_text(page: str) -> str:
    """Return the visible text of a single HTML page."""
    return _render_tree(
        build_tree(
            page.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
    )


class _TextBuffer:
    """Output buffer that defers line breaks, spaces and list markers until more text is written."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.indent = 0
        self.space = False
        self.marker = ""

    def flow(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _WHITE_SPACE.sub(" ", text)
        self.space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self.space = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self.breaks += index > 0
            if line:
                self.put(line)

    def put(self, text: str) -> None:
        if self.breaks or not self.parts:
            self.parts.append(
                "\n" * (self.breaks if self.parts else 0)
                + self.marker.ljust(self.indent)
            )
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space, self.marker = 0, False, ""


def _render_tree(root: Element) -> str:
    """Render the tree as text using a stack of generators, since nesting may exceed Python's recursion limit."""
    buffer = _TextBuffer()
    stack = [_render_element(root, "", buffer)]
    while stack:
        if (child_and_marker := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(_render_element(*child_and_marker, buffer))
    return "".join(buffer.parts)


def _render_element(
    element: Element, marker: str, buffer: _TextBuffer
) -> Iterator[tuple[Element, str]]:
    """Write an element's own text to ``buffer`` and yield each child element with its list marker."""
    tag, children, indent = element.tag, element.children, buffer.indent
    line_breaks = element.block * (
        1 + (tag in _SPACED_BLOCK_TAGS and not (tag in LIST_TAGS and indent))
    )
    buffer.breaks = max(buffer.breaks, line_breaks) + (tag == "br")
    if marker:
        buffer.marker = buffer.marker.ljust(indent)[:_MOST_INDENT] + marker
    buffer.indent = min(
        indent + len(marker) + 2 * (tag in ("blockquote", "dd")), _MOST_INDENT
    )

    grid = []
    if tag == "table" and (parsed_table := _parse_data_table(element)):
        children, grid = parsed_table
    step = -1 if "reversed" in element.attributes else 1
    item_number = _get_int_attribute(
        element,
        "start",
        1 if step > 0 else sum(_get_tag(child) == "li" for child in children),
    )
    for index, child in enumerate(children):
        if isinstance(child, str) and element.preformatted:
            buffer.verbatim(
                child.removeprefix("\n")
                if index == 0 and tag in ("pre", "textarea")
                else child
            )
        elif isinstance(child, str):
            buffer.flow(child)
        elif child.tag == "li" and child.block:
            item_number = _get_int_attribute(child, "value", item_number)
            yield child, f"{item_number}. " if tag == "ol" else "- "
            item_number += step
        else:
            yield child, ""
    for line in _format_table_rows(grid) if grid else ():
        buffer.breaks = max(buffer.breaks, 1)
        buffer.put(line)

    buffer.breaks, buffer.indent = max(buffer.breaks, line_breaks), indent
    buffer.marker = "" if marker else buffer.marker


def _parse_data_table(table: Element) -> tuple[list, list[dict[int, str]]] | None:
    """Return the nodes rendered above a table (caption and misplaced content) and its rows.

    Return None if it is not a plain data table.
    """
    leading_nodes = []
    grid = []
    occupied_until_row = defaultdict(int)
    for child in table.children:
        for row in child.children if _get_tag(child) in ROW_GROUP_TAGS else [child]:
            if _get_tag(row) != "tr":
                leading_nodes.append(row)
                continue
            cell_texts, column = {}, 0
            for cell in row.children:
                if _get_tag(cell) not in CELL_TAGS:
                    leading_nodes.append(cell)
                    continue
                while occupied_until_row[column] > len(grid):
                    column += 1
                if column >= _MOST_COLUMNS or _contains_layout_tags(cell):
                    return None
                cell_texts[column] = " ".join(
                    filter(None, _render_tree(cell).split("\n"))
                )
                for _ in range(
                    min(max(_get_int_attribute(cell, "colspan", 1), 1), _MOST_COLUMNS)
                ):
                    occupied_until_row[column] = len(grid) + _get_int_attribute(
                        cell, "rowspan", 1
                    )
                    column += 1
            grid.append(cell_texts)
    return leading_nodes, grid


def _contains_layout_tags(cell: Element) -> bool:
    stack, paragraph_count = [cell], 0
    while stack:
        element = stack.pop()
        paragraph_count += element.tag == "p"
        if element.tag in _LAYOUT_TAGS or paragraph_count > 1:
            return True
        stack += filter(_get_tag, element.children)
    return False


def _format_table_rows(grid: list[dict[int, str]]) -> Iterator[str]:
    widths = defaultdict(int)
    for cell_texts in grid:
        for column, text in cell_texts.items():
            widths[column] = max(
                widths[column], min(_display_width(text), _MOST_PADDING)
            )
    columns = sorted(column for column, width in widths.items() if width)
    for cell_texts in grid:
        cells = [(cell_texts.get(column, ""), widths[column]) for column in columns]
        if line := "  ".join(
            text + " " * (width - _display_width(text)) for text, width in cells
        ).rstrip(" "):
            yield line


def _display_width(text: str) -> int:
    """Return the width in a monospace font, counting wide East Asian characters as two and combining marks as zero."""
    if text.isascii():
        return len(text)
    return max(
        1,
        sum(
            1 + (unicodedata.east_asian_width(c) in "WF")
            for c in text
            if not unicodedata.combining(c)
        ),
    )


def _get_tag(node: Element | str) -> str:
    return "" if isinstance(node, str) else node.tag


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and _NUMBER.match(
        element.attributes[attribute]
    )
    return int(match[1]) if match else default
