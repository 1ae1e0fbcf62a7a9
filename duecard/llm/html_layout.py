"""Renders an HTML element tree as plain text, like a text browser without line wrapping.

Rendering steps are generators that yield their child steps instead of recursing. `render` runs them
on an explicit stack, so there is no limit on nesting depth.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

from duecard.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    PREFORMATTED,
    TABLE_PARTS,
    Element,
    tags,
)

# Default limit on a table column's padded width. Wider cells are not truncated and shift the rest of their line right.
MAX_COLUMN_WIDTH = 80

_COLUMN_GAP = 2
_INDENT = "  "
_BULLET = "* "

_LINE_BREAKING_TAGS = BLOCKS | TABLE_PARTS | tags("optgroup option")
_INDENTED_TAGS = tags("blockquote dd")
_BLOCK_DISPLAYS = tags("block flex flow-root grid list-item table table-row")
_PREFORMATTED_STYLES = tags("break-spaces pre pre-wrap")

_MULTI_SPACE_PATTERN = re.compile("  +")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")

_Step = Iterator["_Step"]


def render(nodes: list, max_column_width: int | None = MAX_COLUMN_WIDTH) -> list[str]:
    """Render a list of elements and strings as lines of text."""
    renderer = _TextRenderer(max_column_width)
    stack = [renderer.add(nodes, preformatted=False)]
    while stack:
        if child_step := next(stack[-1], None):
            stack.append(child_step)
        else:
            stack.pop()
    renderer.separate(1)
    return renderer.lines


def display_width(text: str) -> int:
    """Return the width of `text` in terminal columns. Combining marks count as 0 and wide characters as 2."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )


class _TextRenderer:
    def __init__(self, max_column_width: int | None):
        self.lines: list[str] = []
        self._max_column_width = max_column_width
        self._line: list[str] = []
        self._blank_lines = 0
        # Prefix for the next line, from the enclosing blocks. Once emitted, a list marker becomes indentation.
        self._indentation = 0
        self._unused_margins: list[str] = []
        # Next item number for each enclosing list, or None for unordered lists.
        self._numbers: list[int | None] = []

    def add(self, nodes: list, preformatted: bool) -> _Step:
        for node in nodes:
            if isinstance(node, Element):
                yield self._add_element(node, preformatted)
            elif preformatted:
                self._add_verbatim(node)
            else:
                self._add_flowing(node)

    def separate(self, num_breaks: int) -> None:
        """Add line breaks: one ends the line, two also leave a blank line. Spacing between adjacent blocks collapses."""
        if num_breaks:
            self._end_line()
            self._blank_lines = max(self._blank_lines, num_breaks - 1)

    def _add_element(self, element: Element, preformatted: bool) -> _Step:
        tag, children = element.tag, element.children
        if tag == "br":
            self._break_line()
            return
        if "white-space" in element.style:
            preformatted = element.style["white-space"] in _PREFORMATTED_STYLES
        elif tag in PREFORMATTED:
            preformatted = True
        if tag in PREFORMATTED and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]

        num_breaks = self._breaks_around(element)
        self.separate(num_breaks)
        margin = (
            self._marker(element)
            if tag == "li" and num_breaks
            else _INDENT if tag in _INDENTED_TAGS else ""
        )
        self._unused_margins.append(margin)
        if tag == "table":
            yield from self._add_table(element, preformatted)
        elif tag in LISTS:
            self._numbers.append(
                _get_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            yield from self.add(children, preformatted)
            self._numbers.pop()
        else:
            yield from self.add(children, preformatted)
        self.separate(num_breaks)
        if self._unused_margins:
            self._unused_margins.pop()
        else:
            self._indentation -= len(margin)

    def _breaks_around(self, element: Element) -> int:
        display = element.style.get("display", "")
        if display.startswith("inline"):
            return 0
        if element.tag in PARAGRAPHS:
            return 1 if element.tag in LISTS and self._numbers else 2
        return int(element.tag in _LINE_BREAKING_TAGS or display in _BLOCK_DISPLAYS)

    def _marker(self, item: Element) -> str:
        if not self._numbers or self._numbers[-1] is None:
            return _BULLET
        number = _get_int_attribute(item, "value", self._numbers[-1])
        self._numbers[-1] = number + 1
        return f"{number}. "

    def _add_table(self, table: Element, preformatted: bool) -> _Step:
        """Render the caption and any content outside the cells, then the rows. Single-column tables skip alignment."""
        non_cell_nodes: list = []
        rows = [
            list(_find_table_parts(row, CELLS, non_cell_nodes))
            for row in _find_table_parts(table, {"tr"}, non_cell_nodes)
        ]
        yield self.add(non_cell_nodes, preformatted)
        self.separate(1)
        grid = _place_cells(rows)
        cells = [cell for row in grid for cell in row]
        is_single_column = all(cell.start == 0 for cell in cells)
        for cell in cells:
            renderer = (
                self if is_single_column else _TextRenderer(self._max_column_width)
            )
            yield renderer.add(cell.content, preformatted)
            renderer.separate(1)
            cell.lines = [] if is_single_column else renderer.lines
        for line in _render_table_lines(grid, self._max_column_width):
            self._line.append(line)
            self._end_line()

    def _add_flowing(self, text: str) -> None:
        text = _MULTI_SPACE_PATTERN.sub(
            " ", text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        )
        if not self._line or self._line[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self._line.append(text)

    def _add_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self._break_line()
            if line:
                self._line.append(line)

    def _break_line(self) -> None:
        if not self._end_line():
            self._blank_lines += 1

    def _end_line(self) -> bool:
        """Emit the current line unless it is blank. Return whether it was emitted."""
        line, self._line = "".join(self._line).replace("\xa0", " ").rstrip(), []
        if line:
            self.lines += [""] * self._blank_lines if self.lines else []
            margin = " " * self._indentation + "".join(self._unused_margins)
            self.lines.append(margin + line)
            self._indentation, self._unused_margins, self._blank_lines = (
                len(margin),
                [],
                0,
            )
        return bool(line)


@dataclass(slots=True)
class _Cell:
    """A table cell spanning columns [`start`, `stop`), with its content and rendered lines."""

    start: int
    stop: int
    content: list
    lines: list[str]


def _find_table_parts(
    parent: Element, target_tags: frozenset[str] | set[str], unmatched_nodes: list
) -> Iterator[Element]:
    """Yield children matching `target_tags`, descending into row groups and forms. Append the rest to `unmatched_nodes`."""
    stack = parent.children[::-1]
    while stack:
        child = stack.pop()
        tag = child.tag if isinstance(child, Element) else None
        if tag in target_tags:
            yield child
        elif tag in ("form", "tbody", "tfoot", "thead"):
            stack += reversed(child.children)
        else:
            unmatched_nodes.append(child)


def _place_cells(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell the first columns in its row that are not occupied by a rowspan from above."""
    grid: list[list[_Cell]] = []
    spans: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in row:
            while column in spans and spans[column][0] > row_index:
                column = spans[column][1]
            stop = column + max(_get_int_attribute(cell, "colspan", 1), 1)
            spans[column] = (
                row_index + (_get_int_attribute(cell, "rowspan", 1) or len(rows)),
                stop,
            )
            grid[-1].append(_Cell(column, stop, cell.children, []))
            column = stop
    return grid


def _render_table_lines(
    rows: list[list[_Cell]], max_width: int | None
) -> Iterator[str]:
    # Every cell starts where another stops, so sorting by stop computes each column offset before it is needed.
    column_offsets, max_offset = {0: 0}, 0
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.stop
    ):
        width = max(map(display_width, cell.lines), default=0)
        width = width if max_width is None else min(width, max_width)
        max_offset = column_offsets[cell.stop] = max(
            max_offset, column_offsets[cell.start] + (width and width + _COLUMN_GAP)
        )
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        parts = [[] for _ in range(height)]
        widths = [0] * height
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                padding = max(
                    column_offsets[cell.start] - widths[line_index],
                    _COLUMN_GAP if widths[line_index] else 0,
                )
                parts[line_index].append(" " * padding + text)
                widths[line_index] += padding + display_width(text)
        yield from map("".join, parts)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
