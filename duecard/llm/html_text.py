"""Extracts all visible text from web pages, preserving paragraphs, lists and table alignment."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from duecard.llm.arrays import struct_array
from duecard.llm.frames import apply_arrow_udf, sanitize_text, with_struct_fields
from duecard.llm.html_layout import MAX_COLUMN_WIDTH, render
from duecard.llm.html_tree import parse_page


def extract_text(
    pages: DataFrame,
    column: str = "html",
    max_column_width: int | None = MAX_COLUMN_WIDTH,
) -> DataFrame:
    """Add each page's `title` and visible `text` as columns. Requires no shuffle.

    Paragraphs and headings are separated by a blank line, other blocks start a new line, list items get
    markers and indentation, and table cells are padded into columns. Scripts, styles, comments and hidden
    elements are dropped. Navigation and footers are visible, so they are kept. A cell wider than
    `max_column_width` is not truncated but does not widen its column. Pass None to disable the limit.

    Null or empty pages produce empty text, and a missing title is null. Malformed markup is repaired,
    never rejected, and there is no limit on page length or nesting depth. Returns one row per input row,
    including duplicates. Existing `title` and `text` columns are replaced; other columns pass through.
    """
    batch_fn = partial(_extract_batch, max_column_width=max_column_width)
    return with_struct_fields(
        pages,
        apply_arrow_udf(sanitize_text(column), "title string, text string", batch_fn),
    )


def extract_page_text(
    html: str, max_column_width: int | None = MAX_COLUMN_WIDTH
) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    body, title = parse_page(html)
    return title, "\n".join(render(body.children, max_column_width))


def _extract_batch(pages: pa.Array, max_column_width: int | None) -> pa.Array:
    titles, texts = zip(
        *(extract_page_text(page, max_column_width) for page in pages.to_pylist())
    )
    return struct_array(
        title=pa.array(titles, pa.string()), text=pa.array(texts, pa.string())
    )
