"""HTML extraction returns the visible text as rendered. All markup here, valid or malformed, is synthetic."""

import re
from html import unescape
from itertools import count, zip_longest
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecard.llm.html_text import extract_text, extract_page_text
from duecard.llm.queries import page_texts
from tests.support.tables import records, collect_tuples


def text_of(html):
    return extract_page_text(html)[1]


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<h1>A</h1><p>b\n  <b>c</b><i> d </i> e</p><div>f</div><div><div>g</div></div>",
            "A\n\nb c d e\n\nf\ng",
        ),
        ("<p>a<p><b>b<br><p>c<div>d", "a\n\nb\n\nc\n\nd"),
        ("a<br>b<br><br>c</br>d</p>e", "a\nb\n\nc\nd\n\ne"),
        ("<pre>\n a  b\n\n\tc</pre>d  e", " a  b\n\n\tc\n\nd e"),
        (
            "a<span style='display: block'>b</span><div style='display:inline'>c</div>d",
            "a\nb\ncd",
        ),
        (
            "a&nbsp;&nbsp;b &lt;p&gt; &#233;&#x41; &amp &unknown; 1 < 2",
            "a  b <p> éA & &unknown; 1 < 2",
        ),
        (
            "<blockquote><p>a<p>b</blockquote><dl><dt>c<dd>d<dt>e</dl>",
            "  a\n\n  b\n\nc\n  d\ne",
        ),
        (
            "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><p>f</ul>",
            "* a\n* b\n  9. c\n     d\n  10. e\n\n* f",
        ),
        ("<ol><li>a<li hidden>b<li value=7>c<li>d</ol>", "1. a\n7. c\n8. d"),
        ("<h1>a</h2>b<h1 hidden>x</h2>c<h3 hidden>x<h4>d", "a\n\nbc\n\nd"),
        ("<b><p>a</b>b</p><i hidden><p>x</i></p>c", "ab\n\nc"),
        (
            "<details>x<summary>a</summary><summary>x</summary></details><details open>b</details>",
            "a\nb",
        ),
        ("<body hidden>x", ""),
        ("<html style='visibility: hidden'>x<b style='visibility: visible'>a", "a"),
        ("<select><option>a<option>b</select>", "a\nb"),
        ('<a title="x > y" href=/z/>a</a><img alt="b"></div></span>c<p', "ac"),
    ],
)
def test_renders_blocks_lists_and_implied_tags(html, expected):
    assert text_of(html) == expected


@pytest.mark.parametrize(
    "hidden",
    [
        "<script>if (a<b) write('</p><p>x')</script>",
        "<STYLE>p { color: red }</style >",
        "<!-- <p>x</p> -->",
        "<template><p>x</template>",
        "<noscript><p>x</noscript>",
        "<div hidden><div>x</div>x</div>",
        "<span style='color:red; DISPLAY : none !important'><b>x</span>",
        "<span style='visibility:hidden'><b>x</b></span>",
        "<dialog>x</dialog>",
        "<span><div hidden>x</span>x</div>",
        "<svg><title>x</title><defs/></svg>",
    ],
)
def test_excludes_hidden_content(hidden):
    assert extract_page_text(f"a{hidden}b") == (None, "ab")


def test_text_is_visible_after_visibility_override_or_implied_end_tag():
    assert (
        text_of(
            "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b></div>"
        )
        == "a"
    )
    assert text_of("<p hidden>x<p>a") == "a"


@pytest.mark.parametrize(
    "rows, expected",
    [
        (
            "<tr><th>Name<th>Age<tr><td>Bartholomew<td>7",
            ["Name         Age", "Bartholomew  7"],
        ),
        (
            "<caption>T<td>a<td><td>b<tbody><tr><td><td>cc<td>d",
            ["T", "a      b", "   cc  d"],
        ),
        (
            "<tr><td colspan=2>wide one<td>x<tr><td>a<td>b<td>y",
            ["wide one  x", "a  b      y"],
        ),
        (
            "<tr><td rowspan=2>tall<td>a<tr><td>b<tr><td>c<td>d",
            ["tall  a", "      b", "c     d"],
        ),
        ("<tr><td>a<br>bbb<td>c<tr><td>鹿<td>é<td>f", ["a    c", "bbb", "鹿   é  f"]),
        (
            "<tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table><td>f",
            ["a  b   c  f", "   dd  e"],
        ),
        ("<tr><td>a</td>stray</tr>", ["stray", "a"]),
    ],
)
def test_aligns_table_cells(rows, expected):
    assert text_of(f"<table>{rows}</table>").split("\n") == expected


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "p b ul ol li table tr td th caption tbody pre div br dd a form".split()
        ),
        max_size=40,
    )
)
def test_visible_words_appear_exactly_once_for_arbitrary_markup(tag_names):
    tags = (
        f"</{name}>" if i % 3 == 2 else f"<{name} colspan=2 rowspan={i % 3}>"
        for i, name in enumerate(tag_names)
    )
    html = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", text_of(html)))) == list(
        range(len(tag_names))
    )


def generate_html_block(rng, words, depth):
    """Return a random HTML block and its expected text lines. Optional end tags are randomly omitted."""

    def generate_children(num_children):
        return [generate_html_block(rng, words, depth - 1) for _ in range(num_children)]

    def wrap_with_optional_end_tag(tag, html):
        return f"<{tag}>{html}" + rng.choice(["", f"</{tag}>"])

    kind = rng.choice(["text", "div", "hidden", "ol", "table"]) if depth else "text"
    if kind == "text":
        first, second = next(words), next(words)
        return (
            f"<div> {first}\n <b>{second}</b><i style='visibility:hidden'>x</i></div>",
            [f"{first} {second}"],
        )
    if kind == "table":
        rows = [generate_children(2) for _ in range(2)]
        width = max(
            (len(line) + 2 for (_, left), _ in rows for line in left), default=0
        )
        line_pairs = (
            pair
            for (_, left), (_, right) in rows
            for pair in zip_longest(left, right, fillvalue="")
        )
        cells = (
            "".join(wrap_with_optional_end_tag("td", html) for html, _ in row)
            for row in rows
        )
        markup = "".join(wrap_with_optional_end_tag("tr", html) for html in cells)
        return f"<table style='display:inline'>{markup}</table>", [
            (a.ljust(width) + b).rstrip() for a, b in line_pairs
        ]
    children = generate_children(rng.randint(1, 3))
    if kind == "ol":
        markup = "".join(wrap_with_optional_end_tag("li", html) for html, _ in children)
        item_lines = (
            (n, i, line)
            for n, (_, lines) in enumerate(children, 1)
            for i, line in enumerate(lines)
        )
        return f"<ol style='display:inline'>{markup}</ol>", [
            ("   " if i else f"{n}. ") + line for n, i, line in item_lines
        ]
    visible_lines = [
        line for _, lines in children for line in lines if kind != "hidden"
    ]
    return f"<div {kind}>{''.join(html for html, _ in children)}</div>", visible_lines


def test_random_pages_match_expected_layout():
    for seed in range(300):
        html, lines = generate_html_block(
            Random(seed), (f"w{i**2}" for i in count()), depth=4
        )
        assert extract_page_text(html, max_column_width=None)[1] == "\n".join(
            lines
        ), seed


@pytest.mark.parametrize(
    "opening",
    ["<div>w ", "<table><tr><td>w ", "<ul><li>w ", "<b></i>w ", "<p>w <!--x-->"],
)
def test_deeply_nested_or_long_pages_preserve_all_visible_words(opening):
    assert text_of(opening * 5_000 + "<p hidden>w").count("w") == 5_000


@pytest.mark.parametrize(
    "opening", ["<div>", "<font>", "<table><tr><td>", "<table><tbody><form><tr><td>"]
)
def test_layout_is_independent_of_nesting_depth(opening):
    body = "<p>one</p>two<ol><li>a<ul><li>b</ul></ol><pre>c\n d</pre><table><tr><td>e<td>f<tr><td>ggg<td>h</table>"
    assert (
        text_of(opening * 3_000 + body)
        == text_of(body)
        == "one\n\ntwo\n\n1. a\n   * b\n\nc\n d\n\ne    f\nggg  h"
    )


def test_aligns_wide_columns_when_width_limit_is_disabled():
    table = f"<table><tr><td>{'x' * 500}<td>y<tr><td>a<td>b"
    assert [
        len(line)
        for line in extract_page_text(table, max_column_width=None)[1].split("\n")
    ] == [503, 503]


def test_output_is_bounded_for_oversized_cells_and_character_references():
    table = (
        f"<table><tr><td colspan=999999999>{'x' * 50_000}<td>y" + "<tr><td>a<td>b" * 500
    )
    assert len(text_of(table)) < 60_000
    assert text_of(f"&#{'9' * 5_000};&#{'0' * 5_000}65;") == "�A"


def test_null_and_empty_pages_return_empty_text(spark):
    pages_df = spark.createDataFrame(
        [(None, "old"), ("", "old"), ("<title> a &amp; b</title>c", "old")],
        ["html", "text"],
    )
    assert collect_tuples(extract_text(pages_df).select("title", "text")) == [
        (None, ""),
        (None, ""),
        ("a & b", "c"),
    ]


def test_extracts_body_words_in_order_from_sample_pages(spark, sample_folder):
    text_by_page_id = {
        row["page_id"]: row["text"] for row in records(page_texts(spark, sample_folder))
    }
    for page in pq.read_table(f"{sample_folder}/pages.parquet").to_pylist():
        body = page["html"].partition("<body>")[2].replace("<li>", " * ")
        assert (
            text_by_page_id[page["page_id"]].split()
            == unescape(re.sub("<[^>]*>", " ", body)).split()
        )
