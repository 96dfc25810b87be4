import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotekeep.llm import queries
from quotekeep.llm.html_text import extract_text, render_page_text
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, get_physical_plan, read_table_rows

CASES = {
    "inline": (
        "a<b>b</b> \n <i> c </i>d&nbsp;&amp;&#x41;&bogus; 1 < 2",
        "ab c d\xa0&A&bogus; 1 < 2",
    ),
    "blocks": (
        "<h1>T</h1>x<div>y</div><div><div>z</div></div><hr>w",
        "T\n\nx\ny\nz\n\nw",
    ),
    "implied paragraph ends": ("<p hidden>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "breaks": ("<br>a<br>b<br><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "head": (
        "<head><title>t</title><meta x><style>p{}</style>shown<body> too",
        "shown too",
    ),
    "scripts": ('<script>var a = "</p><!--";</SCRIPT >b<script>never closed', "b"),
    "comments": ("<!DOCTYPE html><?xml x?>a<!-- <p> -->b<!-->c<!-- open", "abc"),
    "attributes": (
        "<a title='1 > 0' href=x/hidden>a</a><p class=\"hidden\">b",
        "a\n\nb",
    ),
    "hidden": (
        "a<div HIDDEN><p>x</div><i style='color:red; DISPLAY : none !important'>y</i><dialog>z</dialog>b",
        "ab",
    ),
    "template": ("<template><p>x</template>a<video><p>y</video>b", "ab"),
    "visibility": (
        "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b>y</div>",
        "a",
    ),
    "display": (
        "a<span style='display:block'>b</span><div style='display:inline'>c</div>d",
        "a\nb\ncd",
    ),
    "lists": (
        "x<ul><li>a<br>b<li hidden>h<li>c<ol start=9><li>d<li>e<li value=3>f</ol></ul>y",
        "x\n\n- a\n  b\n- c\n  9. d\n  10. e\n  3. f\n\ny",
    ),
    "reversed": ("<ol reversed><li>a<li><li><ul><li>b</ul></ol>", "3. a\n1. - b"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "preformatted": ("a<pre>\r\n  x  <b>y</b>\n\n z</pre>b", "a\n\n  x  y\n\n z\n\nb"),
    "table": (
        "<table><caption>c<td>name<th>n<tr><td>가나다라<td>10<tr><td><td>7</table>",
        "c\nname      n\n가나다라  10\n          7",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>b<td>c<tr><td>d<td>e<td>f</table>",
        "a  b     c\n   d  e  f",
    ),
    "stray table text": (
        "<td>a</td><table><tbody><tr><td>c</td>b</tr></table>",
        "a\n\nb\nc",
    ),
    "layout table": (
        "<table><tr><td><h1>a</h1><td>b<table><td>c<td>d</table></table>",
        "a\n\nb\n\nc  d",
    ),
    "misnested": (
        "<b><p>a</b>b</p></div>c<h1>d<h2>e</h1>f<a href='x",
        "ab\n\nc\n\nd\n\ne\n\nf",
    ),
    "long numbers": ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "�A"),
}
TAG_TEMPLATES = ["<{}>", "</{}>", "<{} colspan=2 rowspan=3>"]
TAGS = (
    "p div b a ul ol li dl dd table caption tbody tr td pre br h1 select option".split()
)


@pytest.mark.parametrize("page, text", CASES.values(), ids=CASES)
def test_renders_expected_text(page, text):
    assert render_page_text(page) == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(TAG_TEMPLATES), st.sampled_from(TAGS)), max_size=40
    )
)
def test_malformed_html_never_drops_or_duplicates_words(tags):
    page = "".join(
        f"{template.format(tag)} w{i} " for i, (template, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render_page_text(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<ul><li>x", "<table><td>x", "<b>x</i>", "<td rowspan=9999>x<tr>", "x<"],
)
def test_deeply_nested_and_long_pages_render_in_linear_time_and_space(piece):
    start_time = time.perf_counter()
    text = render_page_text("<table>" + f"{piece} " * 20_000)
    assert (
        text.count("x") == 20_000
        and len(text) < 1_000_000
        and time.perf_counter() - start_time < 20
    )


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = [(1, None, 0), (None, "", 0), (2, "<p>é", 0), (2, "<p>é", 0)]
    pages_df = documents(spark, rows, "page_id long, html string, text int")
    extracted_df = extract_text(pages_df)
    assert_same_rows(
        extracted_df.collect(),
        [(1, None, ""), (None, "", ""), (2, "<p>é", "é"), (2, "<p>é", "é")],
    )
    assert (
        "Exchange" not in get_physical_plan(extracted_df)
        and extract_text(pages_df.limit(0)).collect() == []
    )


def test_page_texts_query_returns_all_visible_text(spark, typical_folder):
    def normalize(text):
        return re.sub(r"[\s-]", "", text)

    pages = read_table_rows(typical_folder, "pages", "page_id", "html")
    markup_pattern = re.compile("(?s)<head>.*?</head>|<[^>]*>")
    expected = [
        (page_id, normalize(html.unescape(markup_pattern.sub("", page))))
        for page_id, page in pages
    ]
    actual = queries.page_texts(spark, typical_folder).collect()
    assert_same_rows([(row.page_id, normalize(row.text)) for row in actual], expected)
