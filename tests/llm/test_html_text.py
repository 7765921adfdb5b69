"""Tests for extracting visible text from HTML. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.html_text import render, with_visible_text


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<h1>Head</h1>\n <p>one\n  two<p>three<div>four</div>five",
            "Head\n\none two\n\nthree\n\nfour\nfive",
        ),
        ("un<b>brok</b>en <i> spaced </i> out", "unbroken spaced out"),
        ("a<br>b<br><br>c<br><p>d</br>e", "a\nb\n\nc\n\nd\ne"),
        ("<P><B>open<BR><P>next</p></p>last", "open\n\nnext\n\nlast"),
        ("x<pre>\n  a\n\n   b</pre>y", "x\n\n  a\n\n   b\n\ny"),
        ("1 < 2 &amp; 3 &gt; 2 &copy; &#x41;&bogus;", "1 < 2 & 3 > 2 © A&bogus;"),
        ("<a title='a > b' href=/it's>link</a>", "link"),
        ('<a href="/say"hi"">link</a> and "more"', 'link and "more"'),
        (
            "<div style='display:inline'>a</div>b<span style='display:block'>c</span>",
            "ab\nc",
        ),
        ("said<blockquote>one<p>two</blockquote>", "said\n\n  one\n\n  two"),
        ("cut <a href='x", "cut"),
    ],
)
def test_renders_blocks_and_whitespace(source, text):
    assert render(source)[1] == text


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            '<head><title>t</title><script>var a="</p><!--";</script><style>p{}</style>body',
            "body",
        ),
        (
            "a<!-- <p>no -->b<![CDATA[no]]><?no?>c<template><p>no</template>d<!-- never closed",
            "abcd",
        ),
        ("<p hidden>no<p>yes<span style='DISPLAY: none !important'>no</span>", "yes"),
        ("<ul><li hidden>no<li>yes</ul>", "- yes"),
        (
            "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>",
            "yes",
        ),
        (
            "<b style='opacity:0.0'>no</b><b style='font-size:0px'>no</b><b style='opacity:0.5'>yes</b>",
            "yes",
        ),
        (
            "<details><summary>yes</summary>no<p>no</details><details open>too</details><dialog>no</dialog>",
            "yes\ntoo",
        ),
        (
            "<style>.a,#b{display:none} .c{display:block}</style><i class=a>no</i><p id=b>no<p class='c a'>yes",
            "yes",
        ),
        (
            "<style>@media print{i{display:none} p{display:none}}</style><p aria-hidden=true>yes",
            "yes",
        ),
        ("<div hidden><div>no</div>no</span></div>yes", "yes"),
        (
            "<style>p{display:none!important} #a{display:block}</style><p id=a style='display:block'>no</p>yes",
            "yes",
        ),
        (
            "<input placeholder=Find><input type=submit value='A&amp;B'><input type=HIDDEN value=no>",
            "Find A&B",
        ),
        (
            "<p style='position:absolute;left:-9999px'>no<p style='position:fixed;top:-999em'>no<p>yes",
            "yes",
        ),
        (
            "<b style='left:-9999px'>yes</b> <b style='position:relative;top:-2px'>too</b>",
            "yes too",
        ),
        (
            "<template><style>p{display:none}</style></template><style media=print>p{display:none}</style><p>yes",
            "yes",
        ),
        (
            "<style media='print, Screen'>i{opacity:0}</style><style media>b{opacity:0}</style>yes<i>no</i><b>no",
            "yes",
        ),
        (
            "<style>a{color:red /* cut</style><style><!-- i{display:none} --></style><i>no</i>yes",
            "yes",
        ),
    ],
)
def test_renders_only_visible_content(source, text):
    assert render(source)[1] == text


@pytest.mark.parametrize(
    ("source", "lines"),
    [
        (
            "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>",
            ["- a", "  9. b", "  10. c", "      d", "- e"],
        ),
        ("<ol reversed><li>a<li>b<li value=7>c</ol>", ["3. a", "2. b", "7. c"]),
        ("<ol type=a start=26><li>x<li>y<li value=0>z</ol>", ["z. x", "aa. y", "0. z"]),
        (
            "<ol type=I start=3><li>x<li>y<li value=1994>z</ol>",
            ["III. x", "IV. y", "MCMXCIV. z"],
        ),
        ("<dl><dt>term<dd>meaning<dt>next</dl>", ["term", "  meaning", "next"]),
        (
            "<table><th>Item<th>Price<tr><td>Teapot<td>9<tr><td><td>10",
            ["Item    Price", "Teapot  9", "        10"],
        ),
        ("<table><tr><td>日本<td>x<tr><td>abcd<td>y</table>", ["日本  x", "abcd  y"]),
        (
            "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>d</table>",
            ["a  wide cell  z", "   b  c       d"],
        ),
        ("<table><tr><td>a<br>bb<td>c</table>", ["a   c", "bb"]),
        (
            "<table><caption>Cap</caption><tfoot><td>f<tbody><td>b<thead><td>h</table>",
            ["Cap", "h", "b", "f"],
        ),
        (
            "<table>stray<tr><td><table><td>a<td>b</table><td>c</table>",
            ["stray", "a  b  c"],
        ),
        ("<table><td>menu<td><p>a<p>b<p>c</table>", ["menu", "a", "", "b", "", "c"]),
    ],
)
def test_renders_lists_and_tables(source, lines):
    assert render(source)[1].split("\n") == lines


def test_page_title_ignores_svg_and_template_titles():
    assert render("<svg><title>Icon</title></svg>text") == (None, "text")
    assert render("<template><title>Draft</title></template><title>Page</title>") == (
        "Page",
        "",
    )


TAGS = "p div b a ul ol li dd table tr td th tbody caption colgroup pre h1 br select option button".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<{}>", "</{}>", "<{} colspan=300 rowspan=2>"]),
            st.sampled_from(TAGS),
        )
    )
)
def test_malformed_html_renders_each_visible_word_exactly_once(tags):
    source = "".join(
        f"{template.format(tag)} w{i} " for i, (template, tag) in enumerate(tags)
    )
    words = [word for word in render(source)[1].split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{i}" for i in range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<table>", "<table><tbody><tr><i>"],
)
def test_handles_deeply_nested_html(opening):
    assert render(f"{opening}word " * 5000)[1].count("word") == 5000


@pytest.mark.parametrize(
    "junk",
    ["<", "<a ", '<a b="', "<a b='c' ", "<!--", "&#99999", "9", "<style>{", "= "],
)
def test_renders_pathological_input_in_linear_time(junk):
    assert render("start &#" + junk * 200_000)[1].startswith("start")


def test_adds_title_and_text_to_every_row(spark):
    page = "<title> A &amp;\n B </title><p>Hello"
    rows = [
        (1, page, "mine"),
        (1, page, "mine"),
        (2, None, None),
        (3, "", "mine"),
        (4, "<p>ab" * 100_000, "mine"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(map(tuple, with_visible_text(pages_df).drop("html").collect())) == [
        (1, "Hello", "A & B"),
        (1, "Hello", "A & B"),
        (2, "", None),
        (3, "", None),
        (4, "\n\n".join(["ab"] * 100_000), None),
    ]
    assert with_visible_text(pages_df.limit(0)).collect() == []
