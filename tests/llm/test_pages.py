from __future__ import annotations

import re
from html import unescape

import pytest

from modmetrics.llm.pages import extract_main_text, fit_pages, kept_blocks, main_texts

#: Made-up sentences for page texts.
TALK = "The committee met on Tuesday to discuss the plan. It was a long meeting, and many people spoke. "


@pytest.fixture(scope="module")
def trees():
    return fit_pages([])


def test_articles_of_the_sample_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    html = {r["page_id"]: r["html"] for r in pages.collect()}
    rows = extract_main_text(pages).collect()
    assert len(rows) == len(html)
    for r in rows:
        article = re.search(r"(?s)<article>(.*?)</article>", html[r["page_id"]])[1]
        want = " ".join(unescape(re.sub(r"<[^>]+>", "", re.sub(r"</?(p|h1|br)[^>]*>", "\n", article))).split())
        assert r["text"] == want and r["n_chars"] == len(want)


def test_other_blocks_are_left_out_wherever_they_are(trees):
    page = (
        "<div class='site-header'><a href=/>Home</a></div><div class='cookie-notice'><p>We use cookies.</p></div>"
        f"<div class='content'><h1>Title</h1><p>{TALK}&amp;  <b>bo</b>ld</p><form><label>Email</label><input></form>"
        f"<script>var a='<p>no</p>'</script><p>{TALK}</p></div><div id='comments'><p>{TALK}</p></div>"
        f"<aside><p>Related: {TALK}</p></aside><footer>All rights reserved</footer>"
    )
    assert main_texts([page], trees) == [f"Title {TALK}& bold {TALK}".strip()]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<svg-icon></svg-icon>", ""),
        ("<title-bar>Part one</title-bar>", "Part one"),
        ("<template-card></template-card><script-note></script-note>", ""),
        *((f"<{tag}>", "") for tag in ("object", "canvas", "svg", "math", "select", "iframe", "textarea")),
        ("<svg><svg><text>a</text></svg><text>b</text></svg>", ""),
        ("<object><svg></object>", ""),
        ("<script>'<p>no</p>'</script><STYLE >p {}</style >", ""),
        ("<math><mi>x</mi><mo>=</mo><mn>1</mn></math>", "x=1"),
    ],
)
def test_text_after_embedded_elements_is_kept(trees, markup, text):
    page = f"<article><p>{TALK}{markup} {TALK}</p><p>{TALK}<svg><text>label</text></svg></p></article>"
    assert main_texts([page], trees) == [" ".join(f"{TALK}{text} {TALK}{TALK}".split())]


def test_many_unclosed_elements(trees):
    page = "<article>" + "<p>word<svg><iframe><title>" * 20_000
    assert main_texts([page], trees)[0].count("word") == 20_000


def test_odd_pages(spark, trees):
    assert main_texts(["", "<", "<p", "</p></div>", "<!-- open", "<script>x"], trees)[0] == ""
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<p>x"), (4, "u", "<div>" * 3000 + "deep" + "</div>" * 3000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "2 as id")
    got = {r["page_id"]: r["text"] for r in extract_main_text(df, trees).collect()}
    assert got[1] == got[2] == "" and len(got) == 4
    assert extract_main_text(df.where("false")).count() == 0


def test_no_block_is_kept_inside_a_dropped_one():
    parents = [-1, 0, 1, 1, 0, 4]
    keep = kept_blocks([0, -5, 1, 1, 2, -1], parents)
    assert keep == [True, False, False, False, True, False]
    assert kept_blocks([0, -1, 1, 3, 2, -1], parents)[:4] == [True, True, True, True]


def test_headers_and_names_that_only_contain_a_known_word():
    prose = "The plan of the river and the stone. " * 8
    page = (
        f"<body><header><p>Daily News since 1901</p></header><nav><a href=/>Home</a></nav><article><header><h1>Rivers</h1></header><p>{prose}</p>"
        f"<div class='form-factor'><p>First {prose}</p></div><div class=search-results-explained><p>Second {prose}</p></div>"
        f"<div class='site-footer'><p>Third {prose}</p></div></article></body>"
    )
    (text,) = main_texts([page], fit_pages([]))
    assert text.startswith("Rivers The plan")
    assert "Daily" not in text and "Home" not in text and "Third" not in text
    assert "First" in text and "Second" in text
