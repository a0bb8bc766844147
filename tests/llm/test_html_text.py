"""Tests for separating article text from page boilerplate. All pages and comments are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridemeter.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_article_text,
    smooth,
)
from ridemeter.llm.jobs import page_articles, read_table
from tests.llm.made_up import to_sorted_tuples, generate_text, with_extra_columns
from tests.made_up import table

BLOCKS = ["A heading", generate_text(1, 90), "Short.", generate_text(2, 60), "The end."]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9)) + "</ul>"
)
COMMENT_BODY = f"<p>{generate_text(3, 200)}</p>"
COMMENT = f'<div class="x"><div><b>Someone</b> wrote</div>{COMMENT_BODY}<a href="#">Answer</a></div>'

PAGES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f'<section id="comments"><article>{COMMENT_BODY}</article></section></main>'
    f"<aside>{COMMENT_BODY}</aside><footer>Legal",
    "named": f'<div class="cookie-notice">{COMMENT_BODY}</div><div class="page has-sidebar">'
    f'<div id="story">{ARTICLE}</div><div class="rightSidebar">{COMMENT_BODY}</div></div>',
    "anonymous": f"<div>{MENU}</div><div>Buy <b>now</b></div><div><div>{ARTICLE}</div>"
    f"<div><h3>More</h3>{MENU}</div></div><div><span>All</span> <span>rights</span> reserved</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Weather: <i>fair</i><tr><td>Imprint</table>",
    "unwrapped": f"<body><div>Welcome</div>{MENU}{ARTICLE}{MENU}<div>Imprint</div></body>",
    "one form": f'<form><div class="sidebar-layout">{MENU}<div>{ARTICLE}</div></div></form>',
    "interrupted": "<article>"
    + ARTICLE.replace(
        "<p>Short",
        f'<div class="ad">Buy</div><form>Sign up<input></form>{MENU}<p hidden>x<p>Short',
    )
    + '<script>var end = "</p>";</script><style>p {}</style><!-- note -->'
    + '<div class="share">Share</div></article>',
    "own header": f"<article><header>{ARTICLE.replace('</h1>', '</h1><p>By someone</p></header>')}</article>",
    "nameless comments": f'<div class="a"><div class="b">{ARTICLE}<div class="c">Buy more fish</div></div>'
    f'<div class="d"><h3>2 opinions</h3>{COMMENT}{COMMENT}</div></div><div class="e">{COMMENT_BODY}{MENU}</div>',
    "headline above": "<h1>Site</h1>"
    + ARTICLE.replace("</h1>", "</h1><div>By someone</div><div>")
    + "</div><div>Imprint</div>",
    "sections": f"<div>{MENU}<div><section>{ARTICLE.replace('<p>Short', '</section><section><p>Short')}"
    "</section></div>Imprint</div>",
    "no paragraphs": f"<div>{MENU}</div><div>{ARTICLE.replace('p>', 'div>')}</div><div>Imprint</div>",
    "unclosed": f"<title>Title</title></span></div><article>{ARTICLE.replace('</p>', '<b><br>')}",
}
TAGS = "html body main article header section div p h1 li td a br nav form script svg".split()
HTML_FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", '<{} class="ad" href>', "<{}>word ")
]
HTML_FRAGMENTS += [
    "<",
    "<!",
    "<![",
    "<?",
    "<!--",
    "&",
    "&#",
    "&#" + "9" * 5000,
    " ",
    generate_text(4, 20),
]


@pytest.mark.parametrize("kind", PAGES)
def test_extracts_article_without_boilerplate(kind):
    assert extract_article_text(PAGES[kind]).split("\n\n") == BLOCKS


SPLIT_ARTICLES = {
    "named": '{h1}<div class="intro">{first}</div><div class="body">{second}</div>',
    "nameless": "{h1}<div>{first}</div><div>{second}</div>",
    "headline inside": '<div class="intro">{h1}{first}</div><div class="body">{second}</div>',
    "wrapped": '<div class="intro"><div>{h1}{first}</div></div><div class="body"><div>{second}</div></div>',
    "interrupted": '{h1}<div class="intro">{first}</div><div class="ad">{ad}</div>{menu}<div>{second}</div>',
    "with links": '{h1}<div class="intro">{first}{menu}</div><div class="body">{second}{menu}</div>',
}


@pytest.mark.parametrize("kind", SPLIT_ARTICLES)
@pytest.mark.parametrize("cut", [2, 5])
def test_extracts_full_article_split_across_different_containers(kind, cut):
    texts = [generate_text(seed, 60) for seed in range(7)]
    first, second = (
        "".join(f"<p>{text}</p>" for text in part)
        for part in (texts[:cut], texts[cut:])
    )
    article_html = SPLIT_ARTICLES[kind].format(
        h1="<h1>News</h1>", first=first, second=second, ad=COMMENT_BODY, menu=MENU
    )
    page = f"<div>{MENU}</div><div>{article_html}<div>{COMMENT}{COMMENT}</div></div><div>Imprint</div>"
    assert extract_article_text(page).split("\n\n") == ["News", *texts]


def test_decodes_entities_and_collapses_whitespace():
    page = "<p> Fish &amp;\n\tch<b>ip</b>s&nbsp;&#8364;5 &lt;p&gt;<br>to go </p><p>one<br> <br>two</p>"
    assert extract_article_text(page) == "Fish & chips €5 <p> to go\n\none\n\ntwo"


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_smoothing_preserves_sum_and_threshold_separates_two_clusters():
    assert smooth(np.array([0, 0, 0, 7.0, 0, 0, 0])).sum() == pytest.approx(7)
    assert cluster_threshold(np.array([1, 40, 0, 2, 55, 47.0])) == 40


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(seed, 30) for seed in range(3000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU}</nav><![broken <", ""),
        (None, "just text", "just text"),
        (4, '<p>cut short <a href="/some', "cut short"),
        (5, "<div>" * 5000 + "deep", "deep"),
        *[(6, "<p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs))] * 2,
    ]
    pages_df = with_extra_columns(
        table(spark, "page_id long, html string", [case[:2] for case in cases]),
        ["text"],
    )
    assert to_sorted_tuples(extract_main_text(pages_df).collect()) == to_sorted_tuples(
        cases
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_from_every_sample_page(spark, sample_dir):
    def reference_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (page_id, url, reference_article(page), len(reference_article(page)))
        for page_id, url, page in pages
    ]
    assert to_sorted_tuples(
        page_articles(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
