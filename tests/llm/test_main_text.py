"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest

from joblake.llm import queries
from joblake.llm.main_text import ScoredPage, extract_main_text
from joblake.operators.frames import create_local_df
from tests.llm.support import (
    clashing_columns_preserved,
    generate_text,
    read_parquet_rows,
    sorted_tuples,
    with_clashing_columns,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
NOISE = generate_text(3, 200)
BODY_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
MENU_HTML = "<ul>" + "<li><a href='/x'>Elsewhere</a>" * 4 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article><h1>Title</h1>{BODY_HTML}</article><aside>{NOISE}</aside>",
        f"<main><article><header><h1>Title</h1></header><div>{BODY_HTML}</div><footer>Tags</footer></article></main>",
        f"<div class='post'><h1>Title</h1><div class='text'>{BODY_HTML}</div></div><div id='comments'><p>{NOISE}</div>",
        f"<article><h1>Title</h1><p>{FIRST}<div class='adSlot'>Buy</div><form>Mail</form><p>{SECOND}</p>{MENU_HTML}",
        f"<div class='cookie-bar'>We use them.</div><table><tr><td>{MENU_HTML}<td class=c><h1>Title</h1>{BODY_HTML}</table>",
        f"<form><div class='has-sidebar'><div class=story><h1>Title</h1>{BODY_HTML}</div><div>{MENU_HTML}</div></div></form>",
        f"<article><h1>Title</h1><section><p>{FIRST}</section><section><p>{SECOND}</section></article><p>Imprint",
        f"<TITLE>T</TITLE><H1>Title</H1>{BODY_HTML}<script>a='</p>'</script><!-- <p>x --><div hidden>{NOISE}</div><p",
        f"<article><h1>Title</h1>{BODY_HTML}<section class=comments><article><p>{NOISE}</article></section></article>",
        f"<div>{MENU_HTML}</div><div><h1>Title</h1>{BODY_HTML}</div><div><p>{generate_text(4, 30)}</div><div>Imprint</div>",
        f"<div id=page><div>Welcome</div><div><h1>Title</h1>{BODY_HTML}</div><div><h3>More</h3><p>{generate_text(4, 30)}</div>",
        f"<div class=text><h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div></div><div>Imprint</div>",
        f"<font>Welcome<article><h1>Title</h1><p>{FIRST}</font></p><p>{SECOND}</p></article>",
        f"<article><h1>Title</h1><p>{FIRST} <span class=ad><span>Buy</span> now</span><p>{SECOND}</article>",
        f"<article><h1>Title</h1>{BODY_HTML}<div style='visibility: hidden'>{NOISE}</div></article>",
    ],
    ids=range(15),
)
def test_removes_boilerplate(page):
    assert ScoredPage(page).extract([])["text"] == f"Title\n\n{FIRST}\n\n{SECOND}"


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p title='a>b'> a<b>b</b>\n c<br>d &amp;lt; &#233;&nbsp;1 < 2<p><p><ul><li>x<li>y</ul>end &#"
    assert (
        ScoredPage(page + "9" * 5000).extract([])["text"]
        == "ab c d &lt; é 1 < 2\n\nx\n\ny\n\nend �"
    )


def test_preserves_comments_in_highlighted_code():
    page = "<article><pre>x = 1 <span class=comment># one</span></pre><p>Or <code>y <i class='token comment'>#2</i>"
    assert ScoredPage(page).extract([])["text"] == "x = 1 # one\n\nOr y #2"


def test_selects_content_path_per_host_template(spark):
    def make_article_case(seed, css_class, extra_html=""):
        text = generate_text(seed, 80)
        return (
            f"<div class={css_class}><h1>Title</h1><p>{text}</div>{extra_html}",
            f"Title\n\n{text}",
        )

    teaser = f"<div class=news><p>{generate_text('teaser', 15)}</div>"
    cases = [make_article_case(seed, "news") for seed in range(6)] + [
        make_article_case(seed, "essay", teaser) for seed in range(6, 9)
    ]
    pages_df = create_local_df(
        spark,
        [("https://one.example/", page_html) for page_html, _ in cases],
        "url string, html string",
    )
    assert sorted_tuples(
        extract_main_text(pages_df).select("html", "text").collect()
    ) == sorted_tuples(cases)


def test_extracts_articles_from_rare_host_templates(spark):
    def make_article_case(seed, css_class, extra_html=""):
        text = generate_text(seed, 80)
        return (
            f"<div class={css_class}><h1>Title</h1><p>{text}</div>{extra_html}",
            f"Title\n\n{text}",
        )

    teaser = f"<div class=news><p>{generate_text('teaser', 15)}</div>"
    replies = f"<div class=talk><p>{NOISE}</div>"
    cases = [
        make_article_case(seed, "news", "<div class=talk></div>") for seed in range(40)
    ]
    cases += [make_article_case(seed, "news", replies) for seed in range(40, 42)]
    cases += [make_article_case(seed, "essay", teaser) for seed in range(42, 45)] + [
        make_article_case(45, "essay", teaser + replies)
    ]
    cases += [
        make_article_case(seed, "recipe", "<div class=news></div>")
        for seed in range(46, 48)
    ]
    cases += [make_article_case(48, "letter", "<div class=talk></div>")]
    pages_df = create_local_df(
        spark,
        [("https://one.example/", page_html) for page_html, _ in cases],
        "url string, html string",
    )
    assert sorted_tuples(
        extract_main_text(pages_df).select("html", "text").collect()
    ) == sorted_tuples(cases)


def test_empty_article_does_not_fall_back_to_boilerplate():
    content_path = ScoredPage(f"<div class=a>{BODY_HTML}</div>").best_path()
    assert (
        ScoredPage(f"<div class=a></div><div class=b><p>{NOISE}</div>").extract(
            [content_path]
        )["text"]
        == ""
    )


def test_prefers_host_majority_path_and_handles_edge_cases(spark):
    def make_page(seed, reply_words):
        return f"<div class='a a-{seed}'><p>{generate_text(seed, 40)}</div><div class='b'><p>{generate_text(-seed, reply_words)}"

    cases = [
        (f"https://www.one.example/{seed}", make_page(seed, 5), generate_text(seed, 40))
        for seed in range(1, 5)
    ]
    cases += [
        ("http://ONE.example:80/5", make_page(5, 300), generate_text(5, 40)),
        cases[0],
    ]
    cases += [
        (
            "https://one.example/other-template",
            f"<section>{BODY_HTML}",
            f"{FIRST}\n\n{SECOND}",
        )
    ]
    cases += [
        (url, make_page(6, 300), generate_text(-6, 300))
        for url in ("https://two.example/", None, "no url")
    ]
    cases += [
        ("https://one.example/", empty_page, "")
        for empty_page in (None, "", f"<nav>{MENU_HTML}</nav><div class=ad>Buy</div>")
    ]
    cases += [
        (
            "https://three.example/",
            "<div><b>" * 20_000 + "<p>deep" * 20_000,
            "\n\n".join(["deep"] * 20_000),
        )
    ]
    rows = [(url, page_html, "replaced") for url, page_html, _ in cases]
    pages_df = create_local_df(spark, rows, "url string, html string, text string")
    result = extract_main_text(with_clashing_columns(pages_df)).collect()

    assert sorted_tuples(row[:3] for row in result) == sorted_tuples(
        cases
    ) and clashing_columns_preserved(result)
    assert all(row.n_chars == len(row.text) for row in result)
    assert (
        next(row.path for row in result if row.url == "http://ONE.example:80/5")
        == "body/div.a"
    )


def test_html_extraction_report_returns_article_text_blocks(spark, sample_dir):
    expected = []
    for page_id, url, page_html in read_parquet_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted_tuples(
        queries.html_extraction(spark, sample_dir).collect()
    ) == sorted_tuples(expected)
