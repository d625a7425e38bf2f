"""Main text of made-up pages in layouts that differ from the ones the stored pages have."""

from __future__ import annotations

import html
import re
import time

import pytest

from llm.main_text import extract_main_text, fit_element_model, settle
from llm.page_tree import PageTree

STORY = ["A first paragraph with some words, long enough to be read as prose by anyone.",
         "A second one &amp; its reference, which goes on for a while. It has two sentences.",
         "The third paragraph\n   ends  the story, and nothing that follows belongs to it."]
TEXT = "Headline of the story " + " ".join(STORY).replace("&amp;", "&").replace("\n   ends  ", " ends ")
BODY = "<h1>Headline of the story</h1>" + "".join(f"<p>{p}</p>" for p in STORY)
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Link {i}</a></li>' for i in range(6)) + "</ul>"
PAGES = {
    "article": f"<html><body><nav>{MENU}</nav><article>{BODY}</article><footer>&copy; Site</footer></body></html>",
    "divisions": f'<body><div class="navbar">{MENU}</div><div class="post-content">{BODY}</div><div id="footer">Site 2020</div></body>',
    "comments": f'<body><main>{BODY}</main><section id="comments"><div class="comment"><p>I disagree with all of this.</p></div></section></body>',
    "notice": f'<body><div class="cookie-notice"><p>We use cookies. Accept?</p></div><article>{BODY}</article></body>',
    "sidebar": f'<body><article>{BODY}</article><aside><h3>Related</h3>{MENU}</aside></body>',
    "form": f'<body><article>{BODY}</article><form><label>Your mail</label><input><button>Subscribe</button></form></body>',
    "script": f'<body><script>var a = "<p>no</p>";</script><style>p {{}}</style><article>{BODY}</article><!-- <p>hidden</p> --></body>',
    "unclosed": "<body><article><h1>Headline of the story</h1>" + "".join(f"<p><b>{p}</b><br>" for p in STORY) + "</article>",
    "layout named on the body": f'<body class="single has-sidebar header-fixed"><nav>{MENU}</nav><article>{BODY}</article></body>',
    "layout named on a wrapper": f'<body><nav>{MENU}</nav><div class="content-with-sidebar"><div class="has-menu">{BODY}</div></div></body>',
    "names that tell nothing": f'<body><div class="c1">{MENU}</div><div class="c2">{BODY}</div><div class="c1">{MENU}</div></body>',
    "comments without names": f'<body><div class="c2">{BODY}</div><div class="c3">' + "".join(
        f'<div class="c4"><p>I disagree with all of this, number {i}.</p></div>' for i in range(4)) + "</div></body>",
    "advert": f'<body><article>{BODY}<div class="advert">Buy this thing now</div></article></body>',
}


@pytest.fixture(scope="module")
def model(spark, data_root):
    return fit_element_model(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


def test_layouts(model):
    found = {}
    for name, page in PAGES.items():
        tree = PageTree(page)
        found[name] = tree.text(settle(tree.parents, model.margin(tree.features())))
    assert found == dict.fromkeys(PAGES, TEXT)


def test_short_articles_tables_and_other_scripts(model):
    table = "<table><tr><td>Port</td><td>Ships</td></tr><tr><td>Rome</td><td>12</td></tr></table>"
    chinese = "这是第一段文字。它有两个句子，足够长，可以作为正文阅读。" * 3
    cases = {f"<body><nav>{MENU}</nav><article><h1>Short</h1><p>One line only.</p></article></body>": "Short One line only.",
             f"<body><nav>{MENU}</nav><article>{BODY}{table}</article></body>": f"{TEXT} Port Ships Rome 12",
             f"<body><nav>{MENU}</nav><main><h1>标题</h1><p>{chinese}</p><p>{chinese}</p></main><footer>2020</footer></body>": f"标题 {chinese} {chinese}"}
    for page, text in cases.items():
        tree = PageTree(page)
        assert tree.text(settle(tree.parents, model.margin(tree.features()))) == text


def test_stored_pages_keep_their_articles(spark, data_root, model):
    """All stored pages share one template, whose articles a pattern can cut out."""
    rows = extract_main_text(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"), model).collect()
    pages = {row.page_id: row.html for row in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.S)[1]
        assert row.text == " ".join(html.unescape(re.sub("<(?!/?b>)[^>]*>", " ", article).replace("<b>", "").replace("</b>", "")).split())


def test_deep_nesting_is_parsed_in_linear_time():
    started = time.monotonic()
    tree = PageTree("<p><li><div>" * 100_000 + "deep" + "</div></b>" * 100_000)
    assert len(tree.features()) == len(tree.tags) and time.monotonic() - started < 30


def test_stored_and_odd_pages(spark, data_root, model):
    schema = "page_id bigint, url string, html string, text string"
    odd = [(1, None, None, "x"), (None, "u", "", "x"), (3, "u", "no markup at all", "x"), (4, "u", "<p", "x"), (5, "u", "<![x[" * 50, "x"),
           (6, "u", "<div>" * 3000 + "deep", "x"), (6, "u", "<div>" * 3000 + "deep", "x"), (7, "u", "&#xD800;&#0;&bogus;</p></x>", "x"),
           (8, "u", PAGES["article"], "x")]
    rows = extract_main_text(spark.createDataFrame(odd, schema), model).collect()
    assert len(rows) == len(odd) and all(r.n_chars == len(r.text) for r in rows)
    assert {r.text for r in rows if r.page_id in (1, None)} == {""} and [r.text for r in rows if r.page_id == 8] == [TEXT]
    assert extract_main_text(spark.createDataFrame([], schema), model).count() == 0


def test_settled_choices_do_not_contradict():
    parents = [-1, 0, 1, 2, 1, 0]
    assert settle(parents, [-5.0, 3.0, -2.0, 1.0, 2.0, -1.0]).tolist() == [False, True, False, False, True, False]
    assert settle(parents, [-5.0, 3.0, -2.0, 4.0, 2.0, -1.0]).tolist() == [False, True, True, True, True, False]
