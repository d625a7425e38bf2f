"""Main text of web pages: boosted trees judge each element, and a pass over the tree settles conflicts.

The trees learn from the pages themselves, put into many layouts: their paragraphs and link texts are
dealt into articles, menus, sidebars, notices, forms and comments whose markup varies, so that it is known
which elements are main text and no single mark of one template decides.
"""

from __future__ import annotations

import html as markup
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.batches import small_batches
from llm.boosted_trees import BoostedTrees
from llm.page_tree import PageTree

EXTRACTED = "page_id bigint, url string, text string, n_chars bigint"
MARK = "data-main"


NAME = re.compile(r' (?:class|id)="[^"]*"')


class LayoutMaker:
    """Writes pages in varying layouts from given paragraphs; data-main marks what is main text."""

    def __init__(self, paragraphs: list[str], seed: int = 5):
        self.random, self.paragraphs = random.Random(seed), paragraphs

    def some(self, *choices: str) -> str:
        return self.random.choice(choices)

    def words(self, most: int) -> str:
        words = self.random.choice(self.paragraphs).split()
        start = self.random.randrange(len(words))
        return markup.escape(" ".join(words[start:start + self.random.randint(1, most)]))

    def links(self) -> str:
        items = [f'<a href="/">{self.words(3)}</a>' for _ in range(self.random.randint(2, 9))]
        return self.some("<ul><li>" + "</li><li>".join(items) + "</li></ul>", " ".join(items))

    def unnamed(self, block: str) -> str:
        """The same block with names that tell nothing."""
        return NAME.sub(lambda _: f' class="c{self.random.randrange(40)}"', block)

    def aside(self) -> str:
        """Something that is not main text, wherever it stands; lists of links and comments may lack a telling name."""
        kind = self.some("nav", "side", "note", "ad", "form", "talk", "share")
        block = self.named_aside(kind)
        return self.unnamed(block) if kind in ("nav", "share", "talk") and self.random.random() < 0.4 else block

    def named_aside(self, kind: str) -> str:
        if kind == "nav":
            return self.some(f"<nav>{self.links()}</nav>", f'<div class="{self.some("menu", "navbar", "breadcrumbs", "nav-links")}">{self.links()}</div>')
        if kind == "side":
            inner = self.links() if self.random.random() < 0.6 else f"<h3>{self.words(4)}</h3><p>{self.words(30)}</p>"
            return self.some(f"<aside>{inner}</aside>", f'<div id="{self.some("sidebar", "related", "widget")}">{inner}</div>')
        if kind == "note":
            return f'<div class="{self.some("cookie-notice", "alert", "newsletter", "consent-banner", "notice")}"><p>{self.words(25)}</p></div>'
        if kind == "ad":
            return f'<{(tag := self.some("div", "section"))} class="{self.some("ad", "ads", "advert", "sponsored", "promo")}">{self.words(25)}</{tag}>'
        if kind == "form":
            return f'<form action="/"><label>{self.words(4)}</label><input name="q"><p>{self.words(12)}</p><button>{self.words(2)}</button></form>'
        if kind == "share":
            return f'<div class="{self.some("share", "social", "tags", "byline-share")}">{self.links()}</div>'
        talk = "".join(f'<div class="comment"><p>{self.words(60)}</p></div>' for _ in range(self.random.randint(1, 6)))
        return f'<{(tag := self.some("section", "div"))} {self.some("id", "class")}="{self.some("comments", "replies", "discussion")}">{talk}</{tag}>'

    def table(self) -> str:
        rows = [f"<tr {MARK}>" + "".join(f"<td {MARK}>{self.words(4)}</td>" for _ in range(3)) + "</tr>" for _ in range(self.random.randint(2, 6))]
        return f"<table {MARK}>{''.join(rows)}</table>"

    def article(self) -> str:
        blocks = [f"<h1 {MARK}>{self.words(12)}</h1>"]
        for _ in range(self.random.choice([0, 1, 1, 2, 3, 5, 8, 14])):
            text = markup.escape(self.random.choice(self.paragraphs))
            blocks.append(self.some(f"<p {MARK}>{text}</p>", f"<p {MARK}>{text}", f"<p {MARK}><b {MARK}>{text}</b><br></p>",
                                    f"<p {MARK}>{text} <a {MARK} href='/'>{self.words(3)}</a> {self.words(9)}</p>",
                                    f"<ul {MARK}><li {MARK}>{self.words(12)}</li><li {MARK}>{self.words(12)}</li></ul>",
                                    f"<blockquote {MARK}>{text}</blockquote>", self.table(), f"<h2 {MARK}>{self.words(6)}</h2>"))
        if self.random.random() < 0.3:
            blocks.insert(self.random.randrange(1, len(blocks) + 1), self.aside())
        inner = "".join(blocks)
        name = self.some("post", "article-body", "entry-content", "story", "content", "main-text", "text")
        return self.some(f"<article {MARK}>{inner}</article>", f"<main {MARK}>{inner}</main>", f'<div {MARK} class="{name}">{inner}</div>',
                         f"<main><article {MARK}>{inner}</article></main>", f'<div {MARK} id="{name}">{inner}</div>', inner)

    def page(self) -> str:
        before, after = ([self.aside() for _ in range(self.random.randint(0, 3))] for _ in range(2))
        top = self.some("", f"<header>{self.words(5)}{self.links()}</header>", f'<div class="header"><h2>{self.words(4)}</h2></div>')
        end = self.some("", f"<footer>&copy; {self.words(12)}</footer>", f'<div id="footer"><p>{self.words(15)}</p>{self.links()}</div>')
        middle = "".join([*before, self.article(), *after])
        wrapper = self.some("wrapper", "container", "page", "row", "has-sidebar", "content-with-sidebar", "header-fixed", "with-menu layout", "c7")
        middle = self.some(middle, f'<div class="{wrapper}">{middle}</div>', f'<div id="{wrapper}"><div>{middle}</div></div>')
        return f"<html><head><title>{self.words(8)}</title></head><body>{top}{middle}{end}</body></html>"


class MarkedTree(PageTree):
    """A tree that also remembers which elements are marked as main text."""

    def __init__(self, html: str):
        self.marked = {0: False}
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        known = len(self.tags)
        super().handle_starttag(tag, [(k, v) for k, v in attrs if k != MARK])
        if len(self.tags) > known:
            self.marked[known] = any(k == MARK for k, _ in attrs)


def fit_element_model(pages: DataFrame, sample_pages: int = 200, layouts: int = 1600) -> BoostedTrees:
    """Learn to judge elements from `layouts` written pages with the texts of `sample_pages` pages.

    A hash of the page chooses them, so neither the order of the rows nor copies of a page matter.
    """
    pages = pages.where("html is not null").select(F.xxhash64("html").alias("key"), "html")
    keys = [row.key for row in pages.select("key").distinct().orderBy("key").limit(sample_pages).collect()]
    rows = pages.where(F.col("key").isin(keys)).groupBy("key").agg(F.first("html").alias("html")).orderBy("key").collect()
    runs = {run.strip() for row in rows for node, run in PageTree(row.html).runs if node >= 0}
    maker = LayoutMaker(sorted(run for run in runs if run) or ["text"])
    trees = [MarkedTree(maker.page()) for _ in range(layouts)]
    labels = np.array([tree.marked[node] for tree in trees for node in range(len(tree.tags))], float)
    return BoostedTrees().fit(np.vstack([tree.features() for tree in trees]), labels)


def settle(parents: list[int], margins: np.ndarray) -> np.ndarray:
    """The likeliest set of main-text elements that is free of contradictions.

    Outside the main text, an element may hold main text. Within it, an element may be left out, and then
    all below it is left out too. Log-odds are added up from the leaves, then decided from the top.
    """
    margins = np.clip(margins, -8, 8).tolist()
    n = len(parents)
    within, outside = list(margins), [0.0] * n  # best gain below an element that is main text, or is not
    for node in range(n - 1, 0, -1):
        up = parents[node]
        within[up] += max(within[node], 0.0)
        outside[up] += max(within[node], outside[node])
    kept, dropped = [within[0] > outside[0]] * n, [False] * n
    for node in range(1, n):
        up = parents[node]
        dropped[node] = dropped[up] or kept[up] and within[node] <= 0
        kept[node] = not dropped[node] and (kept[up] or within[node] > outside[node])
    return np.array(kept)


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    White space within a block becomes one space, blocks are joined by one space, character references are
    decoded. A null or empty page, or one without main text, gives an empty text. Repeated rows are kept;
    other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html", 1 << 20):
            trees = [PageTree(html or "") for html in batch["html"].to_pylist()]
            margins = model.margin(np.vstack([tree.features() for tree in trees]))
            ends = np.cumsum([len(tree.tags) for tree in trees])
            texts = [tree.text(settle(tree.parents, part)) for tree, part in zip(trees, np.split(margins, ends[:-1]))]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(extract, EXTRACTED)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all web pages."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return extract_main_text(pages, fit_element_model(pages))
