"""Removal of lines that a site repeats on many of its pages: menus, notices, slogans.

A line is boilerplate relative to its site: the pages of the site that hold it, divided by all pages of
the site. Headers and footers of a part of the site, such as its pages in one language, are on a small
share of the pages only. So are ordinary short sentences, but these stand amid the text; a small share is
therefore enough only for lines at the top or bottom of their pages. Copies and near copies of a page count
as one page, so a text does not turn into boilerplate by being copied. But pages can also be near copies because
they hold little beside a long menu: a short line on most of a site's different texts is boilerplate anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.near_copies import near_copy_roots
from llm.storage import written


#: Characters that a menu entry or notice has at most; longer lines are rather text that near copies share.
SHORT_LINE = 100


def line_hash(line: Column) -> Column:
    """Key under which lines count as the same: white space around a line does not matter. Odd keys are short lines."""
    return F.xxhash64(F.trim(line)).bitwiseOR(F.lit(1)) - (F.length(F.trim(line)) > SHORT_LINE).cast("int")


def different_pages(docs: DataFrame, site: str) -> DataFrame:
    """The different texts of each site: `page`, shared by near copies, and the hashes of the lines in order."""
    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), line_hash)
    texts = (docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.coalesce(lines, F.array()).alias("lines"))
             .dropDuplicates(["site", "text_key"]))
    return texts.join(near_copy_roots(docs), "text_key", "left").select("site", F.coalesce("root", "text_key").alias("page"), "lines")


def pages_with_line(pages: DataFrame, lines: Column | str) -> DataFrame:
    """On how many pages of its site each of the lines is, and in how many different texts."""
    return (pages.select("site", "page", F.explode(F.array_distinct(lines)).alias("line"))
            .groupBy("site", "page", "line").agg(F.count("*").alias("texts"))
            .groupBy("site", "line").agg(F.count("*").alias("pages"), F.sum("texts").alias("texts")))


def leading(lines: Column, frequent: Column) -> Column:
    """The lines before the first one that is not frequent."""
    other = F.array_position(F.transform(lines, lambda x: F.array_contains(frequent, x)), False)
    return F.when(other > 0, F.slice(lines, 1, (other - 1).cast("int"))).otherwise(lines)


def boilerplate_lines(docs: DataFrame, site: str, max_share: float, edge_share: float, min_pages: int) -> DataFrame:
    """Per site the hashes of its boilerplate lines.

    A site cannot have more of them than its average number of lines per page divided by the smaller share.
    """
    pages = written(different_pages(docs, site), "different-pages")
    totals = (pages.groupBy("site", "page").agg(F.count("*").alias("texts"))
              .groupBy("site").agg(F.count("*").alias("total"), F.sum("texts").alias("total_texts")))
    on_most = (F.col("line") % 2 != 0) & (F.col("texts") >= min_pages) & (F.col("texts") > 0.5 * F.col("total_texts"))

    def over(counts: DataFrame, share: float) -> DataFrame:
        enough = (F.col("pages") >= min_pages) & (F.col("pages") > share * F.col("total"))
        return (counts.where(F.col("texts") >= min_pages).join(totals, "site").where(enough | on_most)
                .select("site", "line", "pages", "total", on_most.alias("on_most")))

    frequent = written(over(pages_with_line(pages, "lines"), min(edge_share, max_share)), "frequent-lines")
    # headers and footers can have several lines: an edge goes on as long as its lines are frequent
    edges = pages.join(frequent.groupBy("site").agg(F.collect_list("line").alias("frequent")), "site")
    top = leading(F.col("lines"), F.col("frequent"))
    bottom = leading(F.reverse("lines"), F.col("frequent"))
    at_edges = over(pages_with_line(edges, F.concat(top, bottom)), edge_share)
    anywhere = frequent.where(F.col("on_most") | (F.col("pages") > max_share * F.col("total")))
    return (anywhere.select("site", "line").union(at_edges.select("site", "line"))
            .groupBy("site").agg(F.collect_set("line").alias("boilerplate")))


def drop_site_lines(docs: DataFrame, site: str = "source", max_share: float = 0.08, edge_share: float = 0.01,
                    min_pages: int = 5) -> DataFrame:
    """The same rows and columns, with boilerplate lines taken out of `text`, and `n_chars` set anew.

    Adds `lines_dropped`, in the place of a column of that name. A line must be on `min_pages` different pages
    of its site, and on more than the share `max_share` of them, or at the top or bottom of more than
    `edge_share`. Near copies count as one page; a line of up to SHORT_LINE characters also goes if it is in more
    than half of the site's different texts. Rows without a site form a site of their own. A null text stays null with n_chars 0; a text of boilerplate alone
    becomes empty; every other line stays as it is, blank ones too.
    """
    found = written(boilerplate_lines(docs, site, max_share, edge_share, min_pages), "boilerplate-lines")
    # the rows travel as one column, so that none of theirs can clash with those used here
    rows = docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.split("text", "\n").alias("lines"),
                       F.struct("*").alias("row"))
    kept = F.filter("lines", lambda x: ~F.array_contains("boilerplate", line_hash(x)))
    cleaned = rows.join(found, "site", "left").withColumn(
        "kept", F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(kept))
    dropped = F.coalesce(F.size("lines") - F.size("kept"), F.lit(0))
    text = F.when(dropped > 0, F.array_join("kept", "\n")).otherwise(F.col("row.text"))
    new = {"text": text, "n_chars": F.coalesce(F.length(text), F.lit(0)).cast("bigint")}
    others = [c for c in docs.columns if c != "lines_dropped"]
    return cleaned.select(*[new.get(c, F.col("row")[c]).alias(c) for c in others], dropped.alias("lines_dropped"))


def documents_without_site_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the boilerplate lines of their sources."""
    return drop_site_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
