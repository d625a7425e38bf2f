"""Web pages as trees of elements, with the numbers that tell articles from the rest of a page."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg iframe object canvas select option textarea button".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that a start tag of the same group closes, up to the nearest of the elements named second.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
NAMED = ("class", "id", "role", "itemprop", "aria-label")
WORD = re.compile(r"[a-z]+")
#: Names that page authors give to main text, and to what surrounds it.
CONTENT_NAMES = frozenset("article articlebody body content entry main post story text".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement alert aside author banner bar bottom breadcrumb breadcrumbs byline comment comments consent "
    "contentinfo cookie cookies copyright disclaimer discussion dialog disqus footer form header links login masthead menu meta "
    "modal nav navbar navigation newsletter notice notification pager pagination popup privacy promo promoted recommended related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar top widget".split())

#: `other_*` describe the nearest element, itself or above, whose name says that it is no main text: a wrapper called
#: `has-sidebar` holds most of the page and its title. `title_*` tell where the page's title is, seen from the element.
FEATURES = ["log_chars", "link_share", "log_chars_per_tag", "page_share", "depth", "log_siblings", "place", "stops_per_char",
            "named_content", "above_content", "other_up", "other_share", "other_title", "paragraph_share", "fields", "sibling_share",
            "heading", "title_up", "title_before", "log_like_siblings"]


class PageTree(HTMLParser):
    """Elements in page order with parent and subtree, and the runs of text in them.

    Missing end tags are supplied the way browsers do for paragraphs, list items and table cells.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths, self.names = ["page"], [-1], [0], [()]
        self.runs: list[tuple[int, str]] = []
        self.open, self.hidden = [0], 0
        self.places: dict[str, list[int]] = defaultdict(list)  # where in `open` the elements of each tag are
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.runs.append((-1, " "))
            self._close_implied(tag)
        if tag in VOID:
            return
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.depths.append(len(self.open))
        named = attrs and tag not in ("html", "body")  # their names describe the layout
        self.names.append((tag, *WORD.findall(" ".join([v for k, v in attrs if k in NAMED and v]).lower())) if named else (tag,))
        self.places[tag].append(len(self.open))
        self.open.append(node)
        self.hidden += tag in HIDDEN

    def _close_implied(self, tag: str) -> None:
        if tag == "body":
            self._pop_to({"head"}, set())
        group, limits = CLOSED_BY.get(tag, ({"p"}, {"td", "th", "button", "table"}))
        self._pop_to(group, limits)

    def _innermost(self, tags: set[str]) -> int:
        return max([places[-1] for tag in tags if (places := self.places.get(tag))], default=0)

    def _pop_to(self, group: set[str], limits: set[str]) -> None:
        while (at := self._innermost(group)) > self._innermost(limits):
            self._pop(at)

    def _pop(self, at: int) -> None:
        for node in self.open[at:]:
            self.places[self.tags[node]].pop()
            self.hidden -= self.tags[node] in HIDDEN
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.runs.append((-1, " "))
        if at := self._innermost({tag}):
            self._pop(at)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.runs.append((self.open[-1], data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a marked section up to its end mark, or to the page's end; it holds no page text."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def text(self, kept: np.ndarray) -> str:
        """Text of the kept elements: single spaces within blocks and between them."""
        return " ".join("".join([run for node, run in self.runs if node < 0 or kept[node]]).split())

    def features(self) -> np.ndarray:
        """One row per element with the values named in FEATURES."""
        n, parents, tags = len(self.tags), np.array(self.parents), np.array(self.tags)
        rows, depths = self.parents, np.array(self.depths)
        chars, stops = np.zeros(n), np.zeros(n)
        for node, run in self.runs:
            if node >= 0 and (size := len(run.strip())):
                chars[node] += size
                stops[node] += run.count(". ") + run.count("\u3002") + run.endswith(".")
        content, other = (np.array([not names.isdisjoint(found) for found in self.names]) for names in (CONTENT_NAMES, OTHER_NAMES))
        content &= tags != "body"
        within = np.column_stack([content, tags == "p", tags == "a"])  # the element or one above it
        for node in range(1, n):  # parents come before their children
            within[node] |= within[rows[node]]
        titles = np.flatnonzero(tags == "h1")
        titles = titles if len(titles) else np.flatnonzero(tags == "h2")[:1]
        title = np.isin(np.arange(n), titles)
        whole = np.column_stack([chars, chars * within[:, 2], stops, chars * within[:, 1], np.ones(n),
                                 np.isin(tags, ["form", "label", "select", "textarea", "button", "input"]),
                                 np.isin(tags, ["h1", "h2", "h3"]), title])
        for node in range(n - 1, 0, -1):
            whole[rows[node]] += whole[node]
        marked, titled = (self._nearest(flags) for flags in (other, whole[:, 7] > 0))
        chars, up = whole[:, 0], np.maximum(parents, 0)
        siblings = np.bincount(up[1:], minlength=n)
        numbers = np.zeros(n)
        order = np.argsort(up[1:], kind="stable") + 1
        firsts = np.cumsum(siblings) - siblings
        numbers[order] = np.arange(n - 1) - firsts[up[order]]
        some = np.maximum(chars, 1)
        _, kinds, alike = np.unique(np.char.add(np.char.add(up.astype(str), " "), tags), return_inverse=True, return_counts=True)
        by_name = marked >= 0
        return np.column_stack([
            np.log1p(chars), whole[:, 1] / some, np.log1p(chars / whole[:, 4]), chars / some[0], depths,
            np.log1p(siblings[up]), numbers / np.maximum(siblings[up], 1), whole[:, 2] / some, content, within[up, 0],
            np.where(by_name, depths - depths[marked], -1), np.where(by_name, chars[marked] / some[0], -1), by_name * whole[marked, 7],
            whole[:, 3] / some, whole[:, 5], chars / some[up], whole[:, 6], np.where(titled >= 0, depths - depths[titled], -1),
            np.searchsorted(titles, np.arange(n), "right") > 0, np.log1p(alike[kinds])])

    def _nearest(self, flags: np.ndarray) -> np.ndarray:
        """Per element, the nearest one that is flagged, itself or above; -1 if there is none."""
        found = np.where(flags, np.arange(len(flags)), -1).tolist()
        for node in range(1, len(found)):
            if found[node] < 0:
                found[node] = found[self.parents[node]]
        return np.array(found)
