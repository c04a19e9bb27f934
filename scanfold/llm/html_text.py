"""Main text of web pages, found by consensus among the pages of a host.

Pages of one host share templates. Each page scores its containers (article,
main, section, div, table cell, body) by the text in them and names the best by
their path of tags and classes, with digits generalised. Spark adds up these
votes per host, and every page is then read again at its host's winning path. A
page that lacks that path or has little text there, or has no host, is read at
its own best path.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfold.llm.url_filter import url_host

#: Elements whose content is never text of the page.
UNREAD = "script|style|noscript|template|svg|iframe|object|textarea|select|title"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>|<[!?][^>]*+>""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CONTAINERS = {"body", "article", "main", "section", "div", "td"}
ASIDE_TAGS = {"nav", "header", "footer", "aside", "button", "menu", "dialog", "head"}
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "header", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "replies",
    "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Elements of running text: they are marked only if all words of their class, id and role are such words.
RUNNING_TEXT = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre", "figure", "figcaption", "table", "tr", "td", "th", "li", "dt", "dd"}
#: Of these, often longer than a short article, a page is taken to consist only if it has hardly any other text.
LONG_ASIDE_WORDS = {"comment", "comments", "consent", "cookie", "cookies", "replies"}
#: Start tags that close an open element whose end tag is omitted: what they close, and where the search for it ends.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
}
CLOSE_P = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li dt dd "
    "main menu nav ol p pre section table ul".split()
)
P_SCOPE = {"table", "td", "th", "caption", "button"}
TEXT_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOTES = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("vote", T.DoubleType())]))
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Page:
    """A page's containers, each with parent, path and a factor for its score, and its text parts in order."""

    def __init__(self, source: str) -> None:
        self.parents, self.paths, self.factors = [-1], [""], [0.5]
        self.most: list[float | None] = [None]  # an element is left out unless it has more than this share of the text
        self.named = [True]  # whether a container has a path of its own
        self.parts: list[tuple[int, str, bool]] = []
        stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, container, aside, link
        at = 0
        for m in MARKUP.finditer(source):
            self._add(source[at : m.start()], *stack[-1][1:])
            at = m.end()
            if not m[3]:
                continue
            tag = m[3].lower()
            if tag not in INLINE:
                self._add(" ", *stack[-1][1:])
            if not m[2]:
                if tag in CLOSE_P:
                    self._close(stack, {"p"}, P_SCOPE)
                if tag in CLOSES:
                    self._close(stack, *CLOSES[tag])
            if m[2]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag not in VOID and not m[4].endswith("/"):
                stack.append((tag, *self._open(tag, m[4], *stack[-1][1:])))
        self._add(source[at:], *stack[-1][1:])
        sizes = self._sizes()
        self.left_out = [False] * len(sizes)
        for i in range(1, len(sizes)):
            most = self.most[i]
            self.left_out[i] = self.left_out[self.parents[i]] or (most is not None and sizes[i] <= most * sizes[0])
        self.parts = [part for part in self.parts if not self.left_out[part[0]]]

    @staticmethod
    def _close(stack: list[tuple[str, int, bool, bool]], tags: set[str], scope: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in scope:
                return

    def _sizes(self) -> list[int]:
        """The text outside links in each container, inner ones included."""
        sizes = [0] * len(self.paths)
        for container, text, link in self.parts:
            sizes[container] += 0 if link else len(text.strip())
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
        return sizes

    def _add(self, text: str, container: int, aside: bool, link: bool) -> None:
        if text and not aside:
            self.parts.append((container, html.unescape(text), link))

    def _open(self, tag: str, attributes: str, parent: int, aside: bool, link: bool) -> tuple[int, bool, bool]:
        named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
        words = set(re.findall(r"[a-z]+", " ".join(named.values()).lower()))
        aside = aside or tag in ASIDE_TAGS
        marked = (words <= ASIDE_WORDS if tag in RUNNING_TEXT | INLINE else True) and words & ASIDE_WORDS and tag not in ("html", "body", "main") and not words & {"has", "with", "no"}
        most = None if not marked and tag != "form" else 0.9 if words & LONG_ASIDE_WORDS else 0.5
        if aside or tag not in CONTAINERS and most is None:
            return parent, aside, link or tag == "a"
        self.parents.append(parent)
        self.most.append(most)
        self.named.append(tag in CONTAINERS)
        if tag not in CONTAINERS:
            self.paths.append(self.paths[parent])
            self.factors.append(0.0)
            return len(self.paths) - 1, aside, link or tag == "a"
        classes = sorted(re.sub(r"\d+", "#", named.get("class", "")).lower().split())
        self.paths.append(f"{self.paths[parent]}>{'.'.join([tag, *classes])}")
        self.factors.append(3.0 if tag in ("article", "main") or words & TEXT_WORDS and tag != "body" else 1.0)
        return len(self.paths) - 1, aside, link

    def best_paths(self, most: int = 3) -> list[tuple[str, float]]:
        """The best containers' paths with their shares of the vote.

        The score is the text outside links, times the factor; an inner
        container beats an outer one if it holds four fifths of its text.
        """
        sizes, depths = self._sizes(), [0] * len(self.paths)
        scores: dict[str, float] = {}
        for i, path in enumerate(self.paths):
            depths[i] = min(16, depths[self.parents[i]] + self.named[i]) if i else 0
            scores[path] = scores.get(path, 0.0) + sizes[i] * self.factors[i] * 1.25 ** depths[i]
        top = sorted(((s, p) for p, s in scores.items() if s), reverse=True)[:most]
        return [(p, s / sum(x[0] for x in top)) for s, p in top]

    def text_at(self, path: str | None) -> str | None:
        """Text of the containers at ``path``, white space collapsed; null if the page has none there."""
        inside = [False] * len(self.paths)
        for i, p in enumerate(self.paths):
            inside[i] = not self.left_out[i] and (p == path or (i > 0 and inside[self.parents[i]]))
        if not any(inside):
            return None
        self._widen(inside)
        return " ".join("".join(text for container, text, _ in self.parts if inside[container]).split())


    def _widen(self, inside: list[bool]) -> None:
        """Take in the article around the chosen containers, with its headline and lead, if they hold most of its text."""
        sizes = self._sizes()
        chosen = sum(sizes[i] for i, x in enumerate(inside) if x and not (i and inside[self.parents[i]]))
        around = self.parents[inside.index(True)]
        article = None
        while around > 0:
            if self.factors[around] == 3.0 and chosen >= sizes[around] / 2:
                article = around
            around = self.parents[around]
        if article is not None:
            for i in range(article, len(inside)):
                inside[i] = not self.left_out[i] and (inside[i] or i == article or inside[self.parents[i]])


def page_text(source: str | None, path: str | None) -> str:
    """The text at ``path``, or at the page's own best path if that has over four times as much; empty if there is none."""
    page = Page(source or "")
    text = page.text_at(path) if path is not None else None
    own = next((page.text_at(p) for p, _ in page.best_paths(1) if p != path), None)
    return own if own and len(own) > 4 * len(text or "") else text if text is not None else own or ""


@F.pandas_udf(VOTES)
def votes(sources: pd.Series) -> pd.Series:
    return sources.map(lambda s: [{"path": p, "vote": v} for p, v in Page(s or "").best_paths()])


@F.pandas_udf(T.StringType())
def text_at_path(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for sources, paths in batches:
        yield pd.Series([page_text(s, p) for s, p in zip(sources, paths)], dtype=object)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without the html column, with ``text``.

    Null and empty pages have empty text. Menus, headers, footers, sidebars,
    notices, adverts, forms, comments and hidden markup are left out, but not a
    form or an element marked as such by its class that holds most of the page; white
    space is collapsed and blocks are joined by a space. Repeated rows vote as
    often as they occur and stay repeated. Ties between paths go to the last in
    alphabetical order. A column called text is replaced.
    """
    host = url_host(F.col(url_col))
    ballots = pages.select(host.alias("_host"), F.col(html_col).alias("_html")).filter("_host <> '' and _html is not null")
    ballots = ballots.select("_host", F.inline(votes("_html"))).groupBy("_host", "path").agg(F.sum("vote").alias("vote"))
    winners = ballots.groupBy("_host").agg(F.max_by("path", F.struct(F.round("vote", 6), "path")).alias("_path"))
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    # Other columns travel in one, so that none of their names can clash.
    read = pages.select(F.struct(*kept).alias("page"), F.col(html_col).alias("html"), host.alias("host"))
    joined = read.join(winners, F.col("host") == F.col("_host"), "left")
    return joined.select("page.*", text_at_path("html", "_path").alias("text"))
