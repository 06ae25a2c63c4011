"""Main text of web pages, found by a vote of each host's pages.

Pages of a host share a template. Each page scores its containers by the text they hold outside of
links and names the best one by its path of tags and classes, with numbers taken out. The path with
the most votes of a host, weighted by score, is then used on the pages where it holds most of what
their own best container holds; the others use their own. Headlines, leads and closing paragraphs may
stand beside that container, so it is widened to what surrounds it as long as that adds few links.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.session import run_folder

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never part of an article.
DROPPED = frozenset("script style noscript template head title nav header footer aside form button select textarea iframe object svg canvas dialog menu".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr ins del label big acronym".split())
CONTAINERS = frozenset("article main section div td body".split())
_NAMED = r"(?:^|[^a-z])(?:%s)(?:$|[^a-z])"
#: Words in a class, id or role that mark what readers, advertisers or the site add to an article.
ADDED = re.compile(_NAMED % (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|comments?|disqus|repl(?:y|ies)|responses?|cookies?|consent|popup|modal|newsletter|subscribe|subscription"
))
#: Words that mark what surrounds an article, but may also be what it is about.
AROUND = re.compile(_NAMED % (
    r"breadcrumbs?|footer|header|masthead|menu|nav\w*|notice|alert|related|recommend\w*|share|sharing|side-?bar|social|toolbar|widget|complementary|contentinfo|search"
))
#: Class names such as ``with-sidebar`` or ``comments-open`` describe an element, not what it is.
STATE = re.compile(r"(?<![\w-])(?:(?:has|with|without|no)-[\w-]+|comments?-(?:open|closed|enabled|disabled|on|off)(?![\w-]))")
#: Posts of common blog software carry their categories and tags as class names.
POST = re.compile(r"(?<![\w-])(?:post|entry|hentry|article)(?![\w-])")
LABEL = re.compile(r"(?<![\w-])(?:category|tag)-[\w-]+")
#: Levels up to which an inner container is preferred to those around it.
PREFERRED_LEVELS = 12
#: Text around a container belongs to it with up to this share in links: enough for an author's name under a headline, too little for a list of other pages.
LINKED_SHARE = 0.2
#: Opening one of these ends an open paragraph.
ENDS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_REPEATED = {"li": ("ul", "ol"), "tr": ("table",), "td": ("tr",), "th": ("tr",), "dd": ("dl",), "dt": ("dl",), "option": ("select",)}


class Page(HTMLParser):
    """Text of a page by container: ``containers`` has each one's path and text pieces.

    A path ends in the container's own tag and classes; the levels above are a number and a digest.
    """

    def __init__(self, html: str, around: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int, bool]] = [("", "0//", 0, False)]  # tag, path, number of pieces at its start, whether dropped
        self.n_open: Counter[str] = Counter()
        self.around = around
        self.lost_in = 0  # elements open inside of one that is dropped only for what surrounds articles, itself included
        self.lost = 0
        self.links = 0
        self.pieces: list[str] = []
        self.weights = [0]
        self.linked = [0]
        self.containers: list[tuple[str, int, int]] = []
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()

    def _end(self) -> None:
        tag, path, start, dropped = self.open.pop()
        self.n_open[tag] -= 1
        self.links -= tag == "a"
        self.lost_in -= self.lost_in > 0
        if not dropped:
            if tag in CONTAINERS:
                self.containers.append((path, start, len(self.pieces)))
            if tag not in INLINE:
                self._add(" ")

    def _add(self, text: str) -> None:
        self.pieces.append(text)
        length = 0 if text.isspace() else len(text)
        self.weights.append(self.weights[-1] + (-length if self.links else length))
        self.linked.append(self.linked[-1] + (length if self.links else 0))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr") and not self.open[-1][3]:
                self._add(" ")
            return
        if tag in ENDS_P and self.n_open["p"]:
            self.handle_endtag("p")
        if tag in _REPEATED:
            for back in range(len(self.open) - 1, 0, -1):
                if self.open[back][0] in _REPEATED[tag]:
                    break
                if self.open[back][0] == tag:
                    self.handle_endtag(tag)
                    break
        named = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden", "style")}
        parent = self.open[-1]
        unseen = "hidden" in named or "display:none" in named.get("style", "").replace(" ", "")
        dropped = parent[3] or tag in DROPPED or unseen
        if not dropped and tag not in ("main", "body", "html"):
            dropped = self._named_like_surroundings(tag, named)
        if self.lost_in:
            self.lost_in += 1
        if tag not in INLINE and not parent[3]:
            self._add(" ")
        path = parent[1]
        if tag in CONTAINERS:
            own = ".".join([tag, *sorted(re.sub(r"\d+", "", named.get("class", "")).split())])
            path = f"{int(path.partition('/')[0]) + 1}/{blake2b(path.encode(), digest_size=8).hexdigest()}/{own}"
        self.links += tag == "a"
        self.n_open[tag] += 1
        self.open.append((tag, path, len(self.pieces), dropped))

    def _named_like_surroundings(self, tag: str, named: dict[str, str]) -> bool:
        """Whether class, id or role say that an element isn't part of an article.

        Ids of headings, and of sections inside an article, name what the text is about.
        """
        classes = STATE.sub("", named.get("class", ""))
        if tag == "article" or POST.search(classes):
            classes = LABEL.sub("", classes)
        anchor = tag in HEADINGS or tag == "section" and self.n_open["article"] > 0
        marks = f"{classes} {named.get('role', '')}"
        if ADDED.search(marks) or tag not in HEADINGS and ADDED.search(named.get("id", "")):
            return True
        if self.around and AROUND.search(marks if anchor else f"{marks} {named.get('id', '')}"):
            self.lost_in = 1
            return True
        return False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.n_open[tag]:
            while self.open[-1][0] != tag:
                self._end()
            self._end()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self._add(data)
        elif self.lost_in and not self.links and not self._unread():
            self.lost += len(data.strip())

    def _unread(self) -> bool:
        """Whether an open element never holds an article's text."""
        return any(self.n_open[tag] for tag in DROPPED)

    def best(self) -> tuple[str, float]:
        """Path and score of the container with the most text outside of links.

        A container inside another loses a little text with every level, but wins if it holds nearly
        all; ``article`` and ``main`` say themselves what they are and count double.
        """
        total = self.weights[-1]
        found = ("", 0.0)
        for path, start, end in self.containers:
            own = self.weights[end] - self.weights[start]
            names_itself = path.split("/", 2)[2].partition(".")[0] in ("article", "main")
            score = own * (2 if names_itself else 1) * (1 + 0.02 * min(int(path.partition("/")[0]), PREFERRED_LEVELS)) if own > 0.3 * total or names_itself else 0
            if score > found[1]:
                found = path, float(score)
        return found

    def _spans(self, path: str | None) -> list[tuple[int, int]]:
        """Where the containers with this path are; of those inside each other, the outermost."""
        spans: list[tuple[int, int]] = []
        for start, end in sorted(((a, b) for p, a, b in self.containers if p == path), key=lambda x: (x[0], -x[1])):
            if not spans or start >= spans[-1][1]:
                spans.append((start, end))
        return spans if path else []

    def _size(self, spans: list[tuple[int, int]]) -> tuple[int, int]:
        """Length of the text in ``spans``, and of its part in links."""
        linked = sum(self.linked[b] - self.linked[a] for a, b in spans)
        return sum(self.weights[b] - self.weights[a] for a, b in spans) + 2 * linked, linked

    def _widened(self, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``spans`` grown to the outermost containers around them that add few links."""
        for _, start, end in self.containers:
            first, last = bisect_left(spans, (start, 0)), bisect_right(spans, (end, 0))
            inside = spans[first:last]
            if inside and inside[-1][1] <= end:
                (size, linked), (had, had_linked) = self._size([(start, end)]), self._size(inside)
                if linked - had_linked <= LINKED_SHARE * (size - had):
                    spans[first:last] = [(start, end)]
        return spans

    def text(self, path: str | None) -> str:
        """Text of the article, given the path that the host's pages voted for.

        Where that path and the page's own best one name different texts of like size, both are kept.
        """
        voted, own = self._spans(path), self._spans(self.best()[0])
        size, own_size = self._size(voted)[0], self._size(own)[0]
        both = [(max(a, c), min(b, d)) for c, d in own for a, b in voted[max(bisect_left(voted, (c, 0)) - 1, 0) : bisect_left(voted, (d, 0))]]
        shared = self._size([(a, b) for a, b in both if a < b])[0]
        if 2 * shared > own_size or not own_size:
            spans = voted if size else []
        elif 2 * size > own_size and not shared:
            spans = sorted(voted + own)
        else:
            spans = own
        spans = self._widened(spans) or [(0, len(self.pieces))]
        return " ".join("".join(x for a, b in spans for x in self.pieces[a:b]).split())


def read_page(html: str | None) -> Page:
    """The page, without what its names mark as surroundings, unless that is all of its text outside of links."""
    page = Page(html or "")
    return page if page.weights[-1] + page.linked[-1] or not page.lost else Page(html or "", around=False)


def host(url: str) -> F.Column:
    """Host part of a url column in lower case; empty without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def extract_articles(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the main text of each page as ``text`` in place of ``html``.

    White space becomes single spaces, blocks are joined by one space and character references are
    decoded. A null or empty page has an empty text. Pages without a host, like those with a null
    url, form one group. All rows are returned, repeated ones too; an empty table gives an empty
    result, and a column ``text`` that exists is replaced.
    """
    names = [c for c in pages.columns if c not in (html, "text")]
    rows = pages.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)), host(url).alias("host"), F.col(html).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [read_page(x.as_py()).best() for x in batch["html"]]
            yield pa.record_batch([batch["host"], pa.array([p for p, _ in best], pa.string()), pa.array([s for _, s in best], pa.float64())], ["host", "path", "score"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read_page(h.as_py()).text(p.as_py()) for h, p in zip(batch["html"], batch["path"], strict=True)]
            kept = [*(f"c{i}" for i in range(len(names)))]
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    # A page's say grows with its text, but slowly, so that one long page can't outvote the others.
    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string, score double").where("score > 0")
    paths = votes.groupBy("host", "path").agg(F.sum(F.log1p("score")).alias("votes"))
    winners = paths.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path"))
    # Written out, the table has a known size: Spark sends a small one to the pages, which then stay
    # where they are, and shuffles only for one beyond its broadcast threshold.
    folder = run_folder(pages.sparkSession, "host_paths")
    winners.write.parquet(folder)
    winners = pages.sparkSession.read.schema("host string, path string").parquet(folder)
    schema = StructType([f for f in rows.schema if f.name not in ("host", "html")]).add("text", "string")
    found = rows.join(winners, "host", "left").mapInArrow(extract, schema)
    return found.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(names)), "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_articles(pages).withColumn("n_chars", F.length("text").cast("long"))
