"""Main text of web pages by comparing each page with its nearest neighbour.

Within a host, pages are ordered by URL path and each is paired with the next
(the last with the one before).  Their lines of text are aligned by longest
common subsequence; what both have is the site's, not the page's, and goes.
Markup is heard first: lines in menus, forms, adverts and the like always go,
and lines of an element marked as the article always stay, since articles may
quote each other.  So the comparison decides about all unmarked lines.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html.parser import HTMLParser
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.llm.order import in_order
from stratocost.llm.tables import read_table
from stratocost.llm.url_rules import split_url
from stratocost.llm.words import blocks

EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
LISTED = set("dd dt li option p td th tr".split())  # elements that the next of their kind ends
DROPPED = set("aside button datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in class and id names of page parts that are not the article.
PARTS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu "
    "modal nav navbar navigation newsletter notice notices outbrain pagination popup promo promoted promotion related respond share sharing "
    "sidebar social sponsor sponsored subscribe subscription taboola toolbar widget".split()
)
MAIN, OPEN, GONE = 2, 1, 0


class Lines(HTMLParser):
    """Collects the lines of a page with what its markup says: MAIN, or OPEN where it says nothing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int]] = []
        self.lines: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.kind = OPEN

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.kind))
        self.text.clear()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
        if tag in EMPTY:
            return
        if tag in LISTED or tag == "body":
            self.leave("head" if tag == "body" else tag, until=("ul", "ol", "dl", "table", "div", "article", "section", "body"))
        kind = self.kind
        marks = dict(attrs)
        names = set(re.split(r"[^a-z]+", f"{marks.get('class') or ''} {marks.get('id') or ''}".lower()))
        if tag in DROPPED or "hidden" in marks or (marks.get("role") or "").lower() in ROLES or names & PARTS and tag not in ("html", "body"):
            kind = GONE
        elif tag == "header" and kind != MAIN:
            kind = GONE
        elif kind == OPEN and (tag in ("article", "main") or (marks.get("role") or "").lower() == "main"):
            kind = MAIN
        if kind != self.kind:
            self.end_line()
        self.stack.append((tag, self.kind))
        self.kind = kind

    def leave(self, tag: str, until: tuple = ()) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                if self.stack[i][1] != self.kind:
                    self.end_line()
                self.kind = self.stack[i][1]
                del self.stack[i:]
                return
            if self.stack[i][0] in until:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        self.leave(tag)

    def handle_data(self, data):
        if self.kind != GONE:
            self.text.append(data)


def page_lines(html: str) -> list[tuple[str, int]]:
    parser = Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both lists.

    Equal lines that follow each other count as one.
    """
    runs = [i for i in range(len(a)) if i == 0 or a[i] != a[i - 1]]
    other = [line for i, line in enumerate(b) if i == 0 or line != b[i - 1]]
    where = defaultdict(list)
    for j, line in enumerate(other):
        where[line].append(j)
    # The longest rising chain of matching places; each place of a line is tried from the last to the first.
    tails: list[int] = []
    ends: list[tuple | None] = []
    for i in runs:
        for j in reversed(where.get(a[i], ())):
            k = bisect_left(tails, j)
            link = (i, ends[k - 1] if k else None)
            if k == len(tails):
                tails.append(j)
                ends.append(link)
            else:
                tails[k], ends[k] = j, link
    found, link = set(), ends[-1] if ends else None
    while link:
        i, link = link
        found.add(i)
        while i + 1 < len(a) and a[i + 1] == a[i]:
            i += 1
            found.add(i)
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Lines are joined by one space.  A null html gives an empty text.  A page
    without a neighbour on its host keeps all unmarked lines; pages whose url
    has no host count as one host.  Repeated rows are treated each, and a row
    with the same url is no neighbour.
    """
    host, path = split_url("url")
    own = pages.select(F.concat(host, F.lit(" "), path).alias("place"), F.col("page_id").cast("long"), "url", "html")

    def parse(batches):
        for block in blocks(batches, "html"):
            parsed = [page_lines(x or "") for x in block.column("html").to_pylist()]
            article = [" ".join(line for line, kind in lines if kind == MAIN) for lines in parsed]
            rest = [[line for line, kind in lines if kind == OPEN] for lines in parsed]
            yield pa.record_batch([*block.columns[:3], pa.array(article, pa.string()), pa.array(rest, pa.list_(pa.string()))], names=["place", "page_id", "url", "article", "lines"])

    parsed = own.mapInArrow(parse, "place string, page_id long, url string, article string, lines array<string>")

    def compare(batches):
        def text(row, before, after) -> str:
            if row["article"]:
                return row["article"]
            site = row["place"].partition(" ")[0]
            near = next((x for x in (after, before) if x and x["place"] != row["place"] and x["place"].partition(" ")[0] == site and x["range"] == row["range"]), None)
            gone = shared_lines(row["lines"], near["lines"]) if near else set()
            return " ".join(line for i, line in enumerate(row["lines"]) if i not in gone)

        def rows():
            for batch in batches:
                for i in range(0, len(batch), 500):
                    yield from batch.slice(i, 500).to_pylist()

        before = row = None
        out = []
        for after in chain(rows(), [None]):
            if row and row["side"] == 0:
                found = text(row, before, after)
                out.append((row["page_id"], row["url"], found, len(found)))
                if len(out) == 500:
                    yield batch_of(out)
                    out = []
            before, row = row, after
        if out:
            yield batch_of(out)

    def batch_of(out):
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string(), pa.int64()))], names=["page_id", "url", "text", "n_chars"])

    return in_order(parsed, "place", ["page_id"], own).mapInArrow(compare, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts the main text of all pages."""
    return extract_text(read_table(spark, folder, "pages"))
