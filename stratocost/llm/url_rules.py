"""URL filter: pattern rules found through their rarest word.

A rule can fit a URL only if the URL holds all words of the rule, so each rule
is filed under the one that the fewest URLs hold.  The words of a URL fetch
the rules filed under them, and only these run their regular expressions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.llm.tables import read_table

WORDS = re.compile(r"[A-Za-z0-9]+")


class Rule(NamedTuple):
    """``pattern`` is searched in host and path; ``words`` are whole words that every match holds."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains and a path prefix, such as ``example.net/en/``."""
    host, slash, path = site.partition("/")
    whole = WORDS.findall(host) + WORDS.findall(re.sub(r"[A-Za-z0-9]+$", "", slash + path))
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(whole))


def word_rule(verdict: str, word: str) -> Rule:
    """A rule for hosts one of whose labels holds a word, such as ``casino`` or ``my-casino``."""
    return Rule(word, verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}[.-]", (word,))


SITE_RULES = (site_rule("block", "net/"), site_rule("allow", "example.net/en/"), site_rule("block", "example.com/de/"), site_rule("allow", "org/fr/"))
# Host words of advertising, betting and adult sites.
TOPIC_RULES = tuple(word_rule("block", w) for w in ("ads", "adult", "bet", "bets", "casino", "gambling", "poker", "porn", "sex", "xxx"))


def split_url(url: str) -> tuple:
    """Host (after ``://``, A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(rest, r"(?s)^[^/]*(.*)", 1)


def judge_urls(pages: DataFrame, rules=SITE_RULES, topics=TOPIC_RULES, default: str = "allow") -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule, verdict and topic.  The longest fitting
    rule decides; of equally long ones the first.  Where none fits, rule is
    null and the topics decide, else ``default``.  A null url has an empty
    host and path, which only a rule without words can fit.  Repeated rows are
    judged each.
    """
    host, path = split_url("url")
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    every = [*rules, *topics]
    words = sorted({w for r in every for w in r.words})
    held = F.explode(F.array_distinct(F.split(F.concat("host", "path"), "[^A-Za-z0-9]+"))).alias("word")
    common = {r.word: r.n for r in urls.select(held).where(F.col("word").isin(words)).groupBy("word").agg(F.count("*").alias("n")).collect()}
    filed: dict[str, list[int]] = {}
    for i, rule in enumerate(every):
        filed.setdefault(min(rule.words, key=lambda w: common.get(w, 0), default=""), []).append(i)

    def judge(batches):
        patterns = [re.compile(r.pattern, re.DOTALL) for r in every]

        def best(subject: str, first: int, last: int) -> Rule | None:
            near = {i for w in {"", *WORDS.findall(subject)} for i in filed.get(w, ()) if first <= i < last}
            fit = [i for i in near if patterns[i].search(subject)]
            return every[min(fit, key=lambda i: (-len(every[i].name), i))] if fit else None

        for batch in batches:
            out = []
            for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                rule = best(h + p, 0, len(rules))
                topic = None if rule else best(h + p, len(rules), len(every))
                out.append((rule and rule.name, (rule or topic).verdict if rule or topic else default, topic and topic.name))
            columns = [pa.array([row[i] for row in out], pa.string()) for i in range(3)]
            yield pa.record_batch([*batch.columns, *columns], names=["page_id", "host", "path", "rule", "verdict", "topic"])

    return urls.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string, topic string")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the url of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
