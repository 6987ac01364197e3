"""URL filtering with pattern rules that are looked up by their rarest literal token.

A rule is a regular expression over ``host + path`` plus the literal tokens that
every matching URL must contain.  The rules are indexed under whichever of their
tokens is rarest in the corpus; a URL's own tokens fetch the candidate rules and
only those run their expressions, so cost does not follow the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SEPARATORS = r"[^A-Za-z0-9]+"
_URL = re.compile(r"://([^/?#]*)([^?#]*)")
_ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` must match the start of host + path; ``tokens`` occur in every such URL."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def host_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host with all its subdomains, and for the paths that start with ``path``."""
    whole_parts = re.split(_SEPARATORS, path)[:-1]  # what follows the last separator may go on in the URL
    tokens = {t for t in [*re.split(_SEPARATORS, host), *whole_parts] if t}
    return UrlRule(host + path, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(sorted(tokens)))


PAGE_RULES = (
    host_rule("allow", "org"),
    host_rule("block", "example.org", "/es/"),
    host_rule("block", "example.org", "/en/1"),
    host_rule("allow", "com", "/fr/"),
    host_rule("block", "com", "/de/"),
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_ASCII_LOWER), found[2]) if found else ("", "")


def token_counts(urls: DataFrame, url: str, rules: Iterable[UrlRule]) -> dict[str, int]:
    """How many times each token of the rules occurs in the corpus; at most one row per rule token."""
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = urls.select(F.explode(F.split(F.lower(F.col(url)), _SEPARATORS)).alias("token"))
    rows = tokens.where(F.col("token").isin([t.lower() for t in wanted])).groupBy("token").count().collect()
    counts = {r["token"]: r["count"] for r in rows}
    return {t: counts.get(t.lower(), 0) for t in wanted}


def index_rules(rules: Iterable[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by their rarest token; rules without any token come under the empty string."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def filter_urls(urls: DataFrame, rules: Iterable[UrlRule], key: str = "page_id", url: str = "url",
                default: str = "allow") -> DataFrame:
    """Each row's key, host, path, the rule that decides and the verdict.

    Of several matching rules the one with the longest name decides, then the
    alphabetically first.  Without a matching rule, and for null, empty or
    malformed URLs, ``rule`` is null and the verdict is ``default``.  Repeated rows
    are judged one by one; other columns are ignored.
    """
    rules = tuple(rules)
    index = index_rules(rules, token_counts(urls, url, rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {r: re.compile(r.pattern) for own in index.values() for r in own}
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                host, path = split_url(text)
                target = host + path
                tokens = {"", *re.split(_SEPARATORS, target)}
                fits = [r for t in tokens for r in index.get(t, ()) if compiled[r].match(target)]
                best = min(fits, key=lambda r: (-len(r.name), r.name), default=None)
                rows.append((host, path, best and best.name, best.verdict if best else default))
            columns = [pa.array(c, pa.string()) for c in (zip(*rows) if rows else [()] * 4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key, "host", "path", "rule", "verdict"])

    kind = urls.select(key).schema[0].dataType.simpleString()
    return urls.select(key, url).mapInArrow(judge, f"`{key}` {kind}, host string, path string, rule string, verdict string")


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL judged by the host rules of the crawl."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), PAGE_RULES)
