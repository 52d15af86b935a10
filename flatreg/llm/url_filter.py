"""URL filtering by site rules and a weighted vocabulary.

A site rule decides where one fits. Elsewhere an Aho-Corasick automaton finds
all terms of the vocabulary in one pass over the URL. One strict term, or
several distinct soft terms, block it. A term counts only as a word of its
own, so "essex" doesn't hold "sex".
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that block a URL on their own.
STRICT_TERMS = ("casino", "cialis", "escort", "hentai", "malware", "phishing", "porn", "sex", "spam", "viagra", "warez", "xxx")
#: Terms that are harmless alone; this many different ones block a URL.
SOFT_TERMS = ("adult", "bet", "bonus", "cheap", "crack", "drugs", "gamble", "jackpot", "keygen", "loan", "nude", "pills", "poker", "replica", "slots", "torrent")
SOFT_HITS = 2

LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@lru_cache(maxsize=4)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...], soft_hits: int) -> ahocorasick.Automaton:
    """Finds each term with its weight: soft terms weigh one, strict ones enough to block."""
    found = ahocorasick.Automaton()
    for terms, weight in ((soft, 1), (strict, soft_hits)):
        for term in terms:
            found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def parts(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without `://`."""
    rest = (url or "").partition("://")[2]
    ends = [i for i in map(rest.find, "/?#") if i >= 0]
    end = min(ends, default=len(rest))
    return rest[:end].translate(LOWER), rest[end:].partition("?")[0].partition("#")[0]


def vocabulary_weight(url: str, terms: ahocorasick.Automaton) -> int:
    """Sum of the weights of the distinct terms that stand in the URL as words."""
    lower = url.lower()
    hits = {}
    if len(terms):
        for end, (term, weight) in terms.iter(lower):
            start = end + 1 - len(term)
            if not (lower[start - 1 : start].isalnum() or lower[end + 1 : end + 2].isalnum()):
                hits[term] = weight
    return sum(hits.values())


def site_rule(host: str, path: str, rules: dict[str, str]) -> str | None:
    """The longest rule for the host or a domain above it whose path begins the URL's path."""
    fits = []
    while host:
        fits += [rule for rule in rules if rule.partition("/")[0] == host and path.startswith(rule[len(host) :])]
        host = host.partition(".")[2]
    return max(fits, key=len, default=None)


def filter_urls(
    pages: DataFrame,
    rules: dict[str, str],
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_hits: int = SOFT_HITS,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """A verdict for every row: page_id, host, path, the site rule used, `allow` or `block`, and the vocabulary's weight.

    `rules` maps a host with a path, such as `example.net/en/`, to `allow` or
    `block`. A null URL has an empty host and path and is allowed. Repeated rows
    are judged each; other columns are not read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = automaton(strict, soft, soft_hits)
        for batch in batches:
            rows = []
            for value in batch.column(1).to_pylist():
                host, path = parts(value)
                rule, weight = site_rule(host, path, rules), vocabulary_weight(value or "", terms)
                rows.append((host, path, rule, rules[rule] if rule else "block" if weight >= soft_hits else "allow", weight))
            columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.int64()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["page_id", "host", "path", "rule", "verdict", "weight"])

    kind = pages.schema[page_id].dataType.simpleString()
    return pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string, weight long"
    )
