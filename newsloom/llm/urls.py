"""URL filters: rules for hosts and paths first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass. A
term counts only if no letter or digit touches it. One strict term rejects a
URL, and so do several different soft ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that reject a URL alone.
STRICT = (
    "adult", "bets", "betting", "casino", "escort", "gambling", "malware", "nude", "phishing", "pills", "poker",
    "porn", "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx",
)
# Terms that reject a URL together with another one.
SOFT = (
    "ads", "bonus", "buy", "cheap", "click", "clicks", "coupon", "crack", "deal", "deals", "discount", "farm", "free",
    "hot", "loan", "loans", "lucky", "offer", "offers", "popup", "prize", "promo", "sale", "track", "tracker",
    "tracking", "traffic", "win", "winner",
)
SOFT_TERMS = 2


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: Mapping[str, Mapping[str, str]]) -> str | None:
    """The longest rule that fits; ``rules`` has, by host, each path prefix with its rule."""
    found, name = [], host
    while name:
        found += [rule for prefix, rule in rules.get(name, {}).items() if path.startswith(prefix)]
        name = name.partition(".")[2]
    return max(found, key=lambda rule: (len(rule), rule), default=None)


def vocabulary(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for weight, terms in ((1, soft), (SOFT_TERMS, strict)):
        for term in terms:
            automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def hits(url: str, automaton: ahocorasick.Automaton) -> dict[str, int]:
    """The different terms that stand alone in a URL, with their weights."""
    url, found = url.lower(), {}
    for end, (term, weight) in automaton.iter(url):
        start = end - len(term)
        if not (start >= 0 and url[start].isalnum()) and not url[end + 1:end + 2].isalnum():
            found[term] = weight
    return found


def judge(
    pages: DataFrame, rules: Sequence[tuple[str, str]], strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the vocabulary's ``terms`` for each row of ``pages``.

    ``rules`` holds pairs such as ``("block", "example.org/es/")``. A rule fits
    its host and all subdomains where the URL's path starts with the rule's;
    the longest one decides. URLs that no rule fits are blocked by the
    vocabulary or else allowed. Null URLs and those without ``://`` have an
    empty host and path, which no rule fits; a null URL has no terms. Other
    columns are ignored and repeated rows judged each.
    """
    verdicts = {rule: verdict for verdict, rule in rules}
    by_host: dict[str, dict[str, str]] = {}
    for rule in verdicts:
        name, slash, rest = rule.partition("/")
        by_host.setdefault(name, {})[slash + rest] = rule

    @F.arrow_udf("rule string, verdict string, terms string")
    def decide(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = vocabulary(strict, soft)
        for batch in batches:
            out = []
            for url, name, rest in zip(*(column.to_pylist() for column in batch)):
                rule, terms = matching_rule(name, rest, by_host), hits(url or "", automaton)
                own = "block" if sum(terms.values()) >= SOFT_TERMS else "allow"
                out.append({"rule": rule, "verdict": verdicts.get(rule, own), "terms": ",".join(sorted(terms))})
            yield pa.array(out, pa.struct([(k, pa.string()) for k in ("rule", "verdict", "terms")]))

    parts = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = parts.withColumn("found", decide("url", "host", "path"))
    return judged.select("page_id", "host", "path", "found.rule", "found.verdict", "found.terms")
