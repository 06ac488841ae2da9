"""URL filter: host rules first, then a weighted vocabulary of unwanted terms.

A rule names a host and a path prefix (``example.org/es/``), covers the host and its subdomains, and either allows
or blocks; the longest rule that fits decides.  A url without a fitting rule is judged by its words: an Aho-Corasick
automaton finds every vocabulary term in one pass over the url, a term counts only between non-alphanumeric
boundaries, and each distinct term adds its weight once.  A strict term weighs 1 and rejects alone; soft terms weigh
less, so several different ones must meet.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.sources.tables import read_table

# Terms of spam, gambling and adult sites.  1.0 rejects alone, 0.5 needs a second term.
URL_TERMS = {
    "adult": 1.0, "casino": 1.0, "escort": 1.0, "hentai": 1.0, "malware": 1.0, "phishing": 1.0, "porn": 1.0, "porno": 1.0,
    "spam": 1.0, "viagra": 1.0, "warez": 1.0, "xxx": 1.0,
    "bet": 0.5, "bets": 0.5, "bonus": 0.5, "buy": 0.5, "cheap": 0.5, "clicks": 0.5, "crack": 0.5, "dating": 0.5,
    "discount": 0.5, "farm": 0.5, "free": 0.5, "hot": 0.5, "keygen": 0.5, "loan": 0.5, "nude": 0.5, "pharmacy": 0.5,
    "pills": 0.5, "poker": 0.5, "replica": 0.5, "sex": 0.5, "slots": 0.5, "win": 0.5,
}
# (verdict, host and path prefix) of the hosts that the corpus tables are judged by.
SITE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
              ("block", "com/de/"))

_WORD = frozenset(string.ascii_letters + string.digits)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    rest = rest[:end]
    slash = rest.find("/")
    host, path = (rest, "") if slash < 0 else (rest[:slash], rest[slash:])
    return host.translate(_LOWER), path


def fitting_rule(host: str, path: str, rules: Mapping[str, list[tuple[str, str, str]]]) -> tuple[str, str] | None:
    """(verdict, rule) of the longest rule on ``host`` or a parent domain whose path starts ``path``."""
    best = None
    while host:
        for prefix, verdict, rule in rules.get(host, ()):
            if path.startswith(prefix) and (best is None or len(rule) > len(best[1])):
                best = verdict, rule
        host = host.partition(".")[2]
    return best


def term_hits(text: str, automaton: ahocorasick.Automaton) -> dict[str, float]:
    """Distinct vocabulary terms with a boundary on both sides, and their weights."""
    hits = {}
    for last, (term, weight) in automaton.iter(text):
        first = last - len(term) + 1
        if (first == 0 or text[first - 1] not in _WORD) and (last + 1 == len(text) or text[last + 1] not in _WORD):
            hits[term] = weight
    return hits


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                rules: Iterable[tuple[str, str]] = (), terms: Mapping[str, float] = URL_TERMS,
                reject_at: float = 1.0) -> DataFrame:
    """(id, host, path, rule, verdict, terms, weight), one row per row of ``pages``.

    ``rules`` holds (``allow`` or ``block``, host/path) pairs.  A null, empty or relative url has an empty host and
    path, fits no rule and is judged by its words alone, so it is allowed unless they reject it.  Repeated rows give
    repeated results; other columns of ``pages`` are not read.
    """
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for verdict, rule in rules:
        host, slash, prefix = rule.partition("/")
        by_host.setdefault(host.translate(_LOWER), []).append((slash + prefix, verdict, rule))
    vocabulary = {term.lower(): float(weight) for term, weight in terms.items() if term}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for term, weight in vocabulary.items():
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule = fitting_rule(host, path, by_host)
                hits = term_hits((url or "").lower(), automaton) if vocabulary else {}
                weight = sum(hits.values())
                verdict = rule[0] if rule else "block" if weight >= reject_at else "allow"
                rows.append((host, path, rule and rule[1], verdict, sorted(hits), weight))
            host, path, rule, verdict, found, weight = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(host, pa.string()), pa.array(path, pa.string()), pa.array(rule, pa.string()),
                 pa.array(verdict, pa.string()), pa.array(found, pa.list_(pa.string())), pa.array(weight, pa.float64())],
                names=["id", "host", "path", "rule", "verdict", "terms", "weight"])

    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"))
    return rows.mapInArrow(judge, "id bigint, host string, path string, rule string, verdict string, "
                                  "terms array<string>, weight double").withColumnRenamed("id", id_col)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to keep each crawled page, by the site rules and else by the words of its url."""
    return filter_urls(read_table(spark, tables, "pages"), rules=SITE_RULES)
