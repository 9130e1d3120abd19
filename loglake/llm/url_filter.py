"""Classify URLs by host and path rules, falling back to a weighted vocabulary.

An Aho-Corasick automaton matches all terms in one pass over a URL, regardless of vocabulary size.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.batches import map_text_batches

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_VERDICT_SCHEMA = (
    "rule string, verdict string, strict_hits int, soft_hits int, soft_weight double, "
    "terms array<string>"
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


class Vocabulary(NamedTuple):
    """Any strict term blocks a URL. Distinct soft terms must meet both count and weight thresholds."""

    strict: Collection[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


# Terms that indicate adult, gambling, pharma spam, piracy and advertising sites.
DEFAULT_VOCABULARY = Vocabulary(
    strict="camgirl casino cialis hentai keygen porn porno sportsbook viagra warez xxx".split(),
    soft={
        **dict.fromkeys(
            "adult bets betting escort jackpot nude payday pills spam".split(), 0.75
        ),
        **dict.fromkeys(
            "ads bet crack dating poker replica sex slots torrent track".split(), 0.5
        ),
        **dict.fromkeys(
            "bonus buy cash cheap click farm free hot loan prize win".split(), 0.25
        ),
    },
)


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path that follow the first ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    return host, F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict`` and the matched terms.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the
    vocabulary determines the verdict. Terms are matched against the full URL after percent-decoding
    and lowercasing. They must be whole words or part of a word made up entirely of terms:
    ``freebets`` matches two, ``essex`` none. ``strict_hits`` and ``soft_hits`` count distinct terms.

    Rows are classified independently, without a shuffle, so duplicate rows are preserved. A null
    URL or one without ``://`` has an empty host and path; null URLs are allowed. Input columns that
    share a name with an output column are overwritten.
    """
    rules_by_host = defaultdict(list)
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
            raise ValueError(
                f"{rule} needs a host and the verdict {ALLOW!r} or {BLOCK!r}."
            )
        rules_by_host[rule.host.lower()].append(rule)
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)
    strict_terms = {term.lower() for term in vocabulary.strict}
    soft_weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}
    automaton = ahocorasick.Automaton()
    for term in sorted({*strict_terms, *soft_weights}):
        automaton.add_word(term, term)
    automaton.make_automaton()

    def find_best_rule(host: str, path: str) -> Rule | None:
        labels = host.rsplit(".", max_labels)
        domains = (".".join(labels[i:]) for i in range(len(labels)))
        matches = (
            r
            for name in domains
            for r in rules_by_host.get(name, ())
            if path.startswith(r.path)
        )
        return max(
            matches,
            key=lambda r: (len(r.host + r.path), r.verdict == BLOCK),
            default=None,
        )

    def classify_url(url: str, host: str, path: str) -> dict:
        terms = _match_whole_terms(automaton, unquote(url).lower())
        weights = [soft_weights[term] for term in terms if term not in strict_terms]
        blocked = len(weights) < len(terms) or (
            len(weights) >= vocabulary.min_soft_terms
            and sum(weights) >= vocabulary.min_soft_weight
        )
        rule = find_best_rule(host, path)
        return {
            "rule": rule.host + rule.path if rule else None,
            "verdict": rule.verdict if rule else BLOCK if blocked else ALLOW,
            "strict_hits": len(terms) - len(weights),
            "soft_hits": len(weights),
            "soft_weight": sum(weights),
            "terms": terms,
        }

    def classify_batch(urls: list[str], hosts: list[str], paths: list[str]) -> dict:
        results = list(map(classify_url, urls, hosts, paths))
        return {name: [row[name] for row in results] for name in results[0]}

    host, path = parse_host_and_path(url_column)
    classified = map_text_batches(
        pages, [url_column, host, path], _VERDICT_SCHEMA, classify_batch
    )
    return classified.withColumns({"host": host, "path": path})


def _match_whole_terms(automaton: ahocorasick.Automaton, text: str) -> list[str]:
    """Return the distinct terms that form a whole word, alone or concatenated with other terms."""
    if not len(automaton):
        return []
    # Matches are ordered by end offset, so one pass finds all that chain back to a word start.
    left_anchored, ends = [], set()
    for last_index, term in automaton.iter(text):
        start = last_index + 1 - len(term)
        end = last_index + 1
        if start == 0 or start in ends or not text[start - 1].isalpha():
            left_anchored.append((start, end, term))
            ends.add(end)
    matched_terms, starts = set(), set()
    for start, end, term in reversed(left_anchored):
        if end in starts or not text[end : end + 1].isalpha():
            matched_terms.add(term)
            starts.add(start)
    return sorted(matched_terms)
